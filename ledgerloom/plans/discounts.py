"""Customer discounts taken on cash receipts: fact, period matrix and detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_text
from ledgerloom.operators.joins import splittable_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.plans.dimensions import customer_records
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

def discounts_taken(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Receipts with a non-zero discount, the customer's default terms and the period."""
    cust = customer_records(customers).select("cust_key", "cust_name", clean_text("default_terms").alias("terms"))
    return (splittable_join(receipts.filter(F.col("discount_amt") != 0), cust, "cust_key", "left")
            .select("source_database", "cust_key", "cust_name", "terms", "ref_num", "payment_date", "year_period",
                    "discount_amt"))


def discount_matrix(discounts: DataFrame) -> DataFrame:
    """Discounts per source and customer across all posting periods, with totals.

    A first pass finds the periods, a few a year; each has a column ``p_<period>``, the newest first, and ``p_none`` takes
    receipts without one.  Customers whose discounts cancel out are left out.  The rows of a source follow
    each other, the greatest total first, then the source's own total and at last the grand total; ``customers`` counts
    the customers behind a row.
    """
    period = F.coalesce(clean_text("year_period"), F.lit("none"))
    found = sorted((r[0] for r in discounts.select(period).distinct().collect()), key=lambda p: (p != "none", p), reverse=True)
    columns = [f"p_{p}" for p in found]
    zero = F.lit(0).cast("decimal(38,2)")
    rows = discounts.groupBy("source_database", "cust_key").agg(
        F.max("cust_name").alias("cust_name"), F.min("terms").alias("terms"), F.sum("discount_amt").alias("total"),
        *[F.coalesce(F.sum(F.when(period == p, F.col("discount_amt"))), zero).alias(c) for p, c in zip(found, columns)]).filter("total != 0")
    level = F.when(F.grouping("source_database") == 1, "total").when(F.grouping("cust_key") == 1, "source").otherwise("customer")
    keys = [F.col("source_database"), F.col("cust_key")]
    cube = rows.groupingSets([keys, keys[:1], []], *keys).agg(
        level.alias("level"), F.count(F.lit(1)).alias("customers"), *[F.when(level == "customer", F.max(c)).alias(c) for c in ("cust_name", "terms")],
        *[F.sum(c).alias(c) for c in ("total", *columns)])
    order = [F.col("level") == "total", F.col("source_database"), F.col("level") == "source", F.col("total").desc(), F.col("cust_key")]
    return number_rows(cube, order).select("level", "source_database", "cust_key", "cust_name", "terms", "customers", "total", *columns, "row_order")


# Terms that allow a discount: per cent, days to pay for it, days to pay at all.
DISCOUNT_TERMS = r"^([0-9]+)/([0-9]+)N[0-9]+\z"


def unearned_discounts(receipts: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Receipts whose discount exceeds what the customer's terms allow, and why.

    Terms such as 2/10N30 allow 2 per cent when paid within 10 days of the invoice date; others allow nothing.
    """
    text = F.upper(F.regexp_replace("default_terms", r"\s", ""))
    terms = (customers.groupBy("cust_key").agg(F.min_by(text, F.struct("cust_name", F.col("default_terms").isNull(), "default_terms")).alias("terms"))
             .withColumn("terms", F.nullif("terms", F.lit(""))))
    taken = splittable_join(receipts.filter("discount_amt > 0").dropDuplicates(["receipt_id"]), terms, "cust_key", "left") \
        .withColumn("invoice_num", F.col("ref_num").try_cast("bigint"))
    # Only invoices that a receipt names are grouped.
    dates = (invoices.select("invoice_num", "invoice_date").join(taken.select("invoice_num").distinct(), "invoice_num", "left_semi")
             .groupBy("invoice_num").agg(F.min("invoice_date").alias("invoice_date")))
    percent, days = (F.regexp_extract("terms", DISCOUNT_TERMS, n).try_cast("int") for n in (1, 2))
    rows = splittable_join(taken, dates, "invoice_num", "left").withColumns({
        "percent": percent, "days": days, "paid_days": F.datediff("payment_date", "invoice_date")})
    whole = F.coalesce("payment_amount", F.lit(0)) + F.col("discount_amt")
    allowed = F.when(F.col("paid_days") <= F.col("days"), F.round(whole * F.col("percent") / 100, 2)).otherwise(0).cast("decimal(18,2)")
    reason = (F.when(F.col("percent").isNull(), "no terms").when(F.col("paid_days").isNull(), "undated")
              .when(F.col("paid_days") > F.col("days"), "late").otherwise("too much"))
    return (rows.withColumn("allowed", allowed).filter("discount_amt > allowed")
            .select("receipt_id", "source_database", "cust_key", "terms", "paid_days", "discount_amt", "allowed",
                    (F.col("discount_amt") - F.col("allowed")).cast("decimal(18,2)").alias("excess"), reason.alias("reason")))


def discount_detail(discounts: DataFrame) -> DataFrame:
    """Discounted receipts per source, newest period first, with a total row."""
    detail = discounts.select(F.lit("receipt").alias("level"), "source_database", "cust_key", "ref_num",
                              "year_period", "discount_amt")
    total = discounts.agg(F.sum("discount_amt").alias("discount_amt")).select(
        F.lit("total").alias("level"), *[F.lit(None).cast("string").alias(c) for c in
                                         ("source_database", "cust_key", "ref_num", "year_period")],
        "discount_amt")
    rows = detail.unionByName(total)
    order = [(F.col("level") == "total").cast("int"), F.col("source_database").asc_nulls_last(),
             F.col("year_period").desc_nulls_last(), F.col("cust_key").asc_nulls_last(),
             F.col("ref_num").asc_nulls_last()]
    return number_rows(rows, order)


def discounts_taken_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return discounts_taken(t.table("cash_receipts"), t.customer_master)


def discount_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_matrix(discounts_taken_job(spark, root))


def unearned_discounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    unearned = unearned_discounts(t.table("cash_receipts"), t.customer_master, t.invoice_lines)
    return published(spark, root, "unearned_discounts", unearned)


def discount_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_detail(discounts_taken_job(spark, root))


UNEARNED_DISCOUNTS_SQL = r"""
with t as (
  select cust_key, nullif(upper(regexp_replace(default_terms, '\s', '', 'g')), '') as terms
  from customer_master qualify row_number() over (partition by cust_key order by cust_name, default_terms nulls last) = 1
),
r as (
  select distinct r.*, t.terms, try_cast(regexp_extract(terms, '^([0-9]+)/[0-9]+N[0-9]+$', 1) as int) as p,
    try_cast(regexp_extract(terms, '^[0-9]+/([0-9]+)N[0-9]+$', 1) as int) as d,
    datediff('day', (select min(invoice_date) from invoice_lines i where i.invoice_num = try_cast(r.ref_num as bigint)), payment_date) as paid_days
  from cash_receipts r left join t using (cust_key) where discount_amt > 0
),
a as (select *, case when paid_days <= d then round((coalesce(payment_amount, 0) + discount_amt) * p / 100.0, 2) else 0 end::decimal(18,2) as allowed from r)
select receipt_id, source_database, cust_key, terms, paid_days, discount_amt, allowed, (discount_amt - allowed)::decimal(18,2) as excess,
  case when p is null then 'no terms' when paid_days is null then 'undated' when paid_days > d then 'late' else 'too much' end as reason
from a where discount_amt > allowed
"""
