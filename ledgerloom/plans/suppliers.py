"""Suppliers: what is bought from each, what it is owed, and how much of a source's purchases it stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date, shift_years
from ledgerloom.functions.text import upper_trim
from ledgerloom.operators.joins import splittable_join
from ledgerloom.operators.ordering import running_total
from ledgerloom.plans.payables import not_voided, supplier_vouchers, valued_vouchers
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables, landed_feed

REPLACED_NAME = r"(?i)\(old\)\s*\z"
# A prepayment comes back as an invoice, so it is no purchase of its own.
NO_PURCHASE = ("PP",)
# Share of purchases that the suppliers before one may reach for it to be of the class; the rest are C.
SPEND_CLASSES = (("A", 0.8), ("B", 0.95))


def supplier_dimension(masters: DataFrame) -> DataFrame:
    """One record for each source and supplier key.  Of several, a name that is not marked "(old)" counts, then the first."""
    best = F.min(F.struct(F.col("supplier_name").rlike(REPLACED_NAME).alias("replaced"), "supplier_name", "supplier_code", "country"))
    return (masters.groupBy("source_database", "supplier_key").agg(best.alias("_best"))
            .select("source_database", "supplier_key", *[F.col("_best")[c].alias(c) for c in ("supplier_code", "supplier_name", "country")]))


def supplier_balances(vouchers: DataFrame, rates: DataFrame, masters: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchases of the last year and the one before, open and late amounts in USD, and the spend class of each supplier.

    Voided vouchers don't count and repeated ones count once.  Suppliers with vouchers in those two years or
    with open ones have a row; one without a master record has no name.  ``share`` is the part of the
    source's purchases; credits beyond purchases count as none.
    """
    today = as_date(as_of)
    year, before = (F.lit(shift_years(today, -n)) for n in (1, 2))
    day, is_open = F.col("invoice_date"), (F.col("closed") == F.lit(False)) & (F.col("open_amount") != 0)
    is_open = F.coalesce(is_open, F.lit(False))
    bought = (day <= F.lit(today)) & ~F.coalesce(upper_trim("voucher_type").isin(*NO_PURCHASE), F.lit(False))
    rows = (vouchers.filter(not_voided() & (is_open | (day > before) & (day <= F.lit(today))))
            .select("voucher_num", "source_database", "supplier_key", "voucher_type", "invoice_date", "due_date", "amount", "open_amount",
                    "ent_currency_conversion_rate", "closed").dropDuplicates(["voucher_num"]))

    def total(condition, amount: str):
        return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0.0))

    sums = valued_vouchers(rows, rates).groupBy("source_database", "supplier_key").agg(
        total(bought & (day > year), "amount_usd").alias("purchases_usd"),
        total(bought & (day > before) & (day <= year), "amount_usd").alias("purchases_before_usd"),
        total(is_open, "open_usd").alias("open_usd"),
        total(is_open & (F.col("due_date") < F.lit(today)), "open_usd").alias("late_usd"),
        F.min(F.when(is_open, F.col("due_date"))).alias("oldest_due_date"))
    named = splittable_join(sums, supplier_dimension(masters), ["source_database", "supplier_key"], "left") \
        .withColumn("_spend", F.greatest("purchases_usd", F.lit(0.0)))
    ranked = running_total(named, ["source_database"], [F.col("_spend").desc(), F.col("supplier_key")], "_spend", "_reached")
    whole = ranked.groupBy("source_database").agg(F.sum("_spend").alias("_whole"))
    reached = F.try_divide(F.col("_reached") - F.col("_spend"), "_whole")
    spend_class = F.coalesce(*[F.when((F.col("_spend") > 0) & (reached < limit), name) for name, limit in SPEND_CLASSES], F.lit("C"))
    return ranked.join(whole, "source_database").select(
        "source_database", "supplier_key", "supplier_name", "country", "purchases_usd", "purchases_before_usd",
        F.try_divide("_spend", "_whole").alias("share"), spend_class.alias("spend_class"), "open_usd", "late_usd", "oldest_due_date")


def supplier_balances_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    balances = supplier_balances(supplier_vouchers(t), t.rates, landed_feed(spark, root, "supplier_master"), as_of)
    return published(spark, root, "supplier_balances", balances)


SUPPLIER_BALANCES_SQL = r"""
with m as (
  select supplier_master.* from landed_records where supplier_master is not null
  qualify row_number() over (partition by supplier_master.source_database, supplier_master.supplier_key
    order by supplier_master.supplier_name ilike '%(old)', supplier_master.supplier_name, supplier_master.supplier_code nulls first,
             supplier_master.country nulls first) = 1
),
r as (select source_currency as cur, arg_max(rate, period * 1e9 + rate) as rate from rates where rate_set = 'erp_spot' group by all),
v as (
  select distinct p.*, coalesce(closed = false and open_amount <> 0, false) as is_open,
    coalesce(invoice_date <= date '2026-12-15' and coalesce(upper(trim(voucher_type)), '') <> 'PP', false) as bought,
    case when upper(trim(voucher_type)) = 'DM' then -1 else 1 end * coalesce(p.rate, 1)::double
      / case when p.source_database in ('NORTHMILL', 'WESTFORD') then 1 else coalesce(r.rate, 1) end as f
  from payable_vouchers p left join r on cur = case p.source_database when 'SOUTHPORT' then 'EUR' when 'EASTGATE' then 'RMB' when 'HIGHCLIFF' then 'CLP' end
  where coalesce(upper(trim(inv_status)), '') not in ('V', 'VOIDED')
),
s as (
  select source_database, supplier_key,
    coalesce(sum(amount * f) filter (bought and invoice_date > date '2025-12-15'), 0) as bought_now,
    coalesce(sum(amount * f) filter (bought and invoice_date > date '2024-12-15' and invoice_date <= date '2025-12-15'), 0) as bought_before,
    coalesce(sum(open_amount * f) filter (is_open), 0) as open_usd,
    coalesce(sum(open_amount * f) filter (is_open and due_date < date '2026-12-15'), 0) as late_usd,
    min(due_date) filter (is_open) as oldest
  from v where is_open or (invoice_date > date '2024-12-15' and invoice_date <= date '2026-12-15') group by all
),
t as (
  select *, greatest(bought_now, 0) as spend, sum(greatest(bought_now, 0)) over (partition by source_database) as whole,
    sum(greatest(bought_now, 0)) over (partition by source_database order by greatest(bought_now, 0) desc, supplier_key
                                       rows between unbounded preceding and current row) as reached
  from s
)
select source_database, supplier_key, supplier_name, country, bought_now as purchases_usd, bought_before as purchases_before_usd, spend / nullif(whole, 0) as share,
  case when spend > 0 and (reached - spend) / whole < 0.8 then 'A' when spend > 0 and (reached - spend) / whole < 0.95 then 'B' else 'C' end as spend_class,
  open_usd, late_usd, oldest as oldest_due_date
from t left join m using (source_database, supplier_key)
"""
