"""Contract price book and team focus assignments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.fx import map_values
from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date
from ledgerloom.functions.text import norm_code, upper_trim
from ledgerloom.functions.units import UNIT_FACTORS, price_per_kg
from ledgerloom.operators.joins import splittable_join
from ledgerloom.operators.lookups import interval_lookup
from ledgerloom.plans.dimensions import customer_dimension
from ledgerloom.plans.sales import BUDGET_RATES, INVOICE_VALUED_SQL, factor_sql, invoice_fact
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables, landed_feed


def price_book(prices: DataFrame, customers: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF,
               fixed_rates: Mapping[str, float] = BUDGET_RATES, factors=UNIT_FACTORS) -> DataFrame:
    """Unexpired first-break contract prices per kg and in USD at fixed rates.

    A price is unexpired when its end date is missing or not before
    ``as_of``; the start date is not checked.  A price per pack is spread over
    the pack size of the price itself, in kg.  Currencies without a fixed rate
    count as USD.  Repeated prices appear once; unknown customers and products
    keep their codes without a name.
    """
    rows = (prices.filter(F.col("to_date").isNull() | (F.col("to_date") >= F.lit(as_date(as_of))))
            .withColumn("cust_id", norm_code("cust_id")).withColumn("product_code", norm_code("product_code"))
            .withColumn("_pack_unit", F.lit("KG")))
    cust = (customers.groupBy("source_database", norm_code("cust_code").alias("cust_id"))
            .agg(F.min("cust_name").alias("cust_name")))
    prod = (products.groupBy("source_database", norm_code("product_code").alias("product_code"))
            .agg(F.min("product_name").alias("product_name")))
    rows = splittable_join(rows, cust, ["source_database", "cust_id"], "left")
    rows = splittable_join(rows, prod, ["source_database", "product_code"], "left")
    ppk = price_per_kg("breaks_price_1", "sale_um", "sale_measure", "_pack_unit", factors)
    rate = F.coalesce(map_values(upper_trim("currency"), fixed_rates).cast("double"), F.lit(1.0))
    return rows.select("source_database", "cust_id", "cust_name", "product_code", "product_name", "currency",
                       "from_date", "to_date", "sale_measure", "sale_um", F.col("breaks_price_1").alias("price"),
                       ppk.alias("price_per_kg"), F.try_divide(ppk, rate).alias("price_per_kg_usd")).distinct()


def contract_price_check(sales: DataFrame, customers: DataFrame, prices: DataFrame, factors=UNIT_FACTORS) -> DataFrame:
    """Each invoiced line's price beside the customer's contract price on the invoice date.

    ``sales`` are valued invoice lines with their product code and currency.  A contract price belongs
    to a customer code, product code and currency of a source, compared trimmed and in any case; the latest
    one valid on the date counts, then the one with the greatest price_id.  Lines without one keep
    NULLs.  ``gap_local`` is the value of the difference, negative when too little was charged.
    """
    keys = ["source_database", "cust_code", "product_code", "currency"]
    lines = splittable_join(
        sales.filter(F.col("ref_type") == "IN").withColumns({"product_code": norm_code("product_code"), "currency": norm_code("invoice_currency")}),
        customer_dimension(customers).select("cust_key", "cust_code"), "cust_key", "left")
    agreed = (prices.withColumns({"cust_code": norm_code("cust_id"), "product_code": norm_code("product_code"),
                                  "currency": norm_code("currency"), "_pack_unit": F.lit("KG")})
              .withColumn("contract_price_kg", price_per_kg("breaks_price_1", "sale_um", "sale_measure", "_pack_unit", factors))
              .dropna(subset=keys))
    priced = interval_lookup(lines, agreed, keys, "invoice_date", "from_date", "to_date", ["from_date", "price_id"],
                             ["price_id", "contract_price_kg"])
    gap = (F.col("price_per_kg") - F.col("contract_price_kg")) * F.col("qty_kg")
    return priced.select("source_database", "invoice_num", "line_no", "cust_key", "product_key", "invoice_date", "price_per_kg",
                         "price_id", "contract_price_kg", gap.alias("gap_local"))


def _norm_label(c: str) -> F.Column:
    """Lower-cased, trimmed label with quotes and tabs removed."""
    return F.trim(F.lower(F.regexp_replace(F.col(c), "[\"'\t]", "")))


def team_focus(assignments: DataFrame) -> DataFrame:
    """Distinct normalised (customer group, team, focus); a group can still repeat."""
    return assignments.select(_norm_label("customer_group").alias("customer_group"), _norm_label("team").alias("team"),
                              _norm_label("focus").alias("focus")).distinct()


def price_book_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return price_book(t.table("contract_prices"), t.customer_master, t.product_packages, as_of)


def team_focus_job(spark: SparkSession, root: str) -> DataFrame:
    rows = landed_feed(spark, root, "team_assignments")
    return team_focus(rows.withColumnRenamed("cust_group", "customer_group"))


def contract_price_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    sales = invoice_fact(t.invoice_lines, t.product_packages, t.customer_master, t.rates)
    return published(spark, root, "contract_price_check", contract_price_check(sales, t.customer_master, t.table("contract_prices")))


CONTRACT_PRICE_CHECK_SQL = f"""
with s as ({INVOICE_VALUED_SQL}),
c as (select cust_key, nullif(upper(trim(cust_code)), '') as cust_code
      from (select *, row_number() over (partition by cust_key order by cust_name, source_database, system_id, cust_code) as n
            from customer_master) where n = 1),
l as (select row_number() over () as line, s.*, c.cust_code from s left join c using (cust_key) where ref_type = 'IN'),
p as (
  select distinct price_id, source_database, upper(trim(cust_id)) as cust_id, upper(trim(product_code)) as product_code,
    upper(trim(currency)) as currency, from_date, to_date,
    case when upper(trim(sale_um)) = 'E' then breaks_price_1::double / nullif(sale_measure::double, 0)
         else breaks_price_1::double * {factor_sql('sale_um')} end as kg_price
  from contract_prices
)
select l.source_database, invoice_num, line_no, cust_key, product_key, invoice_date, ppk as price_per_kg, price_id,
  kg_price as contract_price_kg, (ppk - kg_price) * qty_kg as gap_local
from l left join p on p.source_database = l.source_database and p.cust_id = l.cust_code and p.cust_id <> ''
  and p.product_code = upper(trim(l.product_code)) and p.product_code <> '' and p.currency = upper(trim(l.invoice_currency))
  and p.currency <> '' and invoice_date >= from_date and (to_date is null or invoice_date <= to_date)
qualify row_number() over (partition by line order by from_date desc nulls last, price_id desc) = 1
"""
