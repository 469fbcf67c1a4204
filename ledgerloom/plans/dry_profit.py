"""Price, cost and profit of products per kg of dry matter, which makes wet and dry grades comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.units import dry_kg
from ledgerloom.plans.sales import INVOICE_VALUED_SQL, invoice_fact
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables


def dry_profit(invoices: DataFrame, products: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales of each source, product and posting year in USD per dry kg.

    ``dry_share`` is the mean dry part of what was sold.  Lines without a weight, with a dry part that is
    unknown or 0, or without an amount in USD, only count in ``kg_left_out``.  A line without a cost costs nothing.
    """
    fact = invoice_fact(invoices, products, customers, rates).withColumn("_dry", dry_kg("_kg", "dry_pct", zero_is_dry=False))
    known = F.coalesce((F.col("_dry") != 0) & F.col("revenue_usd").isNotNull(), F.lit(False))

    def total(amount: str):
        return F.sum(F.when(known, F.col(amount)))

    sums = fact.groupBy("source_database", "product_code", F.substring("year_period", 1, 4).alias("posting_year")).agg(
        total("_kg").alias("kg"), total("_dry").alias("dry_kg"), total("revenue_usd").alias("revenue_usd"),
        F.when(F.max(known), F.coalesce(total("cogs_usd"), F.lit(0.0))).alias("cost_usd"),
        F.coalesce(F.sum(F.when(~known, F.col("_kg"))), F.lit(0.0)).alias("kg_left_out"))
    price, cost = (F.try_divide(c, "dry_kg") for c in ("revenue_usd", "cost_usd"))
    return sums.select("source_database", "product_code", "posting_year", "kg", "dry_kg", F.try_divide("dry_kg", "kg").alias("dry_share"),
                       price.alias("price_per_dry_kg"), cost.alias("cost_per_dry_kg"), (price - cost).alias("profit_per_dry_kg"), "kg_left_out")


def dry_profit_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return published(spark, root, "dry_profit", dry_profit(t.invoice_lines, t.product_packages, t.customer_master, t.rates))


DRY_PROFIT_SQL = f"""
with l as (select *, kg * dry_pct::double / 100 as dry from ({INVOICE_VALUED_SQL})),
s as (
  select source_database, product_code, left(year_period, 4) as posting_year, sum(kg) filter (ok) as kg, sum(dry) filter (ok) as dry,
    sum(revenue_usd) filter (ok) as revenue, case when bool_or(ok) then coalesce(sum(cogs_usd) filter (ok), 0) end as cost,
    coalesce(sum(kg) filter (not ok), 0) as left_out
  from (select *, coalesce(dry <> 0 and revenue_usd is not null, false) as ok from l) group by all
)
select source_database, product_code, posting_year, kg, dry as dry_kg, dry / nullif(kg, 0) as dry_share, revenue / nullif(dry, 0) as price_per_dry_kg,
  cost / nullif(dry, 0) as cost_per_dry_kg, revenue / nullif(dry, 0) - cost / nullif(dry, 0) as profit_per_dry_kg, left_out as kg_left_out
from s
"""
