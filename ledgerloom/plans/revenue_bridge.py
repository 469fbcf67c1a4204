"""Why invoiced revenue differs from last year's: volume, price, currency, new and lost business."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date, year_period_key
from ledgerloom.plans.sales import CONSTANT_CURRENCY_SALES_SQL, INVOICE_VALUED_SQL, restated_sales
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

EFFECTS = ("volume", "price", "currency", "new_business", "lost_business")


def revenue_bridge(restated: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per source and product, last year's revenue, five effects that lead to this year's, and this year's.

    Both years count from January to the month of ``as_of``.  The effects are found for each customer and product:
    currency is what this year's sales gained over last year's rates; the rest is new or lost
    business where one year has no sales, otherwise volume at last year's price, and price.
    """
    day = as_date(as_of)

    def within(year: int) -> Column:
        return F.col("year_period").between(f"{year}01", str(year_period_key(dt.date(year, day.month, 1))))

    this, last = within(day.year), within(day.year - 1)
    at_old_rate = F.coalesce("revenue_py_rate", "revenue_usd")

    def total(value: Column, years: Column) -> Column:
        return F.coalesce(F.sum(F.when(years, value)), F.lit(0.0))

    sums = (restated.filter(F.col("revenue_usd").isNotNull() & (this | last)).groupBy("source_database", "product_key", "cust_key")
            .agg(total(F.col("revenue_usd"), this).alias("r1"), total(F.col("revenue_usd"), last).alias("r0"),
                 total(F.col("qty_kg"), this).alias("q1"), total(F.col("qty_kg"), last).alias("q0"), total(at_old_rate, this).alias("c1"),
                 F.max(this).alias("now"), F.max(last).alias("before")))
    both = F.col("now") & F.col("before")
    volume = F.when(both & (F.col("q1") > 0) & (F.col("q0") > 0), (F.col("q1") - F.col("q0")) * F.col("r0") / F.col("q0")).otherwise(0.0)
    effects = sums.withColumn("volume", volume).withColumns({
        "price": F.when(both, F.col("c1") - F.col("r0") - F.col("volume")).otherwise(0.0),
        "currency": F.col("r1") - F.col("c1"),
        "new_business": F.when(~F.col("before"), F.col("c1")).otherwise(0.0),
        "lost_business": F.when(~F.col("now"), -F.col("r0")).otherwise(0.0)})
    return effects.groupBy("source_database", "product_key").agg(F.sum("r0").alias("last_year"), *[F.sum(e).alias(e) for e in EFFECTS],
                                                                 F.sum("r1").alias("this_year"))


def revenue_bridge_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    restated = restated_sales(t.invoice_lines, t.product_packages, t.customer_master, t.rates)
    return published(spark, root, "revenue_bridge", revenue_bridge(restated, as_of))


REVENUE_BRIDGE_SQL = f"""
with k as (select distinct source_database, invoice_num, line_no, cust_key, product_key, year_period, qty_kg from ({INVOICE_VALUED_SQL})),
l as (
  select k.*, c.revenue_usd as r, coalesce(c.revenue_py_rate, c.revenue_usd) as c, year_period between '202601' and '202612' as now
  from ({CONSTANT_CURRENCY_SALES_SQL}) c join k using (source_database, invoice_num, line_no)
  where c.revenue_usd is not null and (year_period between '202601' and '202612' or year_period between '202501' and '202512')
),
s as (
  select source_database, product_key, cust_key, coalesce(sum(r) filter (where now), 0) as r1, coalesce(sum(r) filter (where not now), 0) as r0,
    coalesce(sum(qty_kg) filter (where now), 0) as q1, coalesce(sum(qty_kg) filter (where not now), 0) as q0,
    coalesce(sum(c) filter (where now), 0) as c1, bool_or(now) as has1, bool_or(not now) as has0
  from l group by all
),
v as (select *, case when has1 and has0 and q1 > 0 and q0 > 0 then (q1 - q0) * r0 / q0 else 0 end as vol from s)
select source_database, product_key, sum(r0) as last_year, sum(vol) as volume, sum(case when has1 and has0 then c1 - r0 - vol else 0 end) as price,
  sum(r1 - c1) as currency, sum(case when has0 then 0 else c1 end) as new_business, sum(case when has1 then 0 else -r0 end) as lost_business,
  sum(r1) as this_year
from v group by all
"""
