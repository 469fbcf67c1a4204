"""One exchange-rate table without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

RATE_SETS = ("erp_average", "erp_spot")


def _month_number(period: Column) -> Column:
    return F.floor(period / 100) * 12 + period % 100 - 1


def monthly_rates(rates: DataFrame, rate_sets: Sequence[str] = RATE_SETS) -> DataFrame:
    """The last known rate of every series and month, and its age.

    A series is a rate set and currency.  All series cover the same months, from the first to the last
    with any rate.  A month's own rate is the largest positive one; a month without one takes the
    nearest earlier rate, and months before a series begins have none.
    """
    month = F.col("period") % 100
    known = (rates.filter(F.col("rate_set").isin(*rate_sets) & (F.col("rate") > 0) & month.between(1, 12))
             .groupBy("rate_set", "source_currency", _month_number(F.col("period")).alias("month")).agg(F.max("rate").alias("own")))
    first, last = known.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))
    grid = known.select("rate_set", "source_currency").distinct().select("rate_set", "source_currency", months.alias("month"))
    so_far = Window.partitionBy("rate_set", "source_currency").orderBy("month")
    latest = F.last(F.when(F.col("own").isNotNull(), F.struct("own", "month")), ignorenulls=True).over(so_far)

    def period(m: Column) -> Column:
        return (F.floor(m / 12) * 100 + m % 12 + 1).cast("int")

    return (grid.join(known, ["rate_set", "source_currency", "month"], "left").withColumn("latest", latest)
            .select("rate_set", "source_currency", period(F.col("month")).alias("period"), F.col("latest.own").alias("rate"),
                    period(F.col("latest.month")).alias("rate_period"), (F.col("month") - F.col("latest.month")).cast("int").alias("age_months"),
                    (F.lit(1.0) / F.col("latest.own")).alias("usd_per_local")))


def monthly_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "monthly_rates", monthly_rates(ErpTables(spark, root).rates))


MONTHLY_RATES_SQL = """
with k as (
  select rate_set, source_currency, make_date(period // 100, period % 100, 1) as m, max(rate) as own
  from rates where rate_set in ('erp_average', 'erp_spot') and rate > 0 and period % 100 between 1 and 12 group by all
),
g as (
  select * from (select distinct rate_set, source_currency from k),
    (select unnest(generate_series(min(m), max(m), interval 1 month))::date as m from k)
),
f as (select g.*, (select max(k.m) from k where k.rate_set = g.rate_set and k.source_currency = g.source_currency and k.m <= g.m) as rm from g)
select f.rate_set, f.source_currency, year(f.m) * 100 + month(f.m) as period, own as rate, year(rm) * 100 + month(rm) as rate_period,
  datediff('month', rm, f.m) as age_months, 1 / own as usd_per_local
from f left join k on k.rate_set = f.rate_set and k.source_currency = f.source_currency and k.m = f.rm
"""
