"""Fiscal months of whole weeks, and sales by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.plans.sales import INVOICED_SALES_SQL, invoiced_sales
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

WEEKS_PER_MONTH = (4, 4, 5) * 4
CALENDAR_YEARS = (2000, 2050)
# Sources that close their books by calendar month.
CALENDAR_MONTH_SOURCES = ("SOUTHPORT", "HIGHCLIFF")
MAX_CALENDAR_DAYS = 200_000


def fiscal_calendar(spark: SparkSession, years: tuple[int, int] = CALENDAR_YEARS, weeks: Sequence[int] = WEEKS_PER_MONTH) -> DataFrame:
    """(fiscal_year, fiscal_month, period_start, period_end) of months of whole weeks.

    A year begins on the Monday nearest to 1 January; its last month takes the 53rd week of a long year.
    """
    starts = [sum(weeks[:n]) for n in range(len(weeks))]
    months = F.explode(F.array(*[F.struct(F.lit(n + 1).alias("month"), F.lit(7 * week).alias("days"),
                                          F.lit(7 * (week + weeks[n]) - 1 if n + 1 < len(weeks) else None).cast("int").alias("last"))
                                 for n, week in enumerate(starts)])).alias("m")

    def opening(year):
        return F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")

    year = F.col("fiscal_year")
    return (spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("fiscal_year")).select("fiscal_year", months)
            .select("fiscal_year", F.col("m.month").alias("fiscal_month"), F.date_add(opening(year), F.col("m.days")).alias("period_start"),
                    F.coalesce(F.date_add(opening(year), F.col("m.last")), F.date_sub(opening(year + 1), 1)).alias("period_end")))


def with_fiscal_period(rows: DataFrame, day: str, calendar: DataFrame, calendar_months: Sequence[str] = CALENDAR_MONTH_SOURCES) -> DataFrame:
    """Add the fiscal year, month, quarter and half of ``day``, and the first and last day of that month.

    Sources in ``calendar_months``, and days that ``calendar`` doesn't hold, take the calendar month; a NULL day has no period.
    """
    names = ("fiscal_year", "fiscal_month", "period_start", "period_end")
    # One row per day turns the range test into an equi-join; of overlapping months the first counts.
    days = (calendar.select(F.explode(F.sequence("period_start", "period_end")).alias(day), F.struct(*names).alias("_fiscal"))
            .groupBy(day).agg(F.min("_fiscal").alias("_fiscal")))
    month = F.struct(F.year(day).alias(names[0]), F.month(day).alias(names[1]), F.trunc(day, "month").alias(names[2]), F.last_day(day).alias(names[3]))
    by_week = ~F.coalesce(F.col("source_database").isin(*calendar_months), F.lit(False)) & F.col("_fiscal").isNotNull()
    period = F.when(by_week, F.col("_fiscal")).when(F.col(day).isNotNull(), month)
    found = rows.join(bounded_broadcast(days, MAX_CALENDAR_DAYS), day, "left").withColumn("_period", period)
    number = F.col("_period.fiscal_month")
    return found.select(*rows.columns, *[F.col("_period")[n].alias(n) for n in names],
                        F.ceil(number / 3).cast("int").alias("fiscal_quarter"), F.ceil(number / 6).cast("int").alias("fiscal_half"))


def fiscal_month_sales(sales: DataFrame, calendar: DataFrame, calendar_months: Sequence[str] = CALENDAR_MONTH_SOURCES) -> DataFrame:
    """Kg and revenue in USD of every source and fiscal month, per day of the month, and its change against the month a year before.

    Months have four or five weeks, so only amounts per day can be compared.
    """
    # Summed by day first, so only one row per source and day is looked up.
    daily = sales.groupBy("source_database", "invoice_date").agg(F.sum("qty_kg").alias("kg"), F.sum("revenue_usd").alias("revenue_usd"))
    keys = ("source_database", "fiscal_year", "fiscal_month", "fiscal_quarter", "fiscal_half", "period_start", "period_end")
    months = (with_fiscal_period(daily, "invoice_date", calendar, calendar_months).groupBy(*keys)
              .agg(F.sum("kg").alias("kg"), F.sum("revenue_usd").alias("revenue_usd"))
              .withColumn("days", F.datediff("period_end", "period_start") + 1)
              .withColumn("revenue_per_day", F.col("revenue_usd") / F.col("days")))
    before = months.select("source_database", (F.col("fiscal_year") + 1).alias("fiscal_year"), "fiscal_month",
                           F.col("revenue_per_day").alias("_before"))
    return (months.join(before, ["source_database", "fiscal_year", "fiscal_month"], "left")
            .select(*keys, "days", "kg", "revenue_usd", "revenue_per_day",
                    F.try_divide(F.col("revenue_per_day") - F.col("_before"), F.abs("_before")).alias("change")))


def fiscal_month_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    sales = invoiced_sales(t.invoice_lines, t.product_packages, t.customer_master, t.rates)
    return published(spark, root, "fiscal_month_sales", fiscal_month_sales(sales, fiscal_calendar(spark)))


FISCAL_MONTH_SALES_SQL = f"""
with y as (select y::int as y, date_trunc('week', make_date(y, 1, 4))::date as a, date_trunc('week', make_date(y + 1, 1, 4))::date as b
           from range(2000, 2051) t(y)),
w as (select y, m::int as m, a + 7 * wk as lo, case when m = 12 then b else a + 7 * (wk + n) end - 1 as hi
      from y, (values (1, 0, 4), (2, 4, 4), (3, 8, 5), (4, 13, 4), (5, 17, 4), (6, 21, 5), (7, 26, 4), (8, 30, 4), (9, 34, 5),
                      (10, 39, 4), (11, 43, 4), (12, 47, 5)) t(m, wk, n)),
s as (
  select source_database, case when f then y else year(invoice_date) end::int as y, case when f then m else month(invoice_date) end::int as m,
    case when f then lo else date_trunc('month', invoice_date)::date end as lo, case when f then hi else last_day(invoice_date) end as hi,
    sum(qty_kg) as kg, sum(revenue_usd) as usd
  from (select i.*, w.*, y is not null and source_database not in ('SOUTHPORT', 'HIGHCLIFF') as f
        from ({INVOICED_SALES_SQL}) i left join w on invoice_date between lo and hi)
  group by all
),
d as (select *, hi - lo + 1 as days, usd / (hi - lo + 1) as per_day from s)
select d.source_database, d.y as fiscal_year, d.m as fiscal_month, ((d.m + 2) // 3)::int as fiscal_quarter, ((d.m + 5) // 6)::int as fiscal_half,
  d.lo as period_start, d.hi as period_end, d.days, d.kg, d.usd as revenue_usd, d.per_day as revenue_per_day,
  (d.per_day - p.per_day) / nullif(abs(p.per_day), 0) as change
from d left join d p on p.source_database = d.source_database and p.y = d.y - 1 and p.m = d.m
"""
