"""Cash forecast: what customers and suppliers will pay and be paid, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.fx import latest_rates
from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date
from ledgerloom.functions.text import upper_trim
from ledgerloom.plans.receivables import OPEN_RECEIVABLES_SQL, conform_receivables, open_receivables
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

WEEKS = 13


def payments_due(vouchers: DataFrame, rates: DataFrame) -> DataFrame:
    """(source_database, due_date, usd) of open supplier vouchers, each once; debit memos are negative."""
    still_open = (F.col("closed") == F.lit(False)) & (F.col("open_amount") != 0) & (upper_trim("inv_status") != "VOIDED")
    spot = latest_rates(rates.filter("rate > 0"), "erp_spot").select(F.col("currency").alias("_currency"), F.col("rate").alias("_rate"))
    rows = vouchers.filter(still_open).dropDuplicates(["voucher_num"]).withColumn("_currency", upper_trim("entered_currency"))
    signed = F.when(upper_trim("voucher_type") == "DM", -F.col("open_amount")).otherwise(F.col("open_amount")).cast("double")
    return rows.join(spot, "_currency", "left").select("source_database", "due_date", (signed / F.coalesce("_rate", F.lit(1.0))).alias("usd"))


def cash_forecast(receivables: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = WEEKS) -> DataFrame:
    """Money in, money out and the running position of each source, and of all together (NULL).

    Week 0 is what is overdue, weeks 1 to ``weeks`` begin at ``as_of``, and one more takes what is due
    later or at no known date.
    """
    days = F.datediff("due_date", F.lit(as_date(as_of)))
    week = F.when(days < 0, 0).when(days < 7 * weeks, F.floor(days / 7) + 1).otherwise(weeks + 1).cast("int")
    none = F.lit(None).cast("double")
    moves = (receivables.select("source_database", "due_date", F.col("open_usd").alias("come"), none.alias("go"))
             .unionByName(payments.select("source_database", "due_date", none.alias("come"), F.col("usd").alias("go")))
             .groupBy("source_database", week.alias("week")).agg(F.sum("come").alias("come"), F.sum("go").alias("go")))
    total = moves.groupBy("week").agg(F.sum("come").alias("come"), F.sum("go").alias("go")).withColumn("source_database", F.lit(None).cast("string"))
    # Every source has all weeks, whether or not money moves in them.
    empty = F.explode(F.sequence(F.lit(0), F.lit(weeks + 1))).alias("week")
    sources = moves.select("source_database").distinct().unionByName(total.sparkSession.range(1).select(F.lit(None).cast("string").alias("source_database")))
    grid = sources.select("source_database", empty).withColumns({"come": F.lit(0.0), "go": F.lit(0.0)})
    sums = (moves.unionByName(total).unionByName(grid).groupBy("source_database", "week")
            .agg(F.sum("come").alias("in_usd"), F.sum("go").alias("out_usd")).withColumn("net_usd", F.col("in_usd") - F.col("out_usd")))
    return sums.withColumn("position_usd", F.sum("net_usd").over(Window.partitionBy("source_database").orderBy("week")))


def cash_forecast_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    due = open_receivables(conform_receivables(t.receivable_export), t.invoice_lines, t.customer_master, t.rates, as_of)
    return published(spark, root, "cash_forecast", cash_forecast(due, payments_due(t.table("payable_vouchers"), t.rates), as_of))


CASH_FORECAST_SQL = f"""
with m as (
  select source_database, due_date, open_usd as come, null::double as go from ({OPEN_RECEIVABLES_SQL})
  union all
  select source_database, due_date, null, case when upper(trim(voucher_type)) = 'DM' then -open_amount else open_amount end::double
    / coalesce((select arg_max(rate, period * 1e9 + rate) from rates r where rate_set = 'erp_spot' and rate > 0
                and r.source_currency = upper(trim(entered_currency))), 1)
  from (select distinct * from payable_vouchers)
  where closed = false and open_amount <> 0 and upper(trim(inv_status)) <> 'VOIDED'
),
w as (select *, case when due_date < date '2026-12-15' then 0 when due_date < date '2026-12-15' + 91 then (due_date - date '2026-12-15') // 7 + 1
                     else 14 end as week from m),
g as (select s.source_database, week from (select distinct source_database from m union all select null) s, generate_series(0, 14) t(week)),
s as (
  select g.source_database, g.week::int as week, coalesce(sum(come), 0) as in_usd, coalesce(sum(go), 0) as out_usd
  from g left join w on w.week = g.week and (g.source_database is null or w.source_database = g.source_database) group by all
)
select *, in_usd - out_usd as net_usd, sum(in_usd - out_usd) over (partition by source_database order by week) as position_usd from s
"""
