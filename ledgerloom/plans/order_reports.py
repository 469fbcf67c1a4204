"""Order report tables: new orders, open orders and the weekly order audit.

Line rows are numbered with the distributed numbering of
``operators.ordering``; subtotals are map-side aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF_TS
from ledgerloom.operators.ordering import number_rows
from ledgerloom.plans.sales import new_orders, open_orders, order_audit
from ledgerloom.sources.tables import ErpTables



def _lines_with_totals(lines: DataFrame, ship_desc: bool) -> DataFrame:
    """Line rows, one subtotal per source and a total, numbered in report order."""
    detail = lines.select(F.lit("line").alias("level"), "source_database", F.col("order_num").alias("doc_num"),
                          "line_no", "ship_date", F.col("open_kg").alias("kg"),
                          F.col("open_revenue_usd").alias("revenue_usd"))
    sums = [F.sum("kg").alias("kg"), F.sum("revenue_usd").alias("revenue_usd")]
    per_source = (detail.groupBy("source_database").agg(*sums)
                  .select(F.lit("source").alias("level"), "source_database",
                          F.lit(None).cast("bigint").alias("doc_num"), F.lit(None).cast("int").alias("line_no"),
                          F.lit(None).cast("date").alias("ship_date"), "kg", "revenue_usd"))
    total = (detail.agg(*sums)
             .select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("source_database"),
                     F.lit(None).cast("bigint").alias("doc_num"), F.lit(None).cast("int").alias("line_no"),
                     F.lit(None).cast("date").alias("ship_date"), "kg", "revenue_usd"))
    rows = detail.unionByName(per_source).unionByName(total)
    ship = F.col("ship_date").desc_nulls_last() if ship_desc else F.col("ship_date").asc_nulls_last()
    order = [(F.col("level") == "total").cast("int"), F.col("source_database").asc_nulls_last(),
             (F.col("level") == "source").cast("int"), ship, F.col("doc_num").asc_nulls_last(),
             F.col("line_no").asc_nulls_last()]
    return number_rows(rows, order).select("level", "source_database", "doc_num", "line_no", "ship_date", "kg",
                                           "revenue_usd", "row_order")


def new_orders_report(new_lines: DataFrame) -> DataFrame:
    """The last day's new order lines by source, latest ship date first."""
    return _lines_with_totals(new_lines, ship_desc=True)


def open_orders_report(open_lines: DataFrame) -> DataFrame:
    """All open order lines by ship date (missing dates last), with totals."""
    return _lines_with_totals(open_lines, ship_desc=False)


def order_audit_report(audit_lines: DataFrame) -> DataFrame:
    """Count, value and weight of the week's new order lines per source, with a total."""
    sums = [F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("open_revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
            F.coalesce(F.sum("open_kg"), F.lit(0.0)).alias("kg")]
    per_source = audit_lines.groupBy("source_database").agg(*sums).withColumn("level", F.lit("source"))
    total = audit_lines.agg(*sums).withColumn("level", F.lit("total")) \
        .withColumn("source_database", F.lit(None).cast("string"))
    return per_source.unionByName(total).select("level", "source_database", "orders", "revenue_usd", "kg")


def new_orders_report_job(spark: SparkSession, root: str, as_of_ts=DEFAULT_AS_OF_TS) -> DataFrame:
    t = ErpTables(spark, root)
    return new_orders_report(new_orders(t.order_lines, t.product_packages, t.customer_master, t.rates, as_of_ts))


def open_orders_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return open_orders_report(open_orders(t.order_lines, t.product_packages, t.customer_master, t.rates))


def order_audit_report_job(spark: SparkSession, root: str, as_of_ts=DEFAULT_AS_OF_TS) -> DataFrame:
    t = ErpTables(spark, root)
    return order_audit_report(order_audit(t.order_lines, t.product_packages, t.customer_master, t.rates, as_of_ts))


def _report_sql(lines_sql: str, ship_order: str) -> str:
    return f"""
with l as ({lines_sql}),
r as (
  select 'line' as level, source_database, order_num as doc_num, line_no, ship_date, open_kg as kg,
         open_revenue_usd as revenue_usd from l
  union all
  select 'source', source_database, null, null, null, sum(open_kg), sum(open_revenue_usd) from l
  group by source_database
  union all
  select 'total', null, null, null, null, sum(open_kg), sum(open_revenue_usd) from l
)
select *, (row_number() over (order by level = 'total', source_database nulls last, level = 'source',
                               ship_date {ship_order} nulls last, doc_num nulls last, line_no nulls last))::int
          as row_order
from r
"""


def _audit_sql() -> str:
    from ledgerloom.plans.sales import ORDER_AUDIT_7D_SQL
    return f"""
with l as ({ORDER_AUDIT_7D_SQL})
select 'source' as level, source_database, count(*) as orders, coalesce(sum(open_revenue_usd), 0) as revenue_usd,
  coalesce(sum(open_kg), 0) as kg from l group by source_database
union all
select 'total', null, count(*), coalesce(sum(open_revenue_usd), 0), coalesce(sum(open_kg), 0) from l
"""


def _reports():
    from ledgerloom.plans.sales import NEW_ORDERS_24H_SQL, OPEN_ORDERS_SQL
    return _report_sql(NEW_ORDERS_24H_SQL, "desc"), _report_sql(OPEN_ORDERS_SQL, "asc")


NEW_ORDERS_REPORT_SQL, OPEN_ORDERS_REPORT_SQL = _reports()
ORDER_AUDIT_REPORT_SQL = _audit_sql()
