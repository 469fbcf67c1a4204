"""Market segments of sales and open orders, by ordered rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF
from ledgerloom.functions.rules import Rule, first_rule
from ledgerloom.functions.text import clean_text
from ledgerloom.operators.joins import bounded_broadcast, splittable_join
from ledgerloom.plans.dimensions import customer_records
from ledgerloom.plans.sales import ACTUALS_SQL, actuals
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

SEGMENT_RULES = (
    Rule("SAMPLES", {"product_class": ["SAMPLE"]}),
    Rule("REGIONAL", {"source_database": ["EASTGATE"], "cust_division": ["FOOD", "EXPORT"]}),
    Rule("TECHNICAL", {"product_class": ["FOOD"], "industry_code": ["TX"]}),
    Rule("INGREDIENTS", {"product_class": ["FOOD"]}),
    Rule("INDUSTRIAL", {"cust_division": ["INDUSTRIAL"]}),
)
# Segments that reports show instead of the one above.
REPORTING_OVERRIDES = (
    Rule("KEY ACCOUNTS", {"source_database": ["EASTGATE"], "group_name": [f"GRP{i:04d}" for i in range(50)]}),
    Rule("ADDITIVES", {"product_code": ["AD*"]}),
)
# Orders that don't count as sales: source, first and last order number.
BLOCKED_RANGES = (("EASTGATE", 500_000_100, 500_000_299), ("WESTFORD", 500_000_100, 500_000_299))
MAX_BLOCKED = 1_000_000


def blocked_orders(spark: SparkSession, ranges: Sequence[tuple[str, int, int]] = BLOCKED_RANGES) -> DataFrame:
    """(source_database, order_num) of ranges of order numbers."""
    table = spark.createDataFrame(list(ranges), "source_database string, first long, last long")
    return table.select("source_database", F.explode(F.sequence("first", "last")).alias("order_num"))


def drop_blocked(rows: DataFrame, blocked: DataFrame) -> DataFrame:
    """Rows whose order is not blocked.  In a source with blocked orders a row without an order number is dropped, too."""
    unknown = blocked.select("source_database").distinct().withColumn("order_num", F.lit(None).cast("long"))
    listed = bounded_broadcast(blocked.select("source_database", "order_num").unionByName(unknown).toDF("_source", "_order"), MAX_BLOCKED)
    return rows.join(listed, (rows["source_database"] == listed["_source"]) & rows["order_num"].eqNullSafe(listed["_order"]), "left_anti")


def segmented_sales(sales: DataFrame, customers: DataFrame, blocked: DataFrame, rules: Sequence[Rule] = SEGMENT_RULES,
                    overrides: Sequence[Rule] = REPORTING_OVERRIDES) -> DataFrame:
    """Every sale and open order that is not blocked, with its market and reporting segment.

    The first rule whose conditions all hold gives the segment.  Without one, an invoice is OTHER and an order
    has none yet.  Reports show the first fitting override instead.  Rules may test any column of ``sales``
    and of the customer's master record.
    """
    cust = customer_records(customers).select("cust_key", "cust_division", "industry_code",
                                              F.coalesce(clean_text("group_id"), F.col("cust_name")).alias("group_name"))
    rows = splittable_join(drop_blocked(sales, blocked), cust, "cust_key", "left")
    segment = first_rule(rules, F.when(F.col("doc_kind") == "invoice", F.lit("OTHER")))
    return (rows.withColumn("segment", segment).withColumn("reporting_segment", first_rule(overrides, F.col("segment")))
            .select("doc_kind", "source_database", "doc_num", "line_no", "order_num", "period_date", "qty_kg", "revenue_usd",
                    "segment", "reporting_segment"))


def segmented_sales_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, blocked: DataFrame | None = None,
                        rules=SEGMENT_RULES, overrides=REPORTING_OVERRIDES) -> DataFrame:
    t = ErpTables(spark, root)
    sales = actuals(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, as_of)
    segments = segmented_sales(sales, t.customer_master, blocked or blocked_orders(spark), rules, overrides)
    return published(spark, root, "segmented_sales", segments)


SEGMENTED_SALES_SQL = f"""
with c as (
  select cust_key, upper(trim(cust_division)) as division, upper(trim(industry_code)) as industry,
    upper(trim(coalesce(nullif(trim(group_id), ''), cust_name))) as group_name
  from (select *, row_number() over (partition by cust_key order by cust_name, source_database, system_id, cust_code, group_id,
          cust_division, customer_class, industry_code) as n from customer_master) where n = 1
),
s as (
  select a.*, c.group_name,
    case when upper(trim(product_class)) = 'SAMPLE' then 'SAMPLES'
         when source_database = 'EASTGATE' and division in ('FOOD', 'EXPORT') then 'REGIONAL'
         when upper(trim(product_class)) = 'FOOD' and industry = 'TX' then 'TECHNICAL'
         when upper(trim(product_class)) = 'FOOD' then 'INGREDIENTS'
         when division = 'INDUSTRIAL' then 'INDUSTRIAL'
         when doc_kind = 'invoice' then 'OTHER' end as segment
  from ({ACTUALS_SQL}) a left join c using (cust_key)
  where source_database not in ('EASTGATE', 'WESTFORD') or order_num not between 500000100 and 500000299
)
select doc_kind, source_database, doc_num, line_no, order_num, period_date, qty_kg, revenue_usd, segment,
  case when source_database = 'EASTGATE' and regexp_full_match(group_name, 'GRP00[0-4][0-9]') then 'KEY ACCOUNTS'
       when upper(trim(product_code)) like 'AD%' then 'ADDITIVES' else segment end as reporting_segment
from s
"""
