"""Stock promised to open orders, soonest-expiring lots to the earliest shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date
from ledgerloom.operators.joins import splittable_join
from ledgerloom.operators.ordering import running_total
from ledgerloom.plans.inventory import INVENTORY_VALUATION_SQL, inventory_valuation
from ledgerloom.plans.sales import OPEN_ORDERS_SQL, open_orders
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables

PRODUCT = ["source_database", "product_key"]
LEAST_KG = 0.01


def stock_promises(stock: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each open order line gets from which lot, and what it still lacks.

    A product's lots, laid end to end by expiration date, and its order lines, by ship date, are intervals
    on one axis of kilograms; a line draws on the lots that its interval meets.  The axis is cut into as many
    buckets as the product has lots and lines, which turns the search for them into an equi-join.
    """
    lots = (stock.filter((F.col("kg") > 0) & (F.col("expiration_date").isNull() | (F.col("expiration_date") >= F.lit(as_date(as_of)))))
            .groupBy(*PRODUCT, "lot_code", "facility").agg(F.sum("kg").alias("lot_kg"), F.min("expiration_date").alias("expiration_date")))
    lots = running_total(lots, PRODUCT, [F.col("expiration_date").asc_nulls_last(), F.col("lot_code"), F.col("facility")], "lot_kg", "lot_to") \
        .withColumn("lot_from", F.col("lot_to") - F.col("lot_kg"))
    lines = (orders.filter("open_kg > 0").dropDuplicates(["order_num", "line_no"])
             .select(*PRODUCT, "order_num", "line_no", "ship_date", "open_kg"))
    lines = running_total(lines, PRODUCT, [F.col("ship_date").asc_nulls_last(), F.col("order_num"), F.col("line_no")], "open_kg", "line_to") \
        .withColumn("line_from", F.col("line_to") - F.col("open_kg"))

    axis = (lots.select(*PRODUCT, F.col("lot_to").alias("end"), F.col("lot_kg")).unionByName(
        lines.select(*PRODUCT, F.col("line_to").alias("end"), F.lit(0.0).alias("lot_kg")))
        .groupBy(*PRODUCT).agg((F.max("end") / F.count(F.lit(1))).alias("width"), F.sum("lot_kg").alias("in_stock")).checkpoint())

    def bucket(kg):
        return F.floor(kg / F.col("width"))

    def cut(rows: DataFrame, kind: str) -> DataFrame:
        return rows.withColumn("bucket", F.explode(F.sequence(bucket(F.col(f"{kind}_from")), bucket(F.col(f"{kind}_to")))))

    lines = splittable_join(lines, axis, PRODUCT)
    begin, end = F.greatest("line_from", "lot_from"), F.least("line_to", "lot_to")
    met = splittable_join(cut(lines, "line"), cut(splittable_join(lots, axis.drop("in_stock"), PRODUCT), "lot").drop("width"), [*PRODUCT, "bucket"])
    # An interval that two share over several buckets counts where it begins.
    promised = met.filter(bucket(begin) == F.col("bucket")).withColumn("kg", end - begin)
    short = lines.withColumn("kg", F.col("line_to") - F.greatest("line_from", F.least("line_to", "in_stock")))
    none = F.lit(None).cast("string")
    columns = [*PRODUCT[:1], "order_num", "line_no", *PRODUCT[1:], "ship_date", "status", "lot_code", "facility", "kg"]
    return (promised.withColumn("status", F.lit("promised")).select(columns)
            .unionByName(short.withColumns({"status": F.lit("short"), "lot_code": none, "facility": none}).select(columns))
            .filter(F.col("kg") >= LEAST_KG))


def stock_promises_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    stock = inventory_valuation(t.stock_lots, t.product_packages, t.rates, as_of)
    orders = open_orders(t.order_lines, t.product_packages, t.customer_master, t.rates)
    return published(spark, root, "stock_promises", stock_promises(stock, orders, as_of))


STOCK_PROMISES_SQL = f"""
with s as (
  select source_database, product_key, lot_code, facility, sum(kg) as kg, min(expiration_date) as expires from ({INVENTORY_VALUATION_SQL})
  where kg > 0 and (expiration_date is null or expiration_date >= date '2026-12-15') group by all
),
l as (select *, sum(kg) over (partition by source_database, product_key order by expires nulls last, lot_code, facility) as upto from s),
o as (select distinct source_database, product_key, order_num, line_no, ship_date, open_kg from ({OPEN_ORDERS_SQL}) where open_kg > 0),
d as (select *, sum(open_kg) over (partition by source_database, product_key order by ship_date nulls last, order_num, line_no) as upto from o),
m as (
  select d.source_database, order_num, line_no, d.product_key, ship_date, 'promised' as status, lot_code, facility,
    least(d.upto, l.upto) - greatest(d.upto - open_kg, l.upto - kg) as kg
  from d join l on l.source_database = d.source_database and l.product_key = d.product_key
  union all
  select source_database, order_num, line_no, product_key, ship_date, 'short', null, null, least(open_kg, upto - coalesce(
    (select max(upto) from l where l.source_database = d.source_database and l.product_key = d.product_key), 0))
  from d
)
select * from m where kg >= 0.01
"""
