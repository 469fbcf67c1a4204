"""Promised stock on a few made-up lots and orders, and running totals of a key that holds most rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.ordering import running_total
from ledgerloom.plans.promises import stock_promises

DAY = dt.date(2026, 12, 15)


def test_lots_are_drawn_on_by_expiry_and_ship_date(spark):
    soon, later = DAY + dt.timedelta(1), DAY + dt.timedelta(9)
    lots = [("P", "b", "F1", 5.0, later), ("P", "a", "F1", 4.0, later), ("P", "c", "F1", 2.0, soon), ("P", "c", "F1", 1.0, None), ("P", "old", "F1", 9.0, DAY - dt.timedelta(1)),
            ("P", "z", "F1", 1.0, None), ("Q", "q", "F1", 1.0, None)]
    lines = [("P", 2, 1, later, 6.0), ("P", 1, 1, soon, 4.0), ("P", 1, 1, soon, 4.0), ("P", 3, 1, None, 10.0), ("R", 4, 1, soon, 2.0), ("P", 5, 1, soon, -1.0)]
    stock = spark.createDataFrame([("S", *r) for r in lots], "source_database string, product_key string, lot_code string, facility string, kg double, expiration_date date")
    orders = spark.createDataFrame([("S", *r) for r in lines], "source_database string, product_key string, order_num long, line_no int, ship_date date, open_kg double")
    got = sorted((r.order_num, r.status, r.lot_code or "", r.kg) for r in stock_promises(stock, orders, DAY).collect())
    assert got == [(1, "promised", "a", 1.0), (1, "promised", "c", 3.0), (2, "promised", "a", 3.0), (2, "promised", "b", 3.0),
                   (3, "promised", "b", 2.0), (3, "promised", "z", 1.0), (3, "short", "", 7.0), (4, "short", "", 2.0)]


def test_running_total_of_a_hot_key_is_spread(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("k"), "id", F.lit(1.0).alias("v"))
    total = running_total(rows, ["k"], [F.col("id").desc()], "v", "t")
    counted = {(r.k, r.id): r.t for r in total.collect()}
    assert counted["hot", 4999] == 1 and counted["hot", 1] == 4500 and counted["rare", 0] == 500 and len(set(counted.values())) == 4500
