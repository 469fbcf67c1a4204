"""Rules checked on a few rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import parse_plain_decimal
from ledgerloom.operators.joins import splittable_join
from ledgerloom.plans.cube import EmptyLoad
from ledgerloom.plans.production import production_cost_report, production_opex
from ledgerloom.plans.sales import KPI_COMPARISONS, kpi_windows, open_orders
from ledgerloom.sources.tables import ErpTables
from ledgerloom.streaming.cube_stream import cube_facts_stream_load


def test_stream_loads_files_older_than_a_week(spark, sf_dir, tmp_path):
    facts = ErpTables(spark, sf_dir).cube_facts.limit(100)
    for name in ("new", "old"):
        facts.coalesce(1).write.parquet(str(tmp_path / "in" / name))
    old = dt.datetime.now().timestamp() - 30 * 86_400
    for path in (tmp_path / "in" / "old").iterdir():
        os.utime(path, (old, old))
    load = lambda part: cube_facts_stream_load(spark, str(tmp_path / "in" / part), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert load("*").count() == 200


def test_open_order_weights(spark, sf_dir):
    """Packs weigh what the package says; weights are in the price's unit."""
    lines = [(1, "E", "KG", 10.0), (2, None, "LB", 10.0), (3, " ", "E", 10.0), (4, "KG", "LB", 10.0 / 2.2046), (5, "LB", "kg ", 10.0),
             (6, "KG", "E", 10.0), (7, "lb", "XX", None), (8, " e", None, 10.0), (9, "KG", None, None)]
    orders = spark.createDataFrame(
        [(num, 1, "WESTFORD", "c", "p", "BAG", dt.date(2026, 12, 1), dt.date(2026, 12, 9), "USD", Decimal(10), unit, Decimal(2), price_unit, "O",
          False, False) for num, unit, price_unit, _ in lines],
        "order_num long, line_no int, source_database string, cust_key string, product_key string, packaging_code string, order_date date, "
        "ship_date date, order_currency string, quantity_open decimal(13,2), qty_um string, gross_price decimal(18,4), price_um string, "
        "order_status string, cancelled boolean, closed boolean")
    t = ErpTables(spark, sf_dir)
    package = t.product_packages.limit(1).withColumns({
        "source_database": F.lit("WESTFORD"), "product_key": F.lit("p"), "packaging_code": F.lit("BAG"),
        "pack_measure": F.lit(Decimal("2204.60")), "pack_unit": F.lit("G")})
    customer = t.customer_master.limit(1).withColumn("cust_key", F.lit("c"))
    got = {r.order_num: r.open_kg for r in open_orders(orders, package, customer, t.rates).collect()}
    packs = {1, 2, 3, 8}
    want = {num: 10 * 2.2046 if num in packs else kg for num, _, _, kg in lines}
    assert got == pytest.approx(want)


def test_number_with_a_line_break_is_no_number(spark):
    texts = spark.createDataFrame([("12.00",), ("12.00\n",)], "x string")
    assert [r[0] for r in texts.select(parse_plain_decimal("x", 9, 2)).collect()] == [Decimal("12.00"), None]


def test_accounts_without_a_process_segment_are_dropped(spark):
    ledger = spark.createDataFrame([("S", "10-20", 2026, 12, 5.0)], "source_database string, account string, posting_year int, "
                                                                    "posting_period int, amount_usd double")
    opex = production_opex(ledger)
    assert opex.count() == 0
    assert [r.level for r in production_cost_report(opex).collect()] in ([], ["total"])


def test_windows_compare_with_the_previous_calendar_year():
    windows = kpi_windows(dt.date(2026, 12, 15))
    assert {windows[b] for _, b in KPI_COMPARISONS.values()} == {(dt.date(2025, 1, 1), dt.date(2026, 1, 1))}


def test_hot_key_of_a_grouped_side_is_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(300_000).repartition(16).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.rand(1).alias("x"))
        joined = splittable_join(rows, rows.groupBy("k").count(), "k")
        assert joined.filter("x >= 0").collect().__len__() == 300_000
        total = joined.agg(F.sum("count"), F.sum("x"))
        assert total.first()[0] == 150_000 ** 2 + 150_000
        total.collect()
        assert "skewed" in total._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
