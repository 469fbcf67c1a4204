"""Column functions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.periods import cube_period_key, shift_months, snap_to_period
from ledgerloom.functions.rules import AR_BUCKETS, STOCK_BUCKETS, bucket, counterparty
from ledgerloom.functions.text import (clean_text, parse_bool_lenient, parse_bool_strict, parse_packed_time,
                                       parse_plain_decimal)
from ledgerloom.functions.units import price_per_kg, sales_kg, stock_kg
from ledgerloom.plans.ledger import split_account


def test_plain_decimal_rejects_formatted_numbers(spark):
    df = spark.createDataFrame([("1234.50",), ("1,234.50",), (" 12.00",), ("",), ("\t",), ("n/a",), (None,),
                                ("-7",), ("+.5",)], "v string")
    got = [r[0] for r in df.select(parse_plain_decimal("v", 38, 2)).collect()]
    assert [None if g is None else float(g) for g in got] == [1234.5, None, 12.0, None, None, None, None, -7.0, 0.5]


def test_booleans_and_text(spark):
    df = spark.createDataFrame([(" true ",), ("FALSE",), ("Y",), ("1",), ("?",), (None,)], "v string")
    rows = df.select(parse_bool_strict("v"), parse_bool_lenient("v"), clean_text("v")).collect()
    assert [r[0] for r in rows] == [True, False, None, None, None, None]
    assert [r[1] for r in rows] == [True, False, True, True, None, None]
    assert rows[0][2] == "true" and rows[5][2] is None


def test_packed_time_and_periods(spark):
    df = spark.createDataFrame([("2026121410:05:00", "2026M3"), ("0", "2026M12"), ("", "bad"), (None, None)],
                               "t string, p string")
    rows = df.select(parse_packed_time("t").alias("t"), cube_period_key("p").alias("k")).collect()
    assert rows[0]["t"] == dt.datetime(2026, 12, 14, 10, 5)
    assert [r["t"] for r in rows[1:]] == [None, None, None]
    assert [r["k"] for r in rows] == [202603, 202612, None, None]
    assert shift_months(dt.date(2026, 3, 31), -1) == dt.date(2026, 2, 28)


def test_snap_to_period_ignores_years(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 20), "202604"), (dt.date(2026, 3, 20), "202602"),
                                (dt.date(2026, 3, 20), "202603"), (dt.date(2025, 12, 30), "202601")],
                               "d date, yp string")
    got = [r[0] for r in df.select(snap_to_period("d", "yp")).collect()]
    assert got == [dt.date(2026, 4, 1), dt.date(2026, 2, 28), dt.date(2026, 3, 20), dt.date(2026, 1, 31)]


def test_weights(spark):
    df = spark.createDataFrame(
        [(10.0, "E", 25.0, "LB", 5.0, "E"), (10.0, " kg ", 25.0, "KG", 5.0, "lb"), (10.0, None, 2.0, "MT", 5.0, "XX"),
         (10.0, "L", 2.0, "KG", 5.0, "KG"), (10.0, "E", 0.0, "KG", 5.0, "E")],
        "q double, u string, pm double, pu string, price double, pum string")
    rows = df.select(sales_kg("q", "u", "pm", "pu").alias("k"), stock_kg("q", "u", "pm", "pu").alias("s"),
                     price_per_kg("price", "pum", "pm", "pu").alias("p")).collect()
    assert abs(rows[0]["k"] - 10 * 25 / 2.2046) < 1e-9 and abs(rows[0]["p"] - 5 / 25 * 2.2046) < 1e-9
    assert rows[1]["k"] == 10.0 and abs(rows[1]["p"] - 5 * 2.2046) < 1e-9
    assert rows[2]["k"] == 10 * 2 / 0.001 and rows[2]["p"] is None
    assert rows[3]["k"] is None and rows[3]["s"] == 10.0      # unknown unit: NULL in sales, kg in stock
    assert rows[4]["k"] == 0.0 and rows[4]["s"] is None and rows[4]["p"] is None


def test_buckets_edges(spark):
    days = [-31, -30, -1, 0, 30, 31, 60, 61, 90, 91, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(bucket("d", AR_BUCKETS)).collect()]
    assert got == ["Due > 30 D", "Due < 30 D", "Due < 30 D", "PD 0 to 30 D", "PD 0 to 30 D", "PD 31 to 60 D",
                   "PD 31 to 60 D", "PD 61 to 90 D", "PD 61 to 90 D", "PD > 90 D", None]
    got = [r[0] for r in df.select(bucket("d", STOCK_BUCKETS, null_label=">180")).collect()]
    assert got[-1] == ">180" and got[4] == "0-30" and got[5] == "31-90"


def test_counterparty_rules(spark):
    # Remarks are made up for the test.
    df = spark.createDataFrame([("Interco charge - Customer: Acme Ltd ",), ("Vendor: Foo AG voucher 1",),
                                ("paid CUSTOMER: someone",), ("Batch absorption 5",), (None,),
                                ("Vendor: A then Customer: B",)], "remark string")
    got = [r[0] for r in df.select(counterparty("remark")).collect()]
    assert got == ["Acme Ltd", "Foo AG voucher 1", "", None, None, "A then Customer: B"]


def test_split_account(spark):
    df = spark.createDataFrame([("1234567890123456", "NORTHMILL"), ("1234567890123", "SOUTHPORT"),
                                ("123456789012", "EASTGATE"), ("999", "OTHER")], "a string, s string")
    got = [r[0] for r in df.select(split_account("a", "s")).collect()]
    assert got == ["12-34-56789012-3456", "12-34-56789-0123", "12-34-5678-9012", "999"]
