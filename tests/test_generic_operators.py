"""Generic operators on small rows made up for these tests: specs, intervals, prefixes, names and rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.conform import Field, conform
from ledgerloom.functions.rules import Rule, first_pattern, first_rule
from ledgerloom.operators.lookups import interval_lookup, longest_prefix, name_lookup
from ledgerloom.plans.parties import PARTY_PATTERNS
from ledgerloom.plans.segments import drop_blocked


def test_conform_spec(spark):
    raw = spark.createDataFrame([(" a ", "1,2", "01/31/2026", "yes", "2/3/2026 1:31:34 PM", "None")],
                                "k string, n string, d string, b string, t string, x string")
    spec = [Field("key", "k"), Field("num", "n", "decimal", (18, 2)), Field("day", "d", "date", "MM/dd/yyyy"),
            Field("flag", "b", "bool_words"), Field("at", "t", "timestamp", "M/d/yyyy h:mm:ss a"),
            Field("partner", "x", "text_none")]
    r = conform(raw, spec).first()
    assert r["key"] == "a" and r["num"] is None and r["day"] == dt.date(2026, 1, 31) and r["flag"] is True
    assert r["at"] == dt.datetime(2026, 2, 3, 13, 31, 34) and r["partner"] is None


def test_interval_lookup_equals_search_of_all(spark):
    """Overlapping, open, reversed and repeated intervals, days at their ends, keys without any."""
    rng, day = random.Random(4), lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    intervals = [(rng.choice("ab"), day(start := rng.randrange(900)), None if rng.random() < .2 else day(start + rng.randrange(-5, 400)), i, f"v{i}")
                 for i in range(120)]
    intervals += intervals[:5] + [("a", day(10), day(2000), 500, "long"), (None, day(0), None, 501, "lost")]
    rows = [(i, rng.choice(["a", "b", "c", None]), day(rng.randrange(-30, 950))) for i in range(400)] + [(400, "a", None)]
    got = interval_lookup(spark.createDataFrame(rows, "i int, k string, d date"),
                          spark.createDataFrame(intervals, "k string, begin date, end date, id int, v string"), ["k"], "d", "begin", "end",
                          ["begin", "id"], ["v"], bucket_days=30)

    def best(k, d):
        fits = [(b, i, v) for key, b, e, i, v in intervals if k == key and d and b <= d and (e is None or d <= e) and k]
        return max(fits)[2] if fits else None
    assert sorted(tuple(r)[::3] for r in got.collect()) == [(i, best(k, d)) for i, k, d in rows]


def test_longest_prefix_wins(spark):
    prefixes = [("S", "", "all"), ("S", "10", "ten"), ("S", "10-05", "labs"), ("S", "10-05", "zzz"), ("T", "9", "nine")]
    rows = [("S", "10-05-1"), ("S", "10-04"), ("S", "1"), ("S", None), ("T", "8"), ("T", "9"), ("U", "10")]
    got = longest_prefix(spark.createDataFrame(rows, "s string, a string"), spark.createDataFrame(prefixes, "s string, prefix string, c string"),
                         "s", "a", ["c"])
    assert {tuple(r)[:2]: r.c for r in got.collect()} == {
        ("S", "10-05-1"): "labs", ("S", "10-04"): "ten", ("S", "1"): "all", ("S", None): None, ("T", "8"): None, ("T", "9"): "nine", ("U", "10"): None}
    moved = longest_prefix(got.drop("c"), spark.createDataFrame([], "s string, prefix string, c string"), "s", "a", ["c"])
    assert moved.count() == len(rows) and moved.filter("c is not null").isEmpty()


def test_names_match_by_letters_and_digits(spark):
    masters = spark.createDataFrame([("S", "k1", "Acme, Inc."), ("S", "k1", "Acme (old)"), ("S", "k2", "Caf\u00e9 9"), ("S", "k3", "Twin"), ("S", "k4", "TWIN!"),
                                     ("S", "k5", "..."), ("T", "k6", "Acme Inc")], "s string, master_key string, master_name string")
    names = {"ACME inc": ("k1", 1), "acmeold": ("k1", 1), "cafe 9": (None, 0), "CAF\u00c9-9": ("k2", 1), "twin": (None, 2), "?!": (None, 0), None: (None, 0)}
    rows = spark.createDataFrame([("S", n) for n in names], "s string, n string")
    assert {r.n: (r.master_key, r.masters) for r in name_lookup(rows, masters, ["s"], "n").collect()} == names


def test_first_pattern_that_fits_names_the_party(spark):
    remarks = {"Charge - CUSTOMER: Vendor: X ": ("customer", "Vendor: X"), "vendor: Y Ltd Voucher 12": ("supplier", "Y Ltd"),
               "Vendor: Z voucher 12a": ("supplier", "Z voucher 12a"), "vendor:  voucher 1": None, "Customer:": None, "": None, None: None,
               "customer: two\nlines": ("customer", "two\nlines")}
    rows = spark.createDataFrame([(r,) for r in remarks], "r string").withColumn("p", first_pattern("r", PARTY_PATTERNS))
    assert {r.r: r.p and tuple(r.p) for r in rows.collect()} == remarks
    turned = rows.withColumn("p", first_pattern("r", PARTY_PATTERNS[::-1])).filter("r like '%Voucher 12'")
    assert turned.first().p.name == "Y Ltd Voucher 12"


def test_order_of_rules_decides(spark):
    rules = [Rule("both", {"a": ["x"], "b": ["y", "z*"]}), Rule("one", {"a": ["X "]})]
    rows = spark.createDataFrame([(" X", "Zed"), ("x", "q"), ("x", None), (None, "y"), ("w", "y")], "a string, b string")
    label = lambda some: [r[0] for r in rows.select(first_rule(some, F.lit("other"))).collect()]
    assert label(rules) == ["both", "one", "one", "other", "other"]
    assert label(rules[::-1]) == ["one", "one", "one", "other", "other"]


def test_blocked_orders_take_unknown_ones_of_their_source_along(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("A", None), ("B", 1), ("B", None)], "source_database string, order_num long")
    blocked = spark.createDataFrame([("A", 1)], "source_database string, order_num long")
    assert sorted(tuple(r) for r in drop_blocked(rows, blocked).collect() if r[1]) == [("A", 2), ("B", 1)]
    assert drop_blocked(rows, blocked).filter("order_num is null").count() == 1
    assert drop_blocked(rows, blocked.limit(0)).count() == 5
