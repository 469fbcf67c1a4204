"""Relational operators: hierarchies, numbering, newest exports, load guards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.hierarchy import flatten_hierarchy
from ledgerloom.operators.ordering import number_rows
from ledgerloom.sources.catalogue import Catalogue
from ledgerloom.sources.snapshots import LoadRefused, full_load, newest_export


def test_hierarchy_paths_cycles_and_shared_members(spark):
    edges = spark.createDataFrame(
        [(-2, 1, "root", 1), (1, 2, "a", 2), (1, 3, "b", 1), (2, 4, "leaf", 1), (3, 4, "leaf", 1),
         (4, 2, "a", 1),            # edge back up: a path stops before revisiting 2
         (8, 9, "x", 1), (9, 8, "y", 1),   # a detached cycle gives no rows
         (77, 5, "orphan", 1)],
        "parent_id long, child_id long, child_name string, sibling_sort_order long")
    rows = {r["id_path"]: r for r in flatten_hierarchy(edges, 3).collect()}
    assert set(rows) == {"1", "1>2", "1>3", "1>2>4", "1>3>4", "1>3>4>2"}
    deep = rows["1>3>4>2"]
    assert deep["depth"] == 4 and deep["level_3_id"] == 4 and deep["name_path"] == "root > b > leaf > a"
    assert rows["1>2"]["sort_path"] == "00000000000000000001~00000000000000000002"
    assert rows["1>3"]["is_leaf"] is False and rows["1>2"]["is_leaf"] is False
    assert rows["1"]["level_2_id"] is None


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    out = number_rows(df.repartition(13), [F.col("k").desc(), F.col("id")]).collect()
    orders = sorted(r["row_order"] for r in out)
    assert orders == list(range(1, 5001))
    first = min(out, key=lambda r: r["row_order"])
    assert first["k"] == 96 and first["id"] == 96


def test_newest_export_and_guard(spark, tmp_path):
    rows = [("landing/a/X/2026/12/30/06/X_20261230_060000.csv", "A", 1),
            ("landing/a/X/2026/12/31/06/X_20261231_060000.csv", "A", 2),
            ("landing/a/X/2026/12/31/06/X_20261231_060000.csv", "A", 2),
            ("landing/b/X/2026/12/24/06/X_20261224_060000.csv", "B", 3)]
    df = spark.createDataFrame(rows, "source_file string, source_database string, v int")
    got = sorted(r["v"] for r in newest_export(df).collect())
    assert got == [2, 2, 3]
    catalogue = Catalogue(spark, str(tmp_path))
    assert catalogue.publish("x", newest_export(df), **full_load(2)).asDict() == {"rows": 3, "sources": 2}
    for partial, sources in ((newest_export(df), 3), (df.filter("false"), 0)):
        with pytest.raises(LoadRefused):
            catalogue.publish("x", partial, **full_load(sources))
    assert catalogue.read("x").count() == 3


def test_number_rows_splits_a_large_group_of_copies(spark):
    # Nine in ten rows are identical copies; they must not sit in one partition.
    copies = spark.range(0, 9000).select(F.lit(1).alias("k"), F.lit("same").alias("v"))
    others = spark.range(0, 1000).select((F.col("id") + 2).alias("k"), F.lit("other").alias("v"))
    out = number_rows(copies.unionByName(others), [F.col("k"), F.col("v")])
    per_part = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 9000
    rows = out.collect()
    assert sorted(r["row_order"] for r in rows) == list(range(1, 10001))
    assert all(r["k"] == 1 for r in rows if r["row_order"] <= 9000)
