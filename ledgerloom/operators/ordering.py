"""Consecutive row numbers for report tables.

Report rows carry ``row_order`` 1..N so the order survives in a table.  For
outputs whose size grows with the data, the numbering is distributed: the
rows are range-partitioned on the full sort key and sorted inside each
partition, the partitions are materialised with a reliable checkpoint, and
each row's number is its partition's offset plus its position.  No single
task ever sees all rows.  A seeded random salt ends the sort key: it only
reorders rows that are equal on every key (in report tables, identical
copies), and it lets the range partitioner split a group of copies that
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_order", kind: str = "int") -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (1-based, consecutive); ``kind`` long for over 2^31 rows."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = list(order) + [F.col("_salt")]
    ranged = (df.withColumn("_salt", F.rand(seed=20261215))
              .repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .drop("_salt")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, numbered in a single window.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
            .drop("_part", "_local", "_offset"))


def number_small(df: DataFrame, order: Sequence[Column], name: str = "row_order") -> DataFrame:
    """Row numbers for a table bounded by construction (sources, levels)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the same ``keys`` up to and including this one in ``order``.

    Rows are ranged by keys and order, so those of a large key are spread over partitions; each adds
    up its own rows, and then the totals of the partitions before it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    here = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each key and partition that has some of it.
    ahead = ranged.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum")).withColumn("_ahead", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    return (ranged.withColumn("_local", F.sum(value).over(here)).join(ahead.drop("_sum"), [*keys, "_part"])
            .withColumn(name, F.col("_local") + F.col("_ahead")).drop("_local", "_ahead", "_part"))
