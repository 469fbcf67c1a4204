"""Join helpers: size-checked broadcasts and joins whose hot keys can be split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is left
    unhinted, so the planner falls back to a shuffled join, and adaptive
    execution can still switch it to a broadcast at runtime.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def splittable_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` whose hot keys adaptive execution can split.

    Spark splits a skewed join only when both sides come straight from a
    shuffle made for it.  A side grouped or de-duplicated on the join key
    keeps its own partitioning and so blocks the split.  One more key,
    derived from the others, makes Spark shuffle that side for the join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    spread = "_spread_" + keys[0]
    return (left.withColumn(spread, F.hash(*keys)).join(right.withColumn(spread, F.hash(*keys)), [*keys, spread], how)
            .drop(spread))
