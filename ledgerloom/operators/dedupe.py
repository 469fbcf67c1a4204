"""Top-1 per key: master de-duplication and latest records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Callers pass a total order (ending in every remaining column) so the pick
    never depends on row arrival.  ``row_number() == 1`` is planned as a
    per-partition group limit before the sort, so only the winners travel.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))
