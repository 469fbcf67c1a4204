"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import splittable_join


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours, then its smaller ones, to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    large = (splittable_join(both, least, "u").filter(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
    low = large.groupBy("u").agg(F.min("v").alias("least"))
    small = splittable_join(large, low, "u").filter(F.col("v") > F.col("least")).select(F.col("v").alias("u"), "least")
    return small.unionByName(low).select("u", F.col("least").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (u, v); the component is its smallest node.

    Alternates large-star and small-star steps until every node points at the
    smallest node of its component, which takes about log(nodes) steps.  Each
    step is checkpointed, so neither lineage nor a node's links pile up.
    Self-links and repeated links are allowed; an empty table has no nodes.
    """
    state = (edges.filter(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint())
    tell = [F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0))]
    seen = state.agg(*tell).first()
    while seen[0]:
        state = _linked_to_least(state).checkpoint()
        now = state.agg(*tell).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
