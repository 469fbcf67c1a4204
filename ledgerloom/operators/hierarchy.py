"""Flatten parent-child edges into root-to-member paths.

A single recursive CTE expands the paths, so Spark plans the whole walk;
``array_contains`` on the path stops a branch before it revisits a member,
which keeps cycles from looping.  Members under several parents get one
row per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast

BROADCAST_SEGMENTS = 500_000

# Each step extends a path by a one-edge or a two-edge segment; only paths
# that ended with a two-edge segment are extended again.  Every depth is
# still reached exactly once per path, in half as many iterations.
_WALK = """
with recursive walk(member_id, member_name, ids, names, sorts, depth, ext) as (
  select child_id, child_name, array(child_id), array(child_name), array(sibling_sort_order), 1, true
  from {edges} where parent_id = {root}
  union all
  select h.last_id, h.last_name, concat(w.ids, h.seg_ids), concat(w.names, h.seg_names),
         concat(w.sorts, h.seg_sorts), w.depth + h.len, h.len = 2
  from walk w join {hops} h on h.start_id = w.member_id
  where w.ext and not arrays_overlap(w.ids, h.seg_ids)
)
select member_id, member_name, ids, names, sorts, depth from walk
"""


def _segments(e: DataFrame) -> DataFrame:
    """One- and two-edge segments of the edge table (bounded by the edges' fan-out)."""
    one = e.select(F.col("parent_id").alias("start_id"), F.col("child_id").alias("last_id"),
                   F.col("child_name").alias("last_name"), F.array("child_id").alias("seg_ids"),
                   F.array("child_name").alias("seg_names"), F.array("sibling_sort_order").alias("seg_sorts"),
                   F.lit(1).alias("len"))
    a = e.alias("a")
    b = e.alias("b")
    two = (a.join(b, (F.col("b.parent_id") == F.col("a.child_id")) & (F.col("b.child_id") != F.col("a.child_id")))
           .select(F.col("a.parent_id").alias("start_id"), F.col("b.child_id").alias("last_id"),
                   F.col("b.child_name").alias("last_name"),
                   F.array(F.col("a.child_id"), F.col("b.child_id")).alias("seg_ids"),
                   F.array(F.col("a.child_name"), F.col("b.child_name")).alias("seg_names"),
                   F.array(F.col("a.sibling_sort_order"), F.col("b.sibling_sort_order")).alias("seg_sorts"),
                   F.lit(2).alias("len")))
    return one.unionByName(two)


def flatten_hierarchy(edges: DataFrame, levels: int, root: int = -2) -> DataFrame:
    """One row per root-to-member path with ``levels`` level columns.

    ``edges`` has parent_id, child_id, child_name and sibling_sort_order.
    Paths deeper than ``levels`` still appear, with full path strings.
    """
    spark = edges.sparkSession
    # Each recursion step re-plans and re-reads its inputs: materialise the
    # (small) edge and segment tables once, in the session's checkpoint
    # folder, so a step scans them instead of re-running the member-table
    # scan and its latest-load filter.
    e = edges.select("parent_id", "child_id", "child_name", "sibling_sort_order").checkpoint(eager=True)
    hops = bounded_broadcast(_segments(e).checkpoint(eager=True), BROADCAST_SEGMENTS)
    paths = spark.sql(_WALK.replace("{root}", str(int(root))), edges=e, hops=hops)
    parents = e.select(F.col("parent_id").alias("_parent")).distinct()
    out = paths.join(bounded_broadcast(parents, BROADCAST_SEGMENTS), paths["member_id"] == parents["_parent"], "left")
    cols = [
        F.col("member_id"), F.col("member_name"), F.col("depth").cast("int").alias("depth"),
        F.array_join(F.transform("ids", lambda x: x.cast("string")), ">").alias("id_path"),
        F.array_join("names", " > ").alias("name_path"),
        F.array_join(F.transform("sorts", lambda x: F.lpad(x.cast("string"), 20, "0")), "~").alias("sort_path"),
        F.col("_parent").isNull().alias("is_leaf"),
    ]
    for i in range(1, levels + 1):
        cols.append(F.try_element_at("ids", F.lit(i)).alias(f"level_{i}_id"))
        cols.append(F.try_element_at("names", F.lit(i)).alias(f"level_{i}_name"))
    return out.select(*cols)
