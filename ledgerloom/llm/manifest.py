"""Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each group are the leaves of a tree, in order; up to 16 nodes side by
side have one parent.  The groups' roots are in turn the leaves of a last tree,
whose root stands for the whole dataset.

Trees are built by many tasks.  A builder takes an aligned run of 4096 nodes and
logs them and the three levels above them in the order in which they complete
(postorder).  The runs' tops are the nodes of the next round.  In a postorder log
the sizes of the subtrees alone tell where a node is, so a proof takes its siblings
from the log by computed positions, without pointers or a search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.operators.ordering import number_rows

FANOUT = 16
RUN_LEVELS = 3
RUN = FANOUT ** RUN_LEVELS
BROADCAST_GROUPS = 100_000
TOP = 0  # the tree of the groups' roots; the groups' trees are numbered from 1

NODE = "tree long, at long, total long, digest string"
LOG = "tree long, run long, total long, nodes array<string>"
PATH = "array<struct<left: string, right: string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 over columns, each as its UTF-8 length, a colon and its text; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """Levels until one node is left, at most those of a run."""
    levels = 0
    while nodes > 1 and levels < RUN_LEVELS:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def completion_order(leaves: Sequence[str], levels: int) -> list[str]:
    """The nodes of the tree over ``leaves``, each right after the last of its children."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for n, leaf in enumerate(leaves, 1):
        log.append(leaf)
        waiting[0].append(leaf)
        for level in range(levels):
            if n < len(leaves) and len(waiting[level]) < FANOUT:
                break
            log.append(digest("".join(waiting[level])))
            waiting[level].clear()
            waiting[level + 1].append(log[-1])
    return log


def positions(level: int, leaves: int, levels: int) -> np.ndarray:
    """Where a log in completion order has the nodes of ``level``, from left to right.

    A node completes with its last leaf.  By then every node up to its own level that
    covers leaves so far is complete, and above it those that ended before it began.
    """
    nodes = np.arange(-(-leaves // FANOUT ** level))
    begin, end = nodes * FANOUT ** level, np.minimum((nodes + 1) * FANOUT ** level, leaves)
    below = sum(-(-end // FANOUT ** k) for k in range(level + 1))
    return below + sum(begin // FANOUT ** k for k in range(level + 1, levels + 1)) - 1


def _log_run(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    total = nodes["total"][0].as_py()
    log = completion_order(nodes["digest"].to_pylist(), RUN_LEVELS if total > RUN else levels_above(total))
    return pa.table({"tree": [key[0].as_py()], "run": [key[1].as_py()], "total": [total], "nodes": [log]},
                    pa.schema([("tree", pa.int64()), ("run", pa.int64()), ("total", pa.int64()), ("nodes", pa.list_(pa.string()))]))


def _run() -> Column:
    return F.floor(F.col("at") / RUN).cast("long").alias("run")


@dataclass(frozen=True)
class Manifest:
    """Where the log of a dataset's trees is, and what it vouches for.

    ``leaves``: the rows given, with ``tree``, ``at`` (place in the tree), ``total`` and
    ``subroot`` (root of their group).  ``rounds`` and ``top_rounds``: the log folders of
    the groups' trees and of the tree above them, lowest levels first.
    """
    root: str | None
    leaves: DataFrame
    rounds: tuple[str, ...]
    top_rounds: tuple[str, ...]


def _grow(nodes: DataFrame, folder: str) -> tuple[DataFrame | None, tuple[str, ...]]:
    """Log the trees over ``nodes`` (tree, at, total, digest), round by round; return their roots and the log's folders."""
    spark, roots, rounds = nodes.sparkSession, None, []
    while True:
        rounds.append(f"{folder}/round={len(rounds)}")
        nodes.select("tree", "at", "total", "digest", _run()).groupBy("tree", "run").applyInArrow(_log_run, LOG) \
            .write.parquet(rounds[-1])
        tops = spark.read.parquet(rounds[-1]).select("tree", "run", "total", F.element_at("nodes", -1).alias("digest"))
        ended = tops.filter(F.col("total") <= RUN).select("tree", "digest")
        roots = ended if roots is None else roots.unionByName(ended)
        nodes = tops.filter(F.col("total") > RUN).select("tree", F.col("run").alias("at"),
                                                         F.ceil(F.col("total") / RUN).alias("total"), "digest")
        if nodes.isEmpty():
            return roots, tuple(rounds)


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], folder: str) -> Manifest:
    """Build the trees over ``rows``, which have a ``leaf`` digest, and log them in the new folder ``folder``.

    Each value of the column ``group`` has a tree, NULL too; groups follow each other in
    binary order, NULL first.  Leaves are ordered by ``order``, NULL first, then by digest, so
    repeated rows leave no doubt about the tree.  Columns named tree, at, total or subroot are
    replaced.  An empty table has no root.
    """
    rows = rows.drop("tree", "at", "total", "subroot")
    numbered = number_rows(rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))),
                           [F.col("_group"), *map(F.col, order), F.col("leaf")], "_row", "long")
    groups = number_rows(numbered.groupBy("_group").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("total")),
                         [F.col("_group")], "tree", "long").checkpoint()
    placed = numbered.join(bounded_broadcast(groups, BROADCAST_GROUPS), "_group").withColumn("at", F.col("_row") - F.col("_first"))
    subroots, rounds = _grow(placed.select("tree", "at", "total", F.col("leaf").alias("digest")), f"{folder}/groups")
    trees = groups.count()
    top, top_rounds = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"),
                                            F.lit(trees).cast("long").alias("total"), "digest"), f"{folder}/top")
    root = top.first()
    leaves = placed.join(bounded_broadcast(subroots.withColumnRenamed("digest", "subroot"), BROADCAST_GROUPS), "tree")
    return Manifest(root["digest"] if root else None, leaves.drop("_group", "_row", "_first"), rounds, top_rounds)


def _siblings(log: np.ndarray, leaves: int, levels: int, wanted: np.ndarray, above: list[dict]) -> list[list[dict]]:
    """For each wanted leaf, the digests left and right of its path, level by level, then ``above``."""
    paths: dict[int, list[dict]] = {0: above}
    for level in reversed(range(levels)):
        places = positions(level, leaves, levels)
        needed = np.unique(wanted // FANOUT ** level).tolist()
        lower = {}
        for node in needed:
            first = node // FANOUT * FANOUT
            run = log[places[first:first + FANOUT]]
            here = {"left": "".join(run[:node - first]), "right": "".join(run[node - first + 1:])}
            lower[node] = [here, *paths[node // FANOUT]]
        paths = lower
    return [paths[node] for node in wanted.tolist()]


def _prove_run(wanted: pa.Table, logs: pa.Table) -> pa.Table:
    total = wanted["total"][0].as_py() if len(wanted) else 0
    found = []
    if len(wanted):
        run = wanted["run"][0].as_py()
        log = np.array(logs["nodes"][0].as_py(), dtype=object)
        found = _siblings(log, min(RUN, total - run * RUN), RUN_LEVELS if total > RUN else levels_above(total),
                          wanted["at"].to_numpy() - run * RUN, logs["above"][0].as_py())
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return wanted.drop(["run"]).append_column("path", pa.array(found, kind))


def _prove(wanted: DataFrame, rounds: Sequence[str], ended: DataFrame | None) -> DataFrame:
    """Add ``path`` to ``wanted`` (tree, at, total, ...).  ``ended`` has the paths (tree, above) above the trees' roots."""
    spark = wanted.sparkSession
    logs = spark.read.parquet(rounds[0]).select("tree", "run", "total", "nodes")
    none = F.array().cast(PATH)
    whole, parts = logs.filter(F.col("total") <= RUN), logs.filter(F.col("total") > RUN)
    above = whole.withColumn("above", none) if ended is None else whole.join(ended, "tree")
    if len(rounds) > 1:
        runs = parts.select("tree", F.col("run").alias("at"), F.ceil(F.col("total") / RUN).alias("total"))
        higher = _prove(runs, rounds[1:], ended).select("tree", F.col("at").alias("run"), F.col("path").alias("above"))
        above = above.unionByName(parts.join(higher, ["tree", "run"]))
    rows = wanted.withColumn("run", _run())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema) + f", path {PATH}"
    return rows.groupBy("tree", "run").cogroup(above.select("tree", "run", "nodes", "above").groupBy("tree", "run")) \
        .applyInArrow(_prove_run, schema)


def proofs(manifest: Manifest, wanted: DataFrame) -> DataFrame:
    """Add ``path``, the proof of each row, to ``wanted``: any of the manifest's leaves with tree, at and total.

    A proof lists, from the leaf up to the dataset's root, the digests to the left and to
    the right of the path at every level.
    """
    spark = wanted.sparkSession
    subroots = spark.read.parquet(manifest.top_rounds[0]).select("total").limit(1).first()
    trees = subroots["total"] if subroots else 0
    tops = spark.range(trees).select(F.lit(TOP).cast("long").alias("tree"), F.col("id").alias("at"),
                                     F.lit(trees).cast("long").alias("total"))
    ended = _prove(tops, manifest.top_rounds, None).select((F.col("at") + 1).alias("tree"), F.col("path").alias("above"))
    return _prove(wanted, manifest.rounds, ended)


def folded(leaf: str | Column, path: str = "path") -> Column:
    """The root that ``leaf`` and the proof ``path`` lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
