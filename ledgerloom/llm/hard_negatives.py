"""Mine hard negatives: rows of another label that an anchor scores nearly as high as its positives.

Vectors are written as Parquet blocks in the order of a Hilbert curve, one label at a
time, so a block holds vectors that lie close together.  A zone map has the least and
greatest value of every dimension in a block.  From these, interval arithmetic bounds
the inner product of an anchor with all rows of the block, and only blocks that may
hold one of the anchor's best rows are read.

Anchors are searched in groups, and blocks in slices, so a task holds a bounded number
of each, and the best rows of every slice are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import first_per_key
from ledgerloom.operators.ordering import number_rows

BLOCK_BITS = 12  # 4096 rows in a block
SLICE_BLOCKS = 16
SLICE_ZONES = 4096
GROUP_ANCHORS = 4096
CHUNK = 512  # anchors whose scores are computed at once
CURVE_DIMENSIONS, CURVE_BITS = 8, 7

ZONES = "label int, block long, others long, low array<float>, high array<float>"
CHOSEN = "team long, label int, block long"
FOUND = "anchor_id long, place int, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of every row of ``cells``, whose coordinates have ``bits`` bits."""
    x = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(1, bits):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0))
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``; dimensions that one of them lacks are zero."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _with_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = matrix(batch.column("vector"))
        directions = np.random.default_rng(7).normal(size=(rows.shape[1], CURVE_DIMENSIONS))
        length = np.linalg.norm(rows, axis=1, keepdims=True)
        # On a unit vector each direction gives about a standard normal value.
        placed = products(np.divide(rows, length, out=np.zeros_like(rows), where=length > 0), directions.T)
        cells = np.clip((placed + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
        yield batch.append_column("curve", pa.array(hilbert_keys(cells, CURVE_BITS)))


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Zone map of every block; one that spans two batches gets a zone in each."""
    for batch in batches:
        rows, ids = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
        label, block = batch.column("label").to_numpy(), batch.column("block").to_numpy()
        starts = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (block[1:] != block[:-1]))) if len(ids) else []
        zones = []
        for lo, hi in zip(starts, [*starts[1:], len(ids)]):
            # Rows that are left whichever id an anchor has.
            others = hi - lo - np.unique(ids[lo:hi], return_counts=True)[1].max()
            zones.append({"label": label[lo], "block": block[lo], "others": others, "low": rows[lo:hi].min(axis=0),
                          "high": rows[lo:hi].max(axis=0)})
        yield pa.RecordBatch.from_pylist(zones, pa.schema([("label", pa.int32()), ("block", pa.int64()), ("others", pa.int64()),
                                                           ("low", pa.list_(pa.float32())), ("high", pa.list_(pa.float32()))]))


def _choose(best: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def choose(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        needed = np.zeros(len(zones), dtype=bool)
        if len(anchors) and len(zones):
            low, high = matrix(zones["low"]), matrix(zones["high"])
            rows, label, zone_label = matrix(anchors["vector"]), anchors["label"].to_numpy(), zones["label"].to_numpy()
            least, most = (anchors[c].to_numpy()[:, None] for c in ("least", "most"))
            enough = zones["others"].to_numpy() >= best
            for at in range(0, len(rows), CHUNK):
                part = slice(at, at + CHUNK)
                up, down = np.maximum(rows[part], 0), np.minimum(rows[part], 0)
                upper, lower = products(up, high) + products(down, low), products(up, low) + products(down, high)
                fits = (label[part, None] == zone_label) == same
                # A block wholly inside the window holds enough rows at or above its lower bound.
                sure = fits & enough & (lower >= least[part]) & (upper <= most[part])
                floor = np.maximum(np.where(sure, lower, -np.inf).max(axis=1, keepdims=True), least[part])
                needed |= (fits & (upper >= floor) & (lower <= most[part])).any(axis=0)
        team = anchors["team"][0].as_py() if len(anchors) else 0
        found = zones.select(["label", "block"]).filter(pa.array(needed)).group_by(["label", "block"]).aggregate([])
        return pa.table([pa.array([team] * len(found), pa.int64()), found["label"], found["block"]], ["team", "label", "block"])
    return choose


def _search(best: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))]
        rows = rows.sort_by("vec_id")  # the first of the greatest scores is then the one with the smallest id
        if len(anchors) and len(rows):
            vectors, ids, labels = matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            asked, asked_label = matrix(anchors["vector"]), anchors["label"].to_numpy()
            anchor_id, place, least, most = (anchors[c].to_numpy() for c in ("anchor_id", "place", "least", "most"))
            for label in np.unique(asked_label):
                some = np.flatnonzero((labels == label) == same)
                those = np.flatnonzero(asked_label == label)
                for part in np.split(those, range(CHUNK, len(those), CHUNK)) if len(some) else ():
                    score = products(asked[part], vectors[some])
                    out = (score < least[part, None]) | (score > most[part, None]) | (anchor_id[part, None] == ids[some])
                    score[out] = -np.inf
                    for _ in range(best):
                        top = score.argmax(axis=1)
                        value = score[np.arange(len(part)), top]
                        hit = np.isfinite(value)
                        found.append((anchor_id[part[hit]], place[part[hit]], ids[some[top[hit]]], value[hit]))
                        score[np.arange(len(part)), top] = -np.inf
        return pa.table([np.concatenate(c) for c in zip(*found)], ["anchor_id", "place", "vec_id", "score"])
    return search


def _spread(rows: DataFrame, name: str, count: int) -> DataFrame:
    """Every row once for each ``name`` from 0 to ``count - 1``."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1).cast("long"))))


def _slice(slices: int) -> Column:
    return F.pmod(F.xxhash64("label", "block"), F.lit(max(slices, 1))).cast("long")


def best_rows(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows of every anchor and place: (anchor_id, place, vec_id, score, rank).

    ``anchors`` has (team, anchor_id, place, label, vector, least, most): candidates have the
    anchor's label, or another one without ``same_label``, and a score from ``least`` to
    ``most``.  Higher scores come first, then smaller ids.
    """
    size = zones.agg(F.count(F.lit(1)).alias("zones"), F.count_distinct("label", "block").alias("blocks")).first()
    teams = (anchors.agg(F.max("team")).first()[0] or 0) + 1
    maps = -(-size["zones"] // SLICE_ZONES)
    columns = ["team", "anchor_id", "place", "label", "vector", "least", "most"]
    chosen = (_spread(anchors.select(columns), "slice", maps).groupBy("team", "slice")
              .cogroup(_spread(zones, "team", teams).withColumn("slice", _slice(maps)).groupBy("team", "slice"))
              .applyInArrow(_choose(best, same_label), CHOSEN).checkpoint())
    slices = -(-size["blocks"] // SLICE_BLOCKS)
    read = blocks.select("vec_id", "label", "vector", "block").join(chosen, ["label", "block"]).withColumn("slice", _slice(slices))
    found = (_spread(anchors.select(columns), "slice", slices).groupBy("team", "slice")
             .cogroup(read.groupBy("team", "slice")).applyInArrow(_search(best, same_label), FOUND))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def hard_negatives(vectors: DataFrame, is_anchor: Column, folder: str, scale: int = 256, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """The hardest negatives of each anchor and positive, as ids and scores.

    ``vectors`` has (vec_id, label, vector).  Components are multiplied by ``scale`` and rounded
    down; a score is the inner product of two such vectors, exact up to 2^24 for a component and
    2^53 for a score.  Rows whose id, label or vector is NULL, or with a component that is NULL or not finite,
    take no part.  A shorter vector counts as filled up with zeros.

    An anchor's positives are its ``positives`` best other rows of the same label.  Its negatives
    for a positive are the ``negatives`` best rows of other labels that score from ``window[0]`` to
    ``window[1]`` per cent of the positive, ``rank`` 1 being the best.  Ties go to the smaller id.  Of
    anchors that share an id the one with the smallest label and vector counts; as candidates all
    rows do.  Blocks are written below the new folder ``folder``.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
              .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), is_anchor.alias("anchor"),
                      F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("float")).alias("vector")))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scaled.schema)
    (scaled.mapInArrow(_with_curve, kept + ", curve long")
     .repartitionByRange(parts, "label", "curve", "vec_id").sortWithinPartitions("label", "curve", "vec_id")
     .withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).write.parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.select("vec_id", "label", "block", "vector").mapInArrow(_zones, ZONES).write.parquet(f"{folder}/zones")
    zones = spark.read.parquet(f"{folder}/zones")

    anchors = first_per_key(blocks.filter("anchor").select("vec_id", "label", "vector", "curve"), ["vec_id"], [F.col("label"), F.col("vector")])
    anchors = (number_rows(anchors, [F.col("label"), F.col("curve"), F.col("vec_id")], "number", "long")
               .select(F.floor(F.col("number") / GROUP_ANCHORS).alias("team"), F.col("vec_id").alias("anchor_id"), "label", "vector"))
    open_end = F.lit(float("inf"))
    positive = best_rows(anchors.withColumns({"place": F.lit(0), "least": -open_end, "most": open_end}), blocks, zones, positives, True)
    positive = positive.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")).checkpoint()
    least, most = (F.col("positive_score") * share / 100 for share in window)
    negative = best_rows(anchors.join(positive, "anchor_id").withColumns({"least": least, "most": most}), blocks, zones, negatives, False)
    return (negative.join(positive, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")))
