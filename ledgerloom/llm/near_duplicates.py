"""Near-duplicate documents: tensored MinHash bands, exact verification, components.

A document is the set of its distinct word shingles (A-Z lower-cased).  Two
documents are linked when the sets' Jaccard similarity reaches a threshold;
the smallest doc_id of each connected component stays.

Candidates come from tensored banding: each set gets a few collections of
minhashes, and every *pair* of collections is one table key.  Ten collections
of two hashes give 45 tables of four hashes for the cost of 20 minhashes
instead of 180.  At a similarity of 0.85 a pair misses every table with a
probability of 7e-5.

Large groups of variants would yield a quadratic number of candidate pairs, so
pairs are made only where they can change the outcome:

1. Documents with equal sets become one class before any table key is made.
2. Shingles that at most three candidates hold are rare.  Classes that share rare
   ones are compared if those and their common shingles could reach the threshold.
   What is left are pairs that share common shingles only.
3. Of the classes with enough common shingles for that, each table bucket
   compares its members with one hub.
4. Members that this left in other components than the rest of their bucket
   are compared with all of the bucket's members that their common shingles allow.

Every comparison is made on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.shingles import minhash_collections, set_digests, shingle_sets, slices
from ledgerloom.operators.joins import splittable_join
from ledgerloom.sources.tables import read_table

DEPTH = 2  # minhashes of a collection


def _signer(words: int, collections: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, offsets = shingle_sets(part.column("text"), words)
                keys = minhash_collections(values, offsets, collections, DEPTH).astype(np.int64).ravel()
                digests = [pa.array(d.astype(np.int64)) for d in set_digests(values, offsets)]
                starts = pa.array(np.arange(0, len(keys) + 1, collections, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(np.diff(offsets)), *digests,
                     pa.ListArray.from_arrays(starts, pa.array(keys))],
                    ["doc_id", "row", "size", "set_a", "set_b", "keys"])
    return sign


def _lister(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, offsets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))],
                    ["node", "shingles"])
    return listed


def _reaches(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets that share so many shingles have at least ``percent`` similarity."""
    return F.lit(100) * shared >= F.lit(percent) * (size_a + size_b - shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) whose full sets reach the threshold."""
    a = sets.select(F.col("node").alias("u"), F.col("shingles").alias("set_u"))
    b = sets.select(F.col("node").alias("v"), F.col("shingles").alias("set_v"))
    both = splittable_join(splittable_join(pairs, a, "u"), b, "v")
    shared = F.size(F.array_intersect("set_u", "set_v"))
    return both.filter(_reaches(shared, F.size("set_u"), F.size("set_v"), percent)).select("u", "v")


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members with their component so far; a node without links is its own."""
    return (splittable_join(members, components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _links(classes: DataFrame, docs: DataFrame, words: int, percent: int, collections: int) -> DataFrame:
    """Links (u, v) between classes that connect every component of similar classes."""
    tables = [F.xxhash64(F.lit(t), F.col("keys")[i], F.col("keys")[j])
              for t, (i, j) in enumerate(combinations(range(collections), 2))]
    keyed = classes.select("node", F.posexplode(F.array(*tables)).alias("table", "bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = splittable_join(keyed, shared, "bucket", "left_semi").checkpoint()

    active = members.select("node").distinct().join(classes.select("node", "row"), "node")
    sets = (splittable_join(docs.select("row", "text"), active, "row").select("node", "text")
            .mapInArrow(_lister(words), "node long, shingles array<long>").checkpoint())

    # Up to three holders of a shingle follow from the least, the greatest and the sum.
    least, most = F.min("node"), F.max("node")
    holders = F.when(F.count(F.lit(1)) == 3, F.array(least, F.sum("node") - least - most, most)).otherwise(F.array(least, most))
    rare = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.count(F.lit(1)).alias("n"), F.array_distinct(holders).alias("holders")).filter("n <= 3"))
    together = (rare.select(F.explode("holders").alias("u"), "holders").select("u", F.explode("holders").alias("v"))
                .filter("u >= v").groupBy("u", "v").agg(F.count(F.lit(1)).alias("rare")).checkpoint())
    sizes = (sets.select("node", F.size("shingles").alias("size")).distinct()
             .join(together.filter("u = v").select(F.col("u").alias("node"), "rare"), "node", "left")
             .select("node", "size", (F.col("size") - F.coalesce("rare", F.lit(0))).alias("common")).checkpoint())
    ends = [sizes.select(*[F.col(c).alias(f"{c}_{end}") for c in ("node", "size", "common")]) for end in "uv"]
    few = (together.filter("u > v").join(ends[0], F.col("u") == F.col("node_u")).join(ends[1], F.col("v") == F.col("node_v"))
           .filter(_reaches(F.col("rare") + F.least("common_u", "common_v"), F.col("size_u"), F.col("size_v"), percent))
           .select("u", "v"))

    sizes = sizes.filter(F.lit(100) * F.col("common") >= F.lit(percent) * F.col("size"))
    members = splittable_join(members, sizes, "node").checkpoint()

    hubs = members.groupBy("bucket").agg(F.min_by("node", F.struct(-F.col("common") / F.col("size"), "node")).alias("hub"))
    spokes = (splittable_join(members, hubs, "bucket").filter("node != hub")
              .select(F.greatest("node", "hub").alias("u"), F.least("node", "hub").alias("v")).distinct())
    links = _verified(spokes.unionByName(few).distinct(), sets, percent).checkpoint()

    placed = _labelled(members, connected_components(links)).checkpoint()
    by_component = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (by_component.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("components"), F.max_by("component", F.struct("n", "component")).alias("main"))
               .filter("components > 1").select("bucket", "main"))
    split = (splittable_join(splittable_join(placed, largest, "bucket"), classes.select("node", "keys"), "node")
             .checkpoint())
    a = split.filter("component != main").select(
        "bucket", *[F.col(c).alias(c + "_a") for c in ("node", "component", "size", "common", "keys")])
    most = F.least("common", "common_a")
    # Two classes may share many buckets.  Only the table of their first two equal keys gives the pair.
    second = F.element_at(F.array(*[F.lit(j) for _, j in combinations(range(collections), 2)]), F.col("table") + 1)
    equal = F.filter(F.arrays_zip(F.slice("keys", F.lit(1), second).alias("one"), F.slice("keys_a", F.lit(1), second)
                                  .alias("other")), lambda k: k["one"] == k["other"])
    rest = (a.join(split, "bucket")
            .filter((F.col("component") != F.col("component_a"))
                    & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("node_a")))
                    & _reaches(most, F.col("size"), F.col("size_a"), percent) & (F.size(equal) == 1))
            .select(F.greatest("node", "node_a").alias("u"), F.least("node", "node_a").alias("v")).distinct())
    return links.unionByName(_verified(rest, sets, percent))


def _grouped(docs: DataFrame, words: int, percent: int, collections: int) -> DataFrame:
    """Return (doc_id, row, size, component, component_id) for every row of ``docs`` (doc_id, row, text).

    ``component`` is NULL for a text without shingles, ``component_id`` where no row of the component has a doc_id.
    """
    signed = docs.mapInArrow(_signer(words, collections), "doc_id long, row long, size long, set_a long, set_b long, "
                                                          "keys array<long>").checkpoint()
    same = ["set_a", "set_b"]
    classes = (signed.filter("size > 0").groupBy(*same)
               .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("size").alias("size"),
                    F.first("keys").alias("keys"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    found = connected_components(_links(classes, docs, words, percent, collections))
    placed = (splittable_join(classes.select("node", "first_id", *same), found, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owner = splittable_join(placed, smallest, "component").select(F.struct(*same).alias("set"), "component", "component_id")
    # The set of a text without shingles is no key; NULL matches nothing.
    keyed = signed.select("doc_id", "row", "size", F.when(F.col("size") > 0, F.struct(*same)).alias("set"))
    return splittable_join(keyed, owner, "set", "left").drop("set")


def _row_code() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``row``, a hash of both that tells rows apart where a doc_id is NULL or repeated."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row_code().alias("row"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85, collections: int = 10) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at
    least ``percent`` similarity, the document itself included, and ``kept`` marks
    that document.  A text with fewer than ``words`` words has its whole sequence
    as its one shingle.  NULL, empty and blank texts have none and stay alone.
    Repeated rows fall into one component.  A NULL doc_id is never the smallest;
    ``component_id`` is NULL only where a component has no other.  Other columns
    are not read.
    """
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return _grouped(_identified(docs), words, percent, collections).select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85, collections: int = 10) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so a NULL or repeated doc_id drops no
    other text, and of rows that repeat both, one stays.  Texts without words all stay.
    """
    found = (_grouped(_identified(docs), words, percent, collections).filter("component is not null")
             .groupBy("component", "doc_id", "row").agg(F.count(F.lit(1)).alias("n")))
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    extra = (splittable_join(found, first, "component").withColumn("stays", F.col("row") == F.col("first"))
             .filter("n > 1 or not stays").select("row", "stays").checkpoint())
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), _row_code().alias("row"))
    once = keyed.join(extra.select("row"), "row", "left_anti")
    repeated = keyed.join(extra.filter("stays"), "row", "left_semi").dropDuplicates(["row"])
    return once.unionByName(repeated).select("doc.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
