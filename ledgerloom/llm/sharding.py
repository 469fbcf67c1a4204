"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in memory;
the second shuffles each bucket with a Fisher-Yates permutation.  A shard is a
row of buckets.  A document's shard is the one that scores highest for its
doc_id (rendezvous hashing), so when a shard is added, documents move only
into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import splittable_join
from ledgerloom.sources.tables import read_table

SHARDS = 24
BUCKET_BYTES = 64 << 20
SEED = 20_240_607


def _shard(shards: int, seed: int) -> Column:
    """The shard from 0 to ``shards - 1`` with the highest score for the doc_id."""
    scores = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), F.col("doc_id")).alias("score"), F.lit(s).alias("shard"))
              for s in range(shards)]
    return F.array_max(F.array(*scores))["shard"]


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text, none for NULL, and 8 for the doc_id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_documents(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Return ``docs`` (doc_id, text, ...) with ``shard`` and ``slot``, in shuffled order.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Buckets hold about
    ``bucket_bytes``.  Rows of one doc_id share its shard; a NULL doc_id is a key
    like any other.  Columns named shard or slot are replaced.  An empty table
    stays empty.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(record_size()).alias("bytes")).first()["bytes"] or 0
    parts = max(1, -(-total // (shards * bucket_bytes)))
    inner = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.lit(parts))
    bucket = _shard(shards, seed).cast("long") * parts + inner

    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ahead = Window.partitionBy(F.floor(F.col("bucket") / parts)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # shuffle() is Spark's Fisher-Yates; the checkpoint fixes the permutations for later retries.
    orders = (counts.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
              .select("bucket", "ahead", F.shuffle(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")), F.lit(seed)).alias("order"))
              .checkpoint())
    in_bucket = Window.partitionBy("_bucket").orderBy("doc_id", "text")
    numbered = docs.select(*columns, bucket.alias("_bucket")).withColumn("_place", F.row_number().over(in_bucket))
    placed = numbered.join(orders.withColumnRenamed("bucket", "_bucket"), "_bucket")
    return (placed.withColumn("shard", F.floor(F.col("_bucket") / parts).cast("int"))
            .withColumn("slot", F.col("ahead") + F.element_at("order", F.col("_place")))
            .select(*columns, "shard", "slot").sortWithinPartitions("shard", "slot"))


def write_shards(docs: DataFrame, path: str, **sharding) -> None:
    """Write the shuffled documents as Parquet below ``path``, one folder per shard."""
    shard_documents(docs, **sharding).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    placed = shard_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select("doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot", _shard(SHARDS + 1, SEED).alias("grown_shard"))
