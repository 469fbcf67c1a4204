"""Exact duplicates by two passes over a Bloom filter.

The first pass hashes every text and builds a filter of the bits that at least
two texts set.  The second pass looks every text up: one that misses a bit is
certainly unique and passes straight through; only the others are shuffled and
grouped by their SHA-256.

A text sets two bits of one 64-bit word, so a lookup is one join with the table
of words.  The filter never has more than ``FILTER_WORDS`` words, about 100 MB
when broadcast.  Far more texts than words only send more unique texts through
the exact grouping; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import splittable_join
from ledgerloom.sources.tables import read_table

FILTER_WORDS = 1 << 22


def _possibly_repeated(digests: DataFrame) -> DataFrame:
    """Add ``repeated``: whether the filter can't rule out that another row has the same digest."""
    code = F.xxhash64("text_sha256")
    first, second = (F.shiftrightunsigned(code, n).bitwiseAND(F.lit(63)).cast("int") for n in (40, 50))
    keyed = digests.select("*", code.bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word"), first.alias("first"),
                           second.alias("second"))
    twice = (keyed.select("word", F.explode(F.array_distinct(F.array("first", "second"))).alias("bit"))
             .groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    words = twice.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    mask = F.expr("shiftleft(1L, first) | shiftleft(1L, second)")
    return (keyed.join(F.broadcast(words), "word", "left")
            .withColumn("repeated", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False)))
            .drop("word", "first", "second", "bits"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs`` (doc_id, text).

    Of rows with identical texts, the one with the largest doc_id is kept.  NULL
    counts as empty text.  Of rows that repeat a doc_id as well, one is kept.
    Texts are read once; the rest works on their digests.
    """
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    checked = _possibly_repeated(digests)
    single = checked.filter(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256")
    again = checked.filter("repeated").drop("repeated")
    groups = again.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                              F.count(F.lit(1)).alias("group_size"))
    grouped = splittable_join(again, groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("keep.row") == F.col("row")).alias("kept"),
        "text_sha256")
    return single.unionByName(grouped)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, root, "documents"))


DUPLICATE_DOCUMENTS_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents window same as (partition by coalesce(text, ''))
"""
