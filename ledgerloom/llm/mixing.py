"""Mix sources to target weights by repeating documents.

The words of each source are counted, its target gives a repetition rate, and
each document is taken floor(rate) times, plus once more with a probability of
the rate's fraction.  That draw compares a seeded hash of the doc_id with the
fraction, so reruns agree.  A source with few long documents can miss its target
by much under one seed; its seed is therefore the one of ``SEEDS`` candidates
whose draw comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.tables import read_table

SEEDS = 32
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size), which has one row per source.

    Sources in code-point order, NULL last, take the weights in turn.  The targets
    share ``total_share`` of all sizes by weight.  None exceeds ``most`` times its
    source's size; what that cuts off goes to the others by weight.  With
    ``most`` below ``total_share`` every source ends at its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.lit(float(most)) * F.col("source_size")
    # The sources at their limit are those whose limit is smallest for their weight.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(1))
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    rest = (F.lit(float(total_share)) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    level = F.when(F.col("each") <= F.col("limit") / F.col("weight"), F.col("each"))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("each", rest / F.sum("weight").over(after))
            .withColumn("level", F.max(level).over(everything))
            .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def _draw(seed: Column | int) -> Column:
    """A number from 0 to below 1 for each document and seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / F.lit(float(1 << 53))


def mixing_rates(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """Return (source, source_size, target, rate, seed), one row per source of ``docs`` (doc_id, text, source)."""
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(sizes, weights, total_share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).checkpoint()
    joined = _with_rates(sized, rates)
    fraction = F.col("rate") - F.floor("rate")
    tried = joined.groupBy("source").agg(*[
        F.sum(F.when(_draw(s) < fraction, F.col("size")).otherwise(0)).alias(f"drawn_{s}") for s in range(SEEDS)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"drawn_{s}") - wanted).alias("miss"), F.lit(s).alias("seed"))
                                    for s in range(SEEDS)]))
    return (rates.join(tried.withColumnRenamed("source", "drawn_source"), F.col("source").eqNullSafe(F.col("drawn_source")))
            .select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")).checkpoint())


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join documents with their source's row; sources are few, so documents stay where they are."""
    known = bounded_broadcast(rates.withColumnRenamed("source", "rated_source"), BROADCAST_SOURCES)
    return docs.join(known, docs["source"].eqNullSafe(known["rated_source"])).drop("rated_source")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies``, how often the mix takes the document, to each row."""
    extra = (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("long")
    clash = [c for c in ("source_size", "target", "rate", "seed", "copies", "rated_source") if c in docs.columns]
    return _with_rates(docs.drop(*clash), rates).withColumn("copies", F.floor("rate") + extra).drop("rate", "seed")


def mix_documents(docs: DataFrame, **targets) -> DataFrame:
    """Return the rows of ``docs`` as often as the mix takes them, with their own columns.

    See ``source_targets`` for the targets.  NULL is a source of its own.  Texts
    without words weigh nothing: they are drawn at their source's rate, and
    left out where the whole source has no words.
    """
    taken = with_copies(docs, mixing_rates(docs, **targets)).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a 5:2:1 mix takes of every document, 150 % of all words in total."""
    docs = read_table(spark, root, "documents")
    return (with_copies(docs, mixing_rates(docs)).withColumn("size", word_count())
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
