"""Lookups beyond plain equi-joins: intervals, longest prefixes and free-text names."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import col
from ledgerloom.operators.joins import bounded_broadcast, splittable_join

BUCKET_DAYS = 91
PREFIX_TABLE_MAX_ROWS = 1_000_000
EPOCH = dt.date(1970, 1, 1)


def interval_lookup(rows: DataFrame, intervals: DataFrame, keys: Sequence[str], day: str, begin: str, end: str,
                    best: Sequence[str], values: Sequence[str], bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Attach ``values`` of the interval with equal ``keys`` whose inclusive [begin, end] holds ``day``.

    NULL bounds are open.  Of several intervals the one with the greatest ``best`` columns
    wins; a row without any keeps NULLs, and no row is multiplied.  NULL keys match nothing.

    Both tables may grow.  Each interval is cut into buckets of ``bucket_days`` days, so the range
    test becomes an equi-join on keys and bucket.  Within a bucket only the best interval of each
    begin and end can matter, which bounds what a key keeps there whatever the number
    of intervals.
    """
    def bucket(c: Column) -> Column:
        return F.floor(F.datediff(c, F.lit(EPOCH)) / bucket_days).cast("int")

    span = rows.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    first, last = (F.lit(span[c]).cast("date") for c in ("first", "last"))
    lo, hi = F.greatest(F.col(begin), first), F.least(F.coalesce(F.col(end), last), last)
    cut = (intervals.filter(lo <= hi).select(*keys, begin, end, *[c for c in dict.fromkeys([*best, *values]) if c not in (begin, end)],
                                             F.explode(F.sequence(bucket(lo), bucket(hi))).alias("_bucket")))
    opens = F.date_add(F.lit(EPOCH), F.col("_bucket") * bucket_days)
    cut = cut.withColumn("_from", F.greatest(F.col(begin), opens)).withColumn(
        "_to", F.least(F.coalesce(F.col(end), F.date_add(opens, bucket_days - 1)), F.date_add(opens, bucket_days - 1)))
    winner = F.struct(*[F.col(c).alias(f"b{i}") for i, c in enumerate(best)])
    kept = (cut.groupBy(*keys, "_bucket", "_from", "_to")
            .agg(F.max(F.struct(winner.alias("best"), F.struct(*values).alias("values"))).alias("_top"))
            .groupBy(*keys, "_bucket")
            .agg(F.sort_array(F.collect_list(F.struct("_top", "_from", "_to")), asc=False).alias("_choices")))
    joined = splittable_join(rows.withColumn("_bucket", bucket(F.col(day))), kept, [*keys, "_bucket"], "left")
    here = F.filter("_choices", lambda c: (c["_from"] <= F.col(day)) & (c["_to"] >= F.col(day)))
    chosen = joined.withColumn("_chosen", F.try_element_at(here, F.lit(1))["_top"]["values"])
    return chosen.select(*rows.columns, *[F.col("_chosen")[v].alias(v) for v in values])


def longest_prefix(rows: DataFrame, prefixes: DataFrame, key: str, text: str, values: Sequence[str]) -> DataFrame:
    """Attach ``values`` of the longest ``prefix`` with which ``text`` begins, among those with an equal ``key``.

    ``prefixes`` has (key, prefix, values); of repeated prefixes the smallest values count.  There is one
    equi-join for each length that occurs among the prefixes.
    """
    table = prefixes.groupBy(key, "prefix").agg(F.min(F.struct(*values)).alias("_values"))
    lengths = sorted(r[0] for r in table.select(F.length("prefix")).distinct().collect() if r[0] is not None)
    out = rows
    for n in lengths:
        some = table.filter(F.length("prefix") == n).select(key, F.col("prefix").alias(f"_prefix_{n}"), F.col("_values").alias(f"_values_{n}"))
        out = out.withColumn(f"_prefix_{n}", F.when(F.length(text) >= n, F.substring(text, 1, n))) \
            .join(bounded_broadcast(some, PREFIX_TABLE_MAX_ROWS), [key, f"_prefix_{n}"], "left")
    kind = table.schema["_values"].dataType
    found = F.coalesce(*[F.col(f"_values_{n}") for n in reversed(lengths)], F.lit(None).cast(kind))
    return out.withColumn("_found", found).select(*rows.columns, *[F.col("_found")[v].alias(v) for v in values])


def name_key(name: str | Column) -> Column:
    """What counts when names are compared: letters with their accents, and digits, in lower case; NULL without any."""
    key = F.lower(F.regexp_replace(col(name), r"[^\p{L}\p{M}\p{N}]", ""))
    return F.when(key.rlike(r"[\p{L}\p{N}]"), key)


def name_lookup(rows: DataFrame, masters: DataFrame, scope: Sequence[str], name: str) -> DataFrame:
    """Attach the ``master_key`` whose name is that of the row, and ``masters``, the number of keys it fits: 0, 1 or 2 for more.

    ``masters`` has (scope, master_key, master_name) and may hold several names for a key.  An
    ambiguous name gets no key.
    """
    names = (masters.select(*scope, "master_key", name_key("master_name").alias("_name")).filter(F.col("_name").isNotNull())
             .groupBy(*scope, "_name").agg(F.min("master_key").alias("_least"), F.max("master_key").alias("_most")))
    found = splittable_join(rows.withColumn("_name", name_key(name)), names, [*scope, "_name"], "left")
    fits = F.when(F.col("_least").isNull(), 0).when(F.col("_least") == F.col("_most"), 1).otherwise(2)
    return found.select(*rows.columns, F.when(fits == 1, F.col("_least")).alias("master_key"), fits.alias("masters"))
