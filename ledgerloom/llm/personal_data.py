"""Find and mask personal data, including the terms that would give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Masking those is not
enough when other words of the document identify the same person.  The corpus tells which:
a term discloses an entity as far as knowing the term raises the probability of
the entity, measured as a share of the entity's own information,

    disclosure = 1 - log P(entity | term) / log P(entity).

Terms that reach the threshold are masked too, wherever they stand in the documents that hold the
entity.  They must come back in enough of its contexts: three, or all of an entity
that has fewer.  An entity with fewer contexts is weaker evidence, so what is missing counts as
documents that hold the term without the entity.  In a corpus of a few hundred
documents or less, being rare says too little, and a single context discloses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_folder
from ledgerloom.sources.tables import read_table

# Possessive quantifiers keep long runs of letters or digits from being tried again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
KINDS = (*PATTERNS, "term")

CONTEXT_CHARS = 80  # on either side of an entity; the same surroundings are one context
BLOCK = 256  # matches that are measured together
MIN_CONTEXTS = 3
MIN_DISCLOSURE = 0.8
WORD = r"\p{L}{3,}+"

_SPANS = "array<struct<start:int,stop:int,value:string,context:bigint>>"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Leftmost matches with a valid value, as (start, stop, value, context) in code points.

    The pieces between matches give the places.  They are added up in blocks, so the time grows with the
    number of matches and not with its square.
    """
    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["before"])
        stop = start + F.length(match["value"])
        context = F.xxhash64(F.substring(match["before"], -CONTEXT_CHARS, CONTEXT_CHARS), F.substring(match["after"], 1, CONTEXT_CHARS))
        span = F.struct(start.alias("start"), stop.alias("stop"), match["value"].alias("value"), context.alias("context"))
        return F.struct(stop.alias("at"), F.when(valid(match["value"]), F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def follow(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["stop"] + done["at"]).alias("stop"), s["value"].alias("value"), s["context"].alias("context")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.array_append(done["parts"], moved).alias("parts"))

    def measured(found: Column) -> Column:
        count = F.size(found["values"])
        steps = F.arrays_zip(F.slice(found["pieces"], F.lit(1), count).alias("before"), found["values"].alias("value"),
                             F.slice(found["pieces"], F.lit(2), count).alias("after"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        blocks = _bound(steps, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((count - 1) / BLOCK).cast("int")), lambda n: F.aggregate(
            F.slice(all_, n * BLOCK + 1, F.lit(BLOCK)), start, step)))
        whole = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts")), follow)
        return F.when(count > 0, F.flatten(whole["parts"])).otherwise(F.array().cast(_SPANS))

    return _bound(F.struct(F.split(text, F.lit(pattern), -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")), measured)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int") * (place % 2 + 1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit(
        r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))),
    "card": lambda value: F.when(F.length(_digits(value)).between(12, 19), _passes_luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _placed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                                                 s["stop"].alias("stop"), F.lit(kind).alias("kind"),
                                                 s["value"].alias("value"), s["context"].alias("context")))


def _base_spans(text: Column) -> Column:
    """Spans of all patterns by start, then kind."""
    def of(kind: str) -> Column:
        return _placed(kind, F.when(text.rlike(HINTS[kind]), _matches(text, PATTERNS[kind], VALID[kind])).otherwise(F.array().cast(_SPANS)))

    return F.array_sort(F.concat(*map(of, PATTERNS)))


def disclosing_terms(found: DataFrame, min_contexts: int = MIN_CONTEXTS,
                     min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """Return (row, term): the words to mask in the rows of ``found`` (row, text, base)."""
    some = found.filter(F.size("base") > 0)
    held = (some.select("row", F.explode("base").alias("span"))
            .groupBy("row", F.lower("span.value").alias("entity")).agg(F.min_by("span.context", "span.start").alias("context")).checkpoint())
    entities = held.groupBy("entity").agg(
        F.count(F.lit(1)).alias("entity_docs"), F.least(F.count_distinct("context"), F.lit(min_contexts)).alias("enough"),
        F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("rows"))
    # Entities of the same rows are disclosed by the same terms, so one of them is enough.
    kept = entities.groupBy("rows", "entity_docs", "enough").agg(F.min("entity").alias("entity")).drop("rows").checkpoint()
    of_rows = held.join(kept, "entity")
    words = lambda rows: rows.select("row", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    both = (words(some).join(of_rows, "row").groupBy("entity", "entity_docs", "enough", "term")
            .agg(F.count(F.lit(1)).alias("both_docs"), F.count_distinct("context").alias("contexts")).filter("contexts >= enough"))
    documents = float(max(found.count(), 2))

    def disclosure(term_docs: str) -> Column:
        others = F.lit(min_contexts) - F.col("enough")
        return 1 - F.log(F.col("both_docs") / (F.col(term_docs) + others)) / F.log(F.col("entity_docs") / documents * F.lit(1 - 1e-9))

    # A term is in no fewer documents than with the entity, so many drop out before the corpus is searched for them.
    likely = both.filter(disclosure("both_docs") >= min_disclosure).checkpoint()
    # Counted before the join, so a common word never meets it once per document.
    spread = words(found).groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
    strong = likely.join(spread, "term").filter(disclosure("term_docs") >= min_disclosure).select("entity", "term")
    return of_rows.select("row", "entity").join(strong, "entity").select("row", "term").distinct().checkpoint()


def _outside(spots: DataFrame, some: DataFrame) -> DataFrame:
    """The (row, start, stop, value) of ``spots`` that don't overlap a span of their row's ``base``."""
    none = F.lit(None).cast("int")
    both = (spots.withColumns({"base_start": none, "base_stop": none})
            .unionByName(some.select("row", F.explode("base").alias("s")).select(
                "row", "s.start", "s.stop", "s.value", F.col("s.start").alias("base_start"), F.col("s.stop").alias("base_stop"))))
    before = Window.partitionBy("row").orderBy("start", F.col("base_start").isNull())
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.col("base_start").isNull())
    return (both.withColumns({"reached": F.max("base_stop").over(before), "next": F.min("base_start").over(after)})
            .filter("base_start is null and coalesce(reached <= start, true) and coalesce(next >= stop, true)")
            .select("row", "start", "stop", "value"))


def find_personal_data(docs: DataFrame, **disclosure) -> DataFrame:
    """Return (doc_id, text, base, spans), one row per row of ``docs`` (doc_id, text).

    ``base`` lists what the patterns find and ``spans`` also the disclosing terms,
    as structs of start, order, stop, kind, value and context.  Places count code points,
    ``stop`` is exclusive, and spans are sorted by start, then kind.  NULL counts
    as empty text.  Rows are judged one by one, also where they share a doc_id.

    The patterns run once; their result is written below the work folder.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "personal_data")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .withColumns({"base": _base_spans(F.col("text")), "row": F.monotonically_increasing_id()})
     .write.option("compression", "zstd").parquet(folder))
    found = spark.read.parquet(folder)
    some = found.filter(F.size("base") > 0)
    terms = disclosing_terms(found, **disclosure)
    spots = (some.join(terms.select("row").distinct(), "row", "left_semi").select("row", F.explode(_matches(F.col("text"), WORD)).alias("s"))
             .select("row", "s.start", "s.stop", "s.value", F.lower("s.value").alias("term")).join(terms, ["row", "term"]).drop("term"))
    extra = _outside(spots, some).groupBy("row").agg(F.collect_list(F.struct(
        "start", "stop", "value", F.lit(0).cast("long").alias("context"))).alias("extra"))
    none = F.array().cast(_SPANS)
    whole = some.join(extra, "row", "left").withColumn("spans", F.array_sort(F.concat("base", _placed("term", F.coalesce("extra", none)))))
    return (found.filter(F.size("base") == 0).withColumn("spans", F.col("base"))
            .unionByName(whole.drop("extra")).select("doc_id", "text", "base", "spans"))


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace ``text`` of ``find_personal_data`` rows: each span becomes its kind in angle brackets."""
    def step(done: Column, span: Column) -> Column:
        between = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        # A span that begins inside the one before only extends it.
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"),
                        F.array_append(done["parts"], F.concat(between, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", masked)


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts by kind, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
