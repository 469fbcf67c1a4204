"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each position of the filter holds one bit per language.  An n-gram is looked up
once: the AND of its positions is the mask of all languages that contain it.
A text's masks are counted per language, each count is corrected for the
false positives that the language's share of set bits makes likely, and the
language with the highest share of known n-grams wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import slices
from ledgerloom.llm.text_arrays import mix64, utf8
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.tables import read_table

UNDETERMINED = "und"
GRAM = 4  # UTF-8 bytes
POSITION_BITS, HASHES = 20, 3
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LETTER = np.full(256, 32, dtype=np.uint8)
for _codes in (range(97, 123), range(128, 256)):
    _LETTER[list(_codes)] = list(_codes)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of lower-cased texts, other ASCII than letters being spaces, and their rows."""
    data, offsets = utf8(texts)
    data = _LETTER[data].astype(np.uint64)
    n = max(len(data) - GRAM + 1, 0)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM):
        code |= data[k:k + n] << np.uint64(8 * k)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    whole = (row[:n] == row[GRAM - 1:GRAM - 1 + n]) & (code != np.uint64(0x20202020))
    return mix64(code[whole]), row[:n][whole]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            grams, rows = _grams(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            of_row = langs.indices.to_numpy(zero_copy_only=False)
            for index, name in enumerate(langs.dictionary.to_pylist()):
                found, count = np.unique(grams[of_row[rows] == index], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()),
                                                  pa.array(found.astype(np.int64)), pa.array(count)],
                                                 ["lang", "gram", "n"])


def learn_filter(labelled: DataFrame, docs_per_language: int = 4000, min_count: int = 3,
                 min_ratio: float = 0.25) -> tuple[list[str], np.ndarray]:
    """Learn the languages and the filter (a row of mask bytes per position) from (doc_id, text, lang).

    Takes about ``docs_per_language`` documents of each language, picked by a hash
    of the doc_id.  A language contains an n-gram when it occurs there
    ``min_count`` times and at least ``min_ratio`` times as often as in the
    language that has the largest share of it.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (labelled.join(bounded_broadcast(sizes, 10_000), "lang")
              .filter(part * F.col("docs") < F.lit(docs_per_language)).select("lang", F.lower("text").alias("text")))
    counts = (sample.mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    names = sorted(totals, key=lambda name: name.encode())
    table = np.zeros((1 << POSITION_BITS, max(1, -(-len(names) // 8))), dtype=np.uint8)
    if not names:
        return names, table
    share = [(F.when(F.col("lang") == name, F.col("n") / F.lit(totals[name]))) for name in names]
    best = counts.select("gram", F.coalesce(*share).alias("share")).groupBy("gram").agg(F.max("share").alias("best"))
    index = F.coalesce(*[F.when(F.col("lang") == name, F.lit(i)) for i, name in enumerate(names)])
    kept = (counts.join(best, "gram").filter(F.col("n") >= min_count)
            .filter(F.coalesce(*share) >= F.lit(min_ratio) * F.col("best")).withColumn("language", index))
    places = F.array(*[F.shiftrightunsigned("gram", POSITION_BITS * k).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
                       for k in range(HASHES)])
    cells = (kept.select(F.explode(places).alias("position"), F.floor(F.col("language") / 8).alias("byte"),
                         F.expr("shiftleft(1, cast(language % 8 as int))").alias("bit"))
             .groupBy("position", "byte").agg(F.bit_or("bit").alias("mask")).toPandas())
    table[cells["position"].to_numpy(), cells["byte"].to_numpy()] = cells["mask"].to_numpy()
    return names, table


def _predictor(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        filled = np.array([np.mean((table[:, i // 8] >> (i % 8)) & 1) for i in range(len(names))])
        false = np.minimum(filled ** HASHES, 0.99)
        choices = pa.array([*names, UNDETERMINED])
        low = np.uint64((1 << POSITION_BITS) - 1)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = part.num_rows
                grams, of_row = _grams(part.column("text"))
                total = np.bincount(of_row, minlength=rows)
                masks = table[(grams & low).astype(np.int64)]
                for k in range(1, HASHES):
                    masks &= table[((grams >> np.uint64(POSITION_BITS * k)) & low).astype(np.int64)]
                counts = np.concatenate(
                    [np.bincount(of_row * np.int64(256) + masks[:, b], minlength=rows * 256).reshape(rows, 256) @ _BITS
                     for b in range(table.shape[1])], axis=1)[:, :len(names)]
                share = np.clip((counts / np.maximum(total, 1)[:, None] - false) / (1 - false), 0, 1)
                letters = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                best = np.where(letters, np.argmax(share, axis=1), len(names))
                score = np.where(letters, share.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), choices.take(pa.array(best)), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, labelled: DataFrame, **learning) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, lang) teaches the languages; see ``learn_filter``.
    ``score`` is the corrected share of the text's n-grams that the language
    contains.  NULL texts, texts without a letter and, where nothing could be
    learned, all texts get ``und`` and 0.  Ties go to the first name.
    """
    names, table = learn_filter(labelled, **learning)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if not names:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast((names, table))
    return texts.mapInArrow(_predictor(model), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, docs.filter(~held_out()))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
