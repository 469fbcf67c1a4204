"""Benchmark decontamination by question templates.

A benchmark question is often copied with other numbers, names or units.  Both
texts are therefore turned into templates: each number, capitalised word and
unit becomes a typed placeholder, a *slot*, and every other word stays (A-Z
lower-cased, punctuation dropped).  Windows of template tokens are matched by
hash.  Changed names and units must agree: within one copy, a value of the
question stands for one other value of the document.  A number may have several
roles in a question, so each of its places may change on its own.  Windows are
also matched with capitalised words as they are, which finds copies in other
case, and with every token as it is, which finds verbatim copies of questions
made of little else than slots.  A question shorter than a window is matched as
a whole.

The benchmark's window hashes travel to the tasks in blocks of bounded size,
so documents are filtered where they are read; only windows that do occur in
the benchmark become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import ranges, slices
from ledgerloom.llm.text_arrays import (LOWER, mix64, pieces, row_starts, seeded, token_hashes, token_starts, utf8,
                                        word_hashes)
from ledgerloom.sources.tables import read_table

WINDOW = 8  # template tokens
LITERALS = 5  # of them at least so many that are no slots, unless every token stays as it is
PASSAGE = 13  # tokens of an item that are a leak if they follow each other unchanged, however long the item
BLOCK_HASHES = 4_000_000  # benchmark windows that are sent to the tasks at once: 32 MB

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs mph kmh w kw kwh v a hz mb gb tb "
         "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers gram grams "
         "kilogram kilograms ounce ounces pound pounds ton tons liter liters litre litres gallon gallons second "
         "seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents "
         "euro euros percent degree degrees usd eur gbp").split()

_GAP, _WORD, _NUMBER = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _WORD
_KIND[48:58] = _NUMBER
_NAME_SLOT, _NUMBER_SLOT, _UNIT_SLOT = seeded(3, 31)
_UNIT_HASHES = np.sort(word_hashes(*utf8(pa.array(UNITS)))[0])


def _folded(raw: np.ndarray) -> np.ndarray:
    """Lower-case of the Latin letters up to U+00FF."""
    low = LOWER[raw]
    if len(raw) > 1:
        low[1:] += np.where((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E), 32, 0).astype(np.uint8)
    return low


def template_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token codes, token values and each row's first token; a slot's code differs from its value."""
    data, offsets = utf8(texts)
    codes, values = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    starts = [np.zeros(0, dtype=np.int64)]
    for lo, hi in pieces(data):
        raw = data[lo:hi]
        kind = _KIND[raw]
        if len(raw) > 2:  # 1,250.75 is one number
            mark = ((raw[1:-1] == 44) | (raw[1:-1] == 46)) & (kind[:-2] == _NUMBER) & (kind[2:] == _NUMBER)
            kind[1:-1][mark] = _NUMBER
        begins = token_starts(kind, row_starts(offsets, lo, hi))
        value = token_hashes(_folded(raw), begins, kind != _GAP)
        first, second = raw[begins], raw[np.minimum(begins + 1, len(raw) - 1)]
        capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        code = value.copy()
        code[capital] = _NAME_SLOT
        code[kind[begins] == _NUMBER] = _NUMBER_SLOT
        codes.append(code)
        values.append(value)
        starts.append(begins + lo)
    code, value, firsts = np.concatenate(codes), np.concatenate(values), np.searchsorted(np.concatenate(starts), offsets)
    # "in" and "a" are units after a number only.
    after = np.zeros(len(code) + 1, dtype=bool)
    after[1:] = code == _NUMBER_SLOT
    after[firsts] = False
    after = np.flatnonzero(after[:-1])
    code[after[np.isin(value[after], _UNIT_HASHES)]] = _UNIT_SLOT
    return code, value, firsts


def _windows(texts: pa.Array, short: Sequence[int] | None) -> dict[str, np.ndarray]:
    """Hash, row, place, size and slots of the windows of each text, in all readings.

    Windows of fewer than ``WINDOW`` tokens are those of the sizes ``short``, or
    without these, the texts that are no longer themselves.  ``template`` marks
    windows in which parameters may change.  Slots hold 0 for other tokens, odd
    values for numbers and even ones for names and units.
    """
    codes, values, firsts = template_tokens(texts)
    count = np.diff(firsts)
    unnamed = np.where(codes == _NAME_SLOT, values, codes)
    slots = np.where(codes == _NUMBER_SLOT, values | np.uint64(1), values & ~np.uint64(1))
    slots = np.stack([np.where(code == values, np.uint64(0), slots) for code in (codes, unnamed, values)])
    names, literals, others = (np.concatenate([[0], np.cumsum(x)])
                               for x in (codes == _NAME_SLOT, codes == values, unnamed == values))
    found = {name: [] for name in ("hashes", "at", "size", "reading")}
    for size in (WINDOW, *(range(1, WINDOW) if short is None else short)):
        whole = short is None and size < WINDOW
        every = ranges(firsts[:-1], (count == size).astype(np.int64) if whole else np.maximum(count - size + 1, 0))
        named, kept = names[every + size] > names[every], others[every + size] - others[every]
        least = min(LITERALS, size)
        for reading, (code, keep) in enumerate((
                (codes, literals[every + size] - literals[every] >= least), (unnamed, named & (kept >= least)),
                (values, kept < size))):
            at = every[keep]
            hashes = np.full(len(at), WINDOW - size, dtype=np.uint64)
            for k, seed in enumerate((seeded(WINDOW, 32) | np.uint64(1))[:size]):
                hashes += code[at + k] * seed
            for name, x in zip(found, (mix64(hashes), at, np.full(len(at), size), np.full(len(at), reading))):
                found[name].append(x)
    out = {name: np.concatenate(x) for name, x in found.items()}
    return out | {"rows": np.searchsorted(firsts, out["at"], side="right") - 1, "firsts": firsts, "slots": slots}


def _finder(key: str, wanted=None,
            short: Sequence[int] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Emit the windows of each text; only those among the sorted hashes ``wanted``, if given."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value if wanted is not None else None
        if known is not None:
            sieve = np.zeros(1 << 22, dtype=bool)
            sieve[known >> np.uint64(42)] = True
        for batch in batches:
            for part in slices(batch, "text"):
                w = _windows(part.column("text"), short)
                hashes, rows, at, size, reading = (w[name] for name in ("hashes", "rows", "at", "size", "reading"))
                if known is not None:
                    keep = np.flatnonzero(sieve[hashes >> np.uint64(42)])
                    spot = np.searchsorted(known, hashes[keep])
                    keep = keep[known[np.minimum(spot, len(known) - 1)] == hashes[keep]]
                    hashes, rows, at, size, reading = (x[keep] for x in (hashes, rows, at, size, reading))
                step = np.minimum(np.arange(WINDOW), size[:, None] - 1)
                slots = np.where(np.arange(WINDOW) < size[:, None], w["slots"][reading[:, None], at[:, None] + step], 0)
                offsets = pa.array(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(rows)), pa.array(hashes.astype(np.int64)),
                     pa.array((at - w["firsts"][rows]).astype(np.int64)), pa.array(size.astype(np.int32)),
                     pa.array(reading < 2), pa.ListArray.from_arrays(offsets, pa.array(slots.astype(np.int64).ravel()))],
                    [key, "window", "place", "size", "template", "slots"])
    return found


_FOUND = "long, window long, place long, size int, template boolean, slots array<long>"


def _disagreeing(copy: np.ndarray, place: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Mark the windows with a changed name or unit that most changes of the same value in the copy do not share."""
    window, k = np.nonzero((old != new) & (old % 2 == 0))
    out = np.zeros(len(copy), dtype=bool)
    if len(window):
        swaps, swap = np.unique(np.column_stack([copy[window], old[window, k], new[window, k]]), axis=0, return_inverse=True)
        swap = swap.ravel()
        votes = np.bincount(np.unique(np.column_stack([swap, place[window] + k]), axis=0)[:, 0])
        value = np.unique(swaps[:, :2], axis=0, return_inverse=True)[1].ravel()
        out[window[(2 * votes <= np.bincount(value, votes)[value])[swap]]] = True
    return out


def _lists(copy: np.ndarray, place: np.ndarray, copies: int) -> pa.ListArray:
    """The distinct places of each copy, in order."""
    keys = np.unique((copy << 32) + place)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(keys, np.arange(copies + 1) << 32).astype(np.int32)),
                                    pa.array(keys & 0xFFFFFFFF))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each copy, the places of the item's windows that count, and how many values the copy changed."""
    for batch in batches:
        windows, copies = batch.column("windows"), batch.num_rows
        copy = np.repeat(np.arange(copies), windows.value_lengths().to_numpy())
        place, template, old, new = windows.flatten().flatten()
        place, template = place.to_numpy(), template.to_numpy(zero_copy_only=False)
        old, new = (x.flatten().to_numpy().reshape(-1, WINDOW) for x in (old, new))
        counts = ~_disagreeing(copy, place, old, new)
        copy, place, template, old, new = (x[counts] for x in (copy, place, template, old, new))
        window, k = np.nonzero(old != new)
        swaps = np.unique(np.column_stack([copy[window], old[window, k], new[window, k]]), axis=0)
        same = (old == new).all(axis=1)
        unchanged = np.unique((copy[same] << 32) + place[same])
        run = PASSAGE - WINDOW
        passage = np.zeros(copies, dtype=bool)
        passage[unchanged[run:][unchanged[run:] - unchanged[:-run] == run] >> 32] = True
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), _lists(copy, place, copies),
             _lists(copy[template], place[template], copies), pa.array(np.bincount(swaps[:, 0], minlength=copies)),
             pa.array(passage)], ["doc_id", "item_id", "places", "templates", "changed", "passage"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return a row for each document that holds a benchmark item, verbatim or with other parameters.

    Columns: doc_id, item_id, matched_windows, item_windows and changed_slots, the
    number of the item's values that the document replaced.  An item counts as
    leaked when at least ``min_share`` of its windows match, or of those in which
    parameters may change, or when ``PASSAGE`` tokens follow each other unchanged.
    Windows whose changed names or units disagree with the rest of the copy do
    not match.  An item shorter than a window must occur as a whole.  NULL and
    empty texts never match.  Repeated rows count once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .mapInArrow(_finder("item_id"), f"item_id {_FOUND}")
             .distinct().checkpoint())
    hashes = items.select("window").distinct()
    short = [r["size"] for r in items.filter(F.col("size") < WINDOW).select("size").distinct().collect()]
    blocks = max(1, -(-hashes.count() // BLOCK_HASHES))
    found = None
    for block in range(blocks):
        part = hashes.filter(F.pmod("window", F.lit(blocks)) == block).toPandas()["window"].to_numpy(dtype=np.int64)
        if not len(part):
            continue
        known = spark.sparkContext.broadcast(np.sort(part.astype(np.uint64)))
        hits = docs.mapInArrow(_finder("doc_id", known, short), f"doc_id {_FOUND}").drop("size", "template")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = spark.createDataFrame([], "doc_id long, window long, place long, slots array<long>")

    matches = found.join(items.select("item_id", "window", F.col("place").alias("item_place"), "template",
                                      F.col("slots").alias("item_slots")), "window")
    # One copy of an item keeps its distance to the item's start; a changed distance begins another part.
    copies = (matches.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
              .agg(F.collect_set(F.struct("item_place", "template", "item_slots", "slots")).alias("windows"))
              .select("doc_id", "item_id", "windows")
              .mapInArrow(_judge, "doc_id long, item_id long, places array<long>, templates array<long>, changed long, "
                                  "passage boolean"))
    total = items.groupBy("item_id").agg(F.countDistinct("place").alias("item_windows"),
                                         F.countDistinct(F.when(F.col("template"), F.col("place"))).alias("item_templates"))

    def distinct(places: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(places)))).cast("long")

    share = F.lit(min_share)
    return (copies.filter(F.size("places") > 0).groupBy("doc_id", "item_id")
            .agg(distinct("places").alias("matched_windows"), distinct("templates").alias("matched_templates"),
                 F.min_by("changed", F.struct(-F.size("places"), "changed")).alias("changed_slots"),
                 F.max("passage").alias("passage"))
            .join(total, "item_id")
            .filter((F.col("matched_windows") >= share * F.col("item_windows")) | F.col("passage")
                    | ((F.col("matched_templates") > 0) & (F.col("matched_templates") >= share * F.col("item_templates"))))
            .select("doc_id", "item_id", "matched_windows", "item_windows", "changed_slots"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    The text alone decides, so rows with a NULL or repeated doc_id are each judged on their own.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaked = benchmark_leaks(texts, benchmark, min_share).select(F.col("doc_id").alias("code")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("code"))
    return keyed.join(leaked, "code", "left_anti").select("doc.*")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
