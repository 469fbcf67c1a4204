"""The whole pipeline over small tables, tables with odd rows, and empty ones."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from ledgerloom.sources.tables import read_table

TABLES = ("documents", "labels", "benchmark")


def words(text):
    return " ".join((text or "").lower().split())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_what_the_stages_leave(spark, sf_dir, which):
    root = sf_dir.replace("sf0.01", which)
    docs = read_table(spark, root, "documents")
    given = {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    out = corpus_pipeline.run(spark, root)
    assert out.columns[:len(docs.columns)] == docs.columns
    rows = out.collect()
    kept = {(r.doc_id, r.text) for r in rows}
    assert kept and kept < given
    # Mixing may repeat a document; otherwise equal texts are gone, but for those without words, which are nobody's copies.
    worded = [words(text) for _, text in kept if words(text)]
    assert len(set(worded)) == len(worded)
    questions = [words(r.text) for r in read_table(spark, root, "benchmark").collect() if len(words(r.text).split()) >= 8]
    assert questions and not any(q in words(text) for q in questions for _, text in kept)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(spark, sf_dir, tmp_path):
    for name in TABLES:
        read_table(spark, sf_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_good_documents_stay_without_labels_or_benchmark(spark, sf_dir, tmp_path):
    read_table(spark, sf_dir.replace("sf0.01", "sf0.001"), "documents").write.parquet(f"{tmp_path}/documents.parquet")
    for name in TABLES[1:]:
        read_table(spark, sf_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = corpus_pipeline.select_quality(spark, read_table(spark, str(tmp_path), "documents"), str(tmp_path))
    assert corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path)).count() == docs.count() > 0
