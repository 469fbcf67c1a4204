"""The sample that the quality model learns from stays bounded whatever the ids; texts are made up for the test."""

from __future__ import annotations

from ledgerloom.llm import quality


def test_missing_and_repeated_ids_do_not_swell_the_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "fit_positive_unlabelled", lambda positive, unlabelled, prior: sizes.append((len(positive), len(unlabelled))) or 0)
    good = [(1, "A plain sentence about trees and rivers, well told.")] * 900
    rows = [(None, f"text {i}") for i in range(2000)] + good + [(i, f"some words {i}") for i in range(2, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    quality.learn_quality(docs, labels, sample_rows=200)
    (positive, unlabelled), = sizes
    assert positive == 400 and 0 < unlabelled <= 400
