"""Hard negatives compared with a search of all pairs, on vectors made up for these tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.hard_negatives import hard_negatives, hilbert_keys
from ledgerloom.session import new_folder

ROWS = "vec_id long, label int, vector array<float>, rank string"


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], ROWS)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, new_folder(spark, "negatives-test")).collect())


def test_equals_search_of_all_pairs(spark):
    """Clusters, many equal vectors, a short vector; and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6)) / 3
    rows = [(i, int(i * 7 % 3), (centres[i % 12] + rng.normal(size=6) / 20).tolist()) for i in range(600)]
    rows += [(i, i % 3, [0.5] * 6) for i in range(600, 700)] + [(700, 1, [0.5, 0.5]), (710, 2, []), (720, 0, [-1.0] * 6)]
    odd = [(None, 1, [1.0] * 6), (1000, None, [1.0] * 6), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [float("nan")]), (1040, 1, [float("inf")])]

    scaled = {i: (label, np.floor(256 * np.float32(v + [0.0] * (6 - len(v))).astype(float))) for i, label, v in rows}
    want = []
    for anchor in (i for i in scaled if i % 10 == 0):
        score = {i: int(v @ scaled[anchor][1]) for i, (_, v) in scaled.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        same = [i for i in ranked if i != anchor and scaled[i][0] == scaled[anchor][0]][:5]
        for p in same:
            fits = [i for i in ranked if scaled[i][0] != scaled[anchor][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(anchor, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:3], 1)]
    assert len(want) > 400 and mined(spark, rows + odd) == sorted(want)


def test_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [1.0])]) == []
    assert mined(spark, [(10, 1, [1.0]), (10, 1, [1.0]), (11, 1, [1.0]), (12, 2, [0.75])]) == [(10, 11, 1, 12, 65536, 49152)]
