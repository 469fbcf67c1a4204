"""Versioned tables: the current version, refused and failed loads, expiry, replays."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from ledgerloom.sources.catalogue import Catalogue, NoVersion


def test_readers_follow_the_newest_complete_version(spark, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    for size in (3, 0, 5):
        assert catalogue.publish("t", spark.range(size), keep=2)["rows"] == size
        assert catalogue.read("t").count() == size
    with pytest.raises(PySparkException):
        catalogue.publish("t", spark.range(9).select(F.raise_error(F.lit("broken"))))
    assert catalogue.read("t").count() == 5 and catalogue.read("t", 2).count() == 0
    with pytest.raises(NoVersion):
        catalogue.read("t", 1)
    assert len(os.listdir(tmp_path / "t")) == 3  # two versions and what the failed one left
    # A later run marks what an earlier one wrote as expired, and leaves its files to their owner.
    later = Catalogue(spark, str(tmp_path))
    later.publish("t", spark.range(7), keep=1)
    assert sorted((v.version, v.expired) for v in later.versions("t").collect()) == [(1, True), (2, True), (3, True), (4, False)]
    assert len(os.listdir(tmp_path / "t")) == 4
