"""Versioned tables: readers find the current version, and a failed load changes nothing.

A version is a folder of Parquet files that is written once.  The catalogue, an
append-only table beside them, has an entry for every version that was written in
full; a reader follows the newest one.  A load that fails or is refused has no entry, so
the version before stays current.  One writer at a time may publish a table; threads may publish
different tables through one ``Catalogue``.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import job_folder

ENTRY = "table_name string, version int, folder string, rows long, label string, expired boolean, entered_at timestamp"


class NoVersion(LookupError):
    """The catalogue has no such table or version, or it has expired."""


def job_tables(spark: SparkSession, root: str) -> Catalogue:
    """The catalogue of what jobs load from the tables below ``root``."""
    return Catalogue(spark, job_folder(spark, root, "tables"))


def published(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    """Publish a job's table over the tables below ``root`` and return its current version."""
    catalogue = job_tables(spark, root)
    catalogue.publish(name, table)
    return catalogue.read(name)


class Catalogue:
    """The versioned tables below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[str] = set()  # folders written by this object, which it may remove again
        self._entering = threading.Lock()  # Spark commits one append to a folder at a time

    def versions(self, name: str) -> DataFrame:
        """(version, folder, rows, label, expired) of every version of a table."""
        try:
            entries = self.spark.read.schema(ENTRY).parquet(f"{self.root}/catalogue")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            entries = self.spark.createDataFrame([], ENTRY)
        return (entries.filter(F.col("table_name") == name).groupBy("version")
                .agg(F.max_by("folder", "entered_at").alias("folder"), F.max_by("rows", "entered_at").alias("rows"),
                     F.max_by("label", "entered_at").alias("label"), F.max_by("expired", "entered_at").alias("expired")))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A version of a table, the current one by default."""
        found = self.versions(name)
        found = found.filter(F.col("version") == version) if version else found
        newest = found.orderBy(F.desc("version")).first()
        if newest is None or newest["expired"]:
            raise NoVersion(f"{name!r} has no readable version {version or ''} below {self.root}")
        return self.spark.read.parquet(newest["folder"])

    def publish(self, name: str, table: DataFrame, keep: int | None = None, label: str = "",
                counts: Mapping[str, Column] | None = None, accept: Callable[[Row], None] | None = None) -> Row:
        """Write ``table`` as the next version and make it current; return what was counted while writing.

        ``rows`` is always counted; ``counts`` adds aggregates.  ``accept`` gets the counts before the version
        is entered and may raise to refuse it.  With ``keep``, versions older than the newest ``keep``
        expire.
        """
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        seen = Observation()
        self._own.add(folder)
        table.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in (counts or {}).items()]).write.parquet(folder)
        # An optimised plan without any partition never reports; it has written no rows.
        counted = Row(**({"rows": 0} | dict.fromkeys(counts or {}) | seen.get))
        if accept:
            try:
                accept(counted)
            except Exception:
                self._remove(folder)
                raise
        before = self.versions(name).filter("not expired").collect() if keep else []
        last = self.versions(name).agg(F.max("version")).first()[0] or 0
        old = sorted(before, key=lambda v: v["version"])[:max(0, len(before) + 1 - keep)] if keep else []
        self._enter([(name, last + 1, folder, counted["rows"], label, False)]
                    + [(name, v["version"], v["folder"], v["rows"], v["label"], True) for v in old])
        for version in old:
            self._remove(version["folder"])
        return counted

    def _enter(self, entries: list[tuple]) -> None:
        now = dt.datetime.now(dt.UTC)
        table = self.spark.createDataFrame([(*e, now) for e in entries], ENTRY).coalesce(1)
        with self._entering:
            table.write.mode("append").parquet(f"{self.root}/catalogue")

    def _remove(self, folder: str) -> None:
        """Delete a folder of this run.  Those of earlier runs stay until their owner deletes them."""
        if folder in self._own:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._own.discard(folder)
