"""Full-export snapshots: newest export per source and load guards.

ERP sources land a full export per run, so several exports of the same
table coexist.  Only the newest export of each source is current; taking
it stops repeated exports from multiplying rows.  The newest export is the
greatest file path, whose folders are ``yyyy/MM/dd/HH``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast

# One row per source: the table of newest files is tiny by construction.
MAX_SOURCES = 10_000


class LoadRefused(RuntimeError):
    """A load that would overwrite a good table with a partial one."""


def newest_export(export: DataFrame, source: str = "source_database", path: str = "source_file") -> DataFrame:
    """Rows of each source's newest export (greatest path in string order)."""
    newest = export.groupBy(source).agg(F.max(path).alias(path))
    return (export.join(bounded_broadcast(newest, MAX_SOURCES), [source, path], "left_semi")
            .select(*export.columns))


def full_load(min_sources: int, source: str = "source_database") -> dict:
    """Arguments for ``Catalogue.publish`` that refuse a load without rows or with fewer than ``min_sources`` sources.

    The sources are counted while the table is written.
    """
    def accept(counted: Row) -> None:
        if not counted["rows"]:
            raise LoadRefused("no rows arrived; the previous table is kept")
        if counted["sources"] < min_sources:
            raise LoadRefused(f"only {counted['sources']} of {min_sources} sources arrived; the previous table is kept")
    return {"counts": {"sources": F.size(F.collect_set(source))}, "accept": accept}
