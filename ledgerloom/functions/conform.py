"""Spec-driven typing of raw all-string tables into staging tables.

A spec lists output columns in order; each names its raw column and how to
type it.  One ``select`` applies the whole spec, so Spark evaluates it in a
single projection next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import (clean_text, parse_bool_lenient, parse_bool_strict, parse_plain_decimal,
                                       parse_time_lenient, parse_time_strict)


@dataclass(frozen=True)
class Field:
    """One staging column: ``kind`` is keep, text, text_none, decimal, date, day (date of a
    timestamp text), timestamp, timestamp_strict, bool or bool_words; ``arg`` is the
    precision and scale or the format."""
    name: str
    source: str | None = None
    kind: str = "text"
    arg: object = None


def _typed(f: Field) -> Column:
    src = f"`{f.source or f.name}`"
    if f.kind == "keep":
        return F.col(src)
    if f.kind == "text":
        return clean_text(src)
    if f.kind == "text_none":
        return clean_text(src, none_word=True)
    if f.kind == "decimal":
        precision, scale = f.arg
        return parse_plain_decimal(src, precision, scale)
    if f.kind == "date":
        return F.try_to_date(F.trim(F.col(src)), f.arg)
    if f.kind == "timestamp":
        return parse_time_lenient(src, f.arg)
    if f.kind == "day":
        return parse_time_lenient(src, f.arg).cast("date")
    if f.kind == "timestamp_strict":
        return parse_time_strict(src, f.arg)
    if f.kind == "bool":
        return parse_bool_strict(src)
    if f.kind == "bool_words":
        return parse_bool_lenient(src)
    raise ValueError(f"unknown field kind {f.kind!r}")


def conform(df: DataFrame, spec: Sequence[Field]) -> DataFrame:
    """Rename and type ``df`` by ``spec`` in one projection."""
    return df.select(*[_typed(f).alias(f.name) for f in spec])
