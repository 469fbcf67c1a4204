"""Weight units: conversion to kilograms and prices per kilogram."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col, upper_trim

# Units per kilogram, keyed by trimmed upper-cased unit name.  E is "each":
# one pack, whose weight comes from the package's measure and unit.
UNIT_FACTORS: Mapping[str, float] = {
    "K": 1.0, "KG": 1.0,
    "LB": 2.2046,
    "G": 1000.0,
    "MT": 0.001, "MTON": 0.001,
    "GAL": 0.477085,
    "E": 1.0,
}


def _factor_case(sql_text: str, factors: Mapping[str, float]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN CAST({float(v)!r} AS DOUBLE)" for k, v in factors.items())
    return f"CASE upper(trim({sql_text})) {whens} END"


def unit_factor(unit: str | Column, factors: Mapping[str, float] = UNIT_FACTORS) -> Column:
    """Units per kg of a unit column, NULL for an unknown or missing unit."""
    if isinstance(unit, str):
        # One parsed CASE expression instead of a chain of column calls.
        return F.expr(_factor_case(f"`{unit}`", factors))
    u = upper_trim(unit)
    out = None
    for name, value in factors.items():
        out = (F.when(u == name, F.lit(float(value))) if out is None
               else out.when(u == name, F.lit(float(value))))
    return out


def _dbl(c: str | Column) -> Column:
    return col(c).cast("double")


def _names(*args) -> bool:
    return all(isinstance(a, str) for a in args)


def sales_kg(qty, unit, pack_measure, pack_unit, factors=UNIT_FACTORS, weighed_in=None) -> Column:
    """Kg of a sales or order quantity.

    Each-units (E, blank or NULL) weigh ``pack_measure`` in ``pack_unit`` per
    pack; other quantities divide by the factor of ``weighed_in``, which is
    ``unit`` itself unless named.  An unknown unit gives NULL.
    """
    weighed_in = unit if weighed_in is None else weighed_in
    if _names(qty, unit, pack_measure, pack_unit, weighed_in):
        u = f"upper(trim(`{unit}`))"
        return F.expr(
            f"CASE WHEN {u} IS NULL OR {u} IN ('', 'E') "
            f"THEN try_divide(CAST(`{qty}` AS DOUBLE) * CAST(`{pack_measure}` AS DOUBLE), "
            f"{_factor_case(f'`{pack_unit}`', factors)}) "
            f"ELSE try_divide(CAST(`{qty}` AS DOUBLE), {_factor_case(f'`{weighed_in}`', factors)}) END")
    u = upper_trim(unit)
    each = u.isNull() | (u == "") | (u == "E")
    return (F.when(each, F.try_divide(_dbl(qty) * _dbl(pack_measure), unit_factor(pack_unit, factors)))
            .otherwise(F.try_divide(_dbl(qty), unit_factor(weighed_in, factors))))


def stock_kg(qty, unit, pack_measure, pack_unit, factors=UNIT_FACTORS) -> Column:
    """Kg of a stock quantity.

    Unit E uses the pack's weight, NULL when that weight is zero or unknown;
    an unknown, blank or NULL unit counts as already in kg.
    """
    u = upper_trim(unit)
    pack_factor = unit_factor(pack_unit, factors)
    pm = _dbl(pack_measure)
    each_kg = F.when(pack_factor.isNotNull() & pm.isNotNull() & (pm != 0),
                     F.try_divide(_dbl(qty) * pm, pack_factor))
    return (F.when(u == "E", each_kg)
            .otherwise(F.try_divide(_dbl(qty), F.coalesce(unit_factor(unit, factors), F.lit(1.0)))))


def price_per_kg(price, price_unit, pack_measure, pack_unit, factors=UNIT_FACTORS) -> Column:
    """Price per kg: per-pack prices spread over the pack's weight."""
    if _names(price, price_unit, pack_measure, pack_unit):
        return F.expr(
            f"CASE WHEN upper(trim(`{price_unit}`)) = 'E' "
            f"THEN try_divide(CAST(`{price}` AS DOUBLE), CAST(`{pack_measure}` AS DOUBLE)) * "
            f"{_factor_case(f'`{pack_unit}`', factors)} "
            f"ELSE CAST(`{price}` AS DOUBLE) * {_factor_case(f'`{price_unit}`', factors)} END")
    u = upper_trim(price_unit)
    return (F.when(u == "E", F.try_divide(_dbl(price), _dbl(pack_measure)) * unit_factor(pack_unit, factors))
            .otherwise(_dbl(price) * unit_factor(price_unit, factors)))


def kg_per_pack(pack_measure, pack_unit, factors=UNIT_FACTORS) -> Column:
    return F.try_divide(_dbl(pack_measure), unit_factor(pack_unit, factors))


def dry_kg(kg: str | Column, dry_pct: str | Column, zero_is_dry: bool = True,
           null_is_dry: bool = False) -> Column:
    """Dry-matter kg: kg times the dry percentage.

    ``zero_is_dry`` reads a 0 % share as fully dry; ``null_is_dry`` does the
    same for a missing share (otherwise the result is NULL).
    """
    pct = _dbl(dry_pct)
    k = _dbl(kg)
    out = k * pct / F.lit(100.0)
    if zero_is_dry:
        out = F.when(pct == 0, k).otherwise(out)
    if null_is_dry:
        out = F.when(pct.isNull(), k).otherwise(out)
    return out
