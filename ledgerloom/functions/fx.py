"""Exchange-rate tables and per-source translation policies.

The ERP rate sets hold local currency per USD by month (``period`` as
``yyyyMM``); the cube rate sets hold USD per local currency by cube period.
Rate tables have one row per currency and month, so their size is bounded
by currencies times months whatever the size of the facts; they are
broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast

# Local currency of each ERP source.
SOURCE_CURRENCY: Mapping[str, str] = {
    "NORTHMILL": "USD",
    "SOUTHPORT": "EUR",
    "EASTGATE": "RMB",
    "WESTFORD": "USD",
    "HIGHCLIFF": "CLP",
}

# How invoice amounts reach USD, per source: (rule, rate currency).
#   own_multiply      local x the invoice's own rate
#   own_divide        local / the invoice's own rate
#   monthly_unless    local / monthly average rate, unless invoiced in USD
#   monthly_if_local  local / monthly average rate if invoiced in the currency
#   one               local as is
INVOICE_FX: Mapping[str, tuple[str, str | None]] = {
    "NORTHMILL": ("own_multiply", None),
    "WESTFORD": ("own_divide", None),
    "SOUTHPORT": ("monthly_unless_usd", "EUR"),
    "EASTGATE": ("monthly_if_local", "RMB"),
    "HIGHCLIFF": ("one", None),
}

# How open-order amounts reach USD, per source: (rule, rate currency).
#   one               rate 1
#   none              no rate (USD is NULL)
#   usd_else_none     rate 1 for USD-priced orders, else no rate
#   usd_else_latest   rate 1 for USD-priced orders, else the latest average rate
ORDER_FX: Mapping[str, tuple[str, str | None]] = {
    "NORTHMILL": ("usd_else_none", None),
    "SOUTHPORT": ("usd_else_latest", "EUR"),
    "EASTGATE": ("usd_else_latest", "RMB"),
    "WESTFORD": ("one", None),
    "HIGHCLIFF": ("none", None),
}

RATE_TABLE_MAX_ROWS = 1_000_000


def map_values(c: Column, mapping: Mapping[str, object], default=None) -> Column:
    """A CASE expression looking ``c`` up in a small Python mapping."""
    out = None
    for key, value in mapping.items():
        out = F.when(c == key, F.lit(value)) if out is None else out.when(c == key, F.lit(value))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default)) if default is not None else out


def source_currency(source: str | Column, mapping: Mapping[str, str] = SOURCE_CURRENCY) -> Column:
    s = F.col(source) if isinstance(source, str) else source
    return map_values(s, mapping)


def monthly_rates(rates: DataFrame, rate_set: str) -> DataFrame:
    """(currency, period, rate): one rate per currency and month.

    When a month carries several rows the largest rate is kept, so a
    stray duplicate never multiplies the facts it is joined to.
    """
    out = (rates.filter(F.col("rate_set") == rate_set)
           .groupBy(F.col("source_currency").alias("currency"), F.col("period"))
           .agg(F.max("rate").alias("rate")))
    return bounded_broadcast(out, RATE_TABLE_MAX_ROWS)


def cube_rates(rates: DataFrame, rate_set: str) -> DataFrame:
    """(currency, time_period, rate) for a cube rate set, one per pair."""
    out = (rates.filter(F.col("rate_set") == rate_set)
           .groupBy(F.col("source_currency").alias("currency"), F.col("time_period"))
           .agg(F.max("rate").alias("rate")))
    return bounded_broadcast(out, RATE_TABLE_MAX_ROWS)


def latest_rates(rates: DataFrame, rate_set: str) -> DataFrame:
    """(currency, period, rate) at each currency's greatest period.

    Several rows in that period give the largest rate.
    """
    out = (rates.filter(F.col("rate_set") == rate_set)
           .groupBy(F.col("source_currency").alias("currency"))
           .agg(F.max_by(F.struct("period", "rate"), F.struct("period", "rate")).alias("r"))
           .select("currency", F.col("r.period").alias("period"), F.col("r.rate").alias("rate")))
    return bounded_broadcast(out, RATE_TABLE_MAX_ROWS)
