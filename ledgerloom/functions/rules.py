"""Business rules as column expressions: signs, buckets, classification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col, upper_trim


def signed_ledger_amount(amount: str | Column, side: str | Column) -> Column:
    """Debits positive, credits negative, anything else NULL."""
    s = upper_trim(side)
    a = col(amount)
    return F.when(s == "DR", a).when(s == "CR", -a)


# Receivable aging by days past the due date: (upper bound inclusive, label).
AR_BUCKETS = (
    (-31, "Due > 30 D"),
    (-1, "Due < 30 D"),
    (30, "PD 0 to 30 D"),
    (60, "PD 31 to 60 D"),
    (90, "PD 61 to 90 D"),
    (None, "PD > 90 D"),
)

# Stock aging by days since the lot was created: (upper bound, label).
STOCK_BUCKETS = ((30, "0-30"), (90, "31-90"), (180, "91-180"), (None, ">180"))


def bucket(days: str | Column, buckets, null_label: str | None = None) -> Column:
    """Label of the first bucket whose inclusive upper bound holds ``days``."""
    d = col(days)
    out = None
    for bound, label in buckets:
        cond = F.lit(True) if bound is None else (d <= bound)
        if bound is None:
            cond = d.isNotNull()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if null_label is not None:
        out = out.otherwise(F.lit(null_label))
    return out


def classify(value: str | Column, rules: Sequence[tuple[Sequence[str], str]],
             default: str | None = None) -> Column:
    """First rule whose values contain ``value`` wins; else ``default``."""
    v = col(value)
    out = None
    for values, label in rules:
        cond = v.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default).cast("string"))


@dataclass(frozen=True)
class Rule:
    """A label for rows that meet every condition: a column has one of the values, compared trimmed and in any case.

    A value ending in ``*`` stands for all texts that begin with it.
    """
    label: str
    where: Mapping[str, Sequence[str]]

    def holds(self) -> Column:
        out = F.lit(True)
        for name, values in self.where.items():
            text = upper_trim(name)
            exact = [v.strip().upper() for v in values if not v.endswith("*")]
            fits = text.isin(*exact) if exact else F.lit(False)
            for value in values:
                if value.endswith("*"):
                    fits = fits | text.startswith(value[:-1].strip().upper())
            out = out & fits
        return out


def first_rule(rules: Sequence[Rule], default: Column | None = None) -> Column:
    """Label of the first rule that a row meets; NULL meets no condition."""
    out = F.lit(None).cast("string") if default is None else default
    for rule in reversed(rules):
        out = F.when(rule.holds(), F.lit(rule.label)).otherwise(out)
    return out


def first_pattern(text: str | Column, patterns: Sequence[tuple[str, str]]) -> Column:
    """Struct (kind, name) of the first of the (regular expression, kind) patterns found in ``text``.

    ``name`` is the pattern's first group, trimmed.  The struct is NULL when no pattern
    fits or the name is blank.
    """
    t = col(text)
    out = F.lit(None).cast("struct<kind: string, name: string>")
    for pattern, kind in reversed(patterns):
        name = F.trim(F.regexp_extract(t, pattern, 1))
        found = F.when(name != "", F.struct(F.lit(kind).alias("kind"), name.alias("name")))
        out = F.when(t.rlike(pattern), found).otherwise(out)
    return out


def counterparty(remark: str | Column) -> Column:
    """Counterparty named in a journal remark after ``Customer: `` or ``Vendor: ``.

    The guard is case-insensitive, the extraction is not: a remark naming a
    customer or vendor only in other case gives ''.  No guard match is NULL.
    """
    r = col(remark)
    guard = F.lower(r).contains("customer:") | F.lower(r).contains("vendor:")
    pos_c = F.instr(r, "Customer: ")
    pos_v = F.instr(r, "Vendor: ")
    # The first exact marker in the text wins.
    first_c = (pos_c > 0) & ((pos_v == 0) | (pos_c <= pos_v))
    after_c = F.trim(r.substr(pos_c + F.lit(10), F.length(r)))
    after_v = F.trim(r.substr(pos_v + F.lit(8), F.length(r)))
    name = (F.when(first_c, after_c).when(pos_v > 0, after_v).otherwise(F.lit("")))
    return F.when(guard, name)
