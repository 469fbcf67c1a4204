"""Cleaning and parsing of text columns as extracted from the ERP."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point and fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Words read as true or false by the lenient boolean parser.
TRUE_WORDS = ("YES", "Y", "TRUE", "T", "1")
FALSE_WORDS = ("NO", "N", "FALSE", "F", "0")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, none_word: bool = False) -> Column:
    """Trim spaces; a blank (and optionally the word ``None``) becomes NULL."""
    t = F.trim(col(c))
    out = F.when(t == "", F.lit(None).cast("string")).otherwise(t)
    if none_word:
        out = F.when(t == "None", F.lit(None).cast("string")).otherwise(out)
    return out


def norm_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code; a blank becomes NULL."""
    return clean_text(F.upper(col(c)))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def parse_plain_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """A decimal from text that is a plain number once trimmed, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_bool_strict(c: str | Column) -> Column:
    """TRUE and FALSE in any case and padding; everything else is NULL."""
    t = upper_trim(c)
    return F.when(t == "TRUE", F.lit(True)).when(t == "FALSE", F.lit(False))


def parse_bool_lenient(c: str | Column) -> Column:
    """Yes/no words such as Y, T, 1, FALSE; everything else is NULL."""
    t = upper_trim(c)
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_time_lenient(c: str | Column, fmt: str) -> Column:
    """Zone-less timestamp from text; unparsable text gives NULL."""
    return F.try_to_timestamp(F.trim(col(c)), F.lit(fmt)).cast("timestamp_ntz")


def parse_time_strict(c: str | Column, fmt: str) -> Column:
    """Zone-less timestamp from text; unparsable text fails the job."""
    return F.to_timestamp_ntz(col(c), F.lit(fmt))


def parse_packed_time(c: str | Column) -> Column:
    """The ERP's packed ``yyyyMMddHH:mm:ss`` creation stamp; bad text is NULL."""
    return parse_time_lenient(c, "yyyyMMddHH:mm:ss")
