"""Numeric coercion helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL, so that comparisons and means skip it."""
    c = _c(col).try_cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


# Casts also take type suffixes and hexadecimal digits ('5d', '0x1p3').
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?|nan))\s*$"


def parse_double(text: Column | str) -> Column:
    """Decimal text to double; text that does not parse, and NaN, become null."""
    return F.when(_c(text).rlike(NUMBER), nan_to_null(_c(text)))


def parse_int(text: Column | str) -> Column:
    """Text to int through double, truncating toward zero ('1.0' is 1);
    values that do not parse or do not fit are null."""
    return parse_double(text).try_cast("int")


def clean_outcome(col: Column | str) -> Column:
    """Outcome to a 0/1 integer for importance scoring: missing, NaN and
    text that is not a number give 0; numbers are truncated toward zero."""
    return F.coalesce(parse_int(_c(col).cast("string")), F.lit(0))
