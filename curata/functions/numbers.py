"""Numeric expressions: safe casts, rounding and top-coding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions.ids import _col

# A number as people write it; a cast alone would take 12D and 7f too.
WRITTEN_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column | str) -> Column:
    """Text to double; blank and junk give null."""
    x = F.trim(_col(c).cast("string"))
    return F.when(x.rlike(WRITTEN_NUMBER), x.try_cast("double"))


def round_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, like NumPy's ``round``."""
    scale = 10.0 ** digits
    return F.rint(_col(c) * scale) / scale


def top_code(c: Column | str, cap: float = 90) -> Column:
    """Values above ``cap`` become ``cap``; null stays null."""
    c = _col(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def shift_outlier(c: Column | str, limit: int = 1260, shift: int = 63) -> Column:
    """Values above ``limit`` lose ``shift``; others (and null) stay."""
    c = _col(c)
    return F.when(c > limit, c - shift).otherwise(c)


def row_sum(*cols: Column | str) -> Column:
    """Sum across columns, nulls counted as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def percent(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half to even; 0 when part or whole is 0."""
    p, w = _col(part), _col(whole)
    pct = round_even(F.try_divide(p * 100.0, w), digits)
    return F.when((p == 0) | (w == 0), F.lit(0.0)).otherwise(pct)
