"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions.ids import _col


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space: spaces, tabs, CR and LF (``trim`` leaves tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def remove_line_breaks(c: Column | str) -> Column:
    """Remove every CR and LF."""
    return F.regexp_replace(_col(c), "[\r\n]", "")


def clean_text(c: Column | str) -> Column:
    """Strip outer white space and remove CR/LF, the form compared in diffs."""
    return strip_ws(remove_line_breaks(_col(c)))


def remove_all_ws(c: Column | str) -> Column:
    """Remove all white space."""
    return F.regexp_replace(_col(c), r"\s+", "")


def normalize_height(c: Column | str) -> Column:
    """Typed height to one form: ``"`` to ``'``, strip outer ``'``, drop spaces,
    then ``'`` to ``"``. ``5' 10"`` gives ``5"10``; ``58 in`` gives ``58in``."""
    s = F.translate(_col(c), '"', "'")
    s = F.btrim(s, F.lit("'"))
    s = F.replace(s, F.lit(" "), F.lit(""))
    return F.translate(s, "'", '"')


def concat_reasons(*cols: Column | str, sep: str = "...") -> Column:
    """Join non-null values with ``sep``; null when all are null."""
    values = [_col(c) for c in cols]
    return F.when(F.coalesce(*values).isNotNull(), F.concat_ws(sep, *values))


def contains_ci(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test, false on null."""
    return F.coalesce(F.lower(_col(c)).contains(text.lower()), F.lit(False))
