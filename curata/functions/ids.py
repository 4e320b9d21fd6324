"""Identifier expressions: subject IDs, flags, PINs and event codes.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_id(c: Column | str) -> tuple[Column, Column]:
    """Split an ID at its first underscore.

    Returns ``(head, tail)``, both trimmed. ``tail`` is null when the text has no
    underscore, so ``'S01'`` gives ``('S01', null)`` and ``'S03_V1_A'`` gives
    ``('S03', 'V1_A')``.
    """
    parts = F.split(_col(c), "_", 2)
    return F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))


def id_head(c: Column | str) -> Column:
    """Text before the first underscore, trimmed."""
    return split_id(c)[0]


def id_tail(c: Column | str) -> Column:
    """Text after the first underscore, trimmed; null without an underscore."""
    return split_id(c)[1]


def has_flag(c: Column | str) -> Column:
    """True when the ID carries a flag suffix (an underscore is present)."""
    return F.coalesce(F.instr(_col(c), "_") > 0, F.lit(False))


def pin_parts(pin: Column | str) -> tuple[Column, Column]:
    """Subject and event of a session PIN: split at the first underscore,
    trimmed and upper-cased."""
    head, tail = split_id(pin)
    return F.upper(head), F.upper(tail)


def norm_pin(pin: Column | str) -> Column:
    """Canonical PIN ``SUBJECT_EVENT``; null when either part is missing."""
    subject, event = pin_parts(pin)
    return make_pin(subject, event)


def make_pin(subject: Column | str, event: Column | str) -> Column:
    """Join subject and event with ``_``; null if either is null."""
    return F.concat(_col(subject), F.lit("_"), _col(event))


def blank_to_null(c: Column | str) -> Column:
    """Null for null or white-space-only text, else the value itself."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text (never null)."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def token(c: Column | str, n: int, sep: str = "_") -> Column:
    """The ``n``-th (0-based) ``sep``-separated token; null when absent."""
    return F.get(F.split(_col(c), sep), n)


def is_test_account(c: Column | str, tokens=("TEST", "TRAINING")) -> Column:
    """True when the ID contains any of ``tokens`` in any case (never null)."""
    up = F.upper(_col(c))
    hit = F.lit(False)
    for t in tokens:
        hit = hit | F.coalesce(up.contains(t), F.lit(False))
    return hit


def cohort_of(c: Column | str, labels=(("ADL", "adult"), ("DEV", "dev")), default: str = "other",
              anchored: bool = False) -> Column:
    """Cohort label from the ID token it contains (or starts with)."""
    c = _col(c)
    out = F.lit(default)
    for tok, label in reversed(labels):
        test = c.startswith(tok) if anchored else c.contains(tok)
        out = F.when(F.coalesce(test, F.lit(False)), F.lit(label)).otherwise(out)
    return out


def normalize_ksads_id(c: Column | str) -> Column:
    """Canonical interview ID: upper-case, without the ``MOOD`` marker, spaces and
    separators at the end; ``-`` becomes ``_``."""
    up = F.upper(_col(c))
    up = F.replace(up, F.lit("MOOD"), F.lit(""))
    up = F.replace(up, F.lit(" "), F.lit(""))
    up = F.replace(up, F.lit("-"), F.lit("_"))
    return F.regexp_replace(up, "^_+|_+$", "")


def visit_to_event(c: Column | str) -> Column:
    """Registration code to event: ``1`` gives ``V1``; ``CR`` stays ``CR``."""
    c = F.trim(_col(c))
    return F.when(c.rlike("^[0-9]+$"), F.concat(F.lit("V"), c)).otherwise(c)
