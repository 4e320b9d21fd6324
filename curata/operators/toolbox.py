"""Tablet-session helpers: PIN parsing, session keys, finish times and the
curated battery (Penn) usability filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import make_pin, parse_datetime, pin_parts

# Repeat-session event codes and the visit each belongs to.
REPEAT_EVENTS = {"X1": "V1", "X2": "V2", "V2_X": "V2", "X3": "V3"}
# Session events that cannot be placed at a visit and are set aside.
SET_ASIDE_EVENTS = ("V1_A",)

# Misspelt instrument names and their corrections.
INSTRUMENT_FIXES = {
    "Cog Battery - Flanker Attention Contrl Age 12+ v2.1": "Cog Battery - Flanker Attention Control Age 12+ v2.1",
    "Sensation Battery - Odor Identifcation Age 10+ v2.0": "Sensation Battery - Odor Identification Age 10+ v2.0",
}
# Instruments never released.
BANNED_INSTRUMENTS = ("Practice - Demo Instrument v0.9",)


def with_pin(df: DataFrame, pin: str = "PIN") -> DataFrame:
    """Add ``pin_subject``, ``pin_event`` (trimmed, upper-cased parts of the
    PIN around its first underscore) and ``norm_pin``."""
    subject, event = pin_parts(F.col(pin))
    return (df.withColumn("pin_subject", subject).withColumn("pin_event", event)
            .withColumn("norm_pin", make_pin(F.col("pin_subject"), F.col("pin_event"))))


def session_keys(scores: DataFrame) -> DataFrame:
    """Distinct ``(subject, event)`` of tablet sessions."""
    s, e = pin_parts(F.col("PIN"))
    return scores.select(s.alias("subject"), e.alias("event")).distinct()


def session_pins(scores: DataFrame) -> DataFrame:
    """Distinct normalised PINs of tablet sessions (non-null)."""
    s, e = pin_parts(F.col("PIN"))
    return scores.select(make_pin(s, e).alias("norm_pin")).filter(F.col("norm_pin").isNotNull()).distinct()


def with_finished(df: DataFrame, col: str = "DateFinished", out: str = "finished") -> DataFrame:
    return df.withColumn(out, parse_datetime(F.col(col)))


def normalize_sessions(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce score rows to one row per subject and visit.

    Repeat-session codes map to their visit (``repeat`` = true); set-aside
    events (``V1_A``) are returned separately. Per ``(subject, event)``:
    ``first_finished`` (earliest parsed finish time), ``rows`` and
    ``instruments`` (distinct trimmed names). Returns ``(sessions, set_aside)``.
    """
    subject, raw_event = pin_parts(F.col("PIN"))
    repeat_map = F.create_map(*[F.lit(x) for kv in REPEAT_EVENTS.items() for x in kv])
    mapped = F.try_element_at(repeat_map, raw_event)
    df = scores.select("*", subject.alias("subject"), raw_event.alias("raw_event"))
    aside = df.filter(F.coalesce(F.col("raw_event").isin(list(SET_ASIDE_EVENTS)), F.lit(False)))
    kept = (df.filter(~F.coalesce(F.col("raw_event").isin(list(SET_ASIDE_EVENTS)), F.lit(False)))
            .select("subject", F.coalesce(mapped, F.col("raw_event")).alias("event"),
                    mapped.isNotNull().alias("_repeat"), parse_datetime(F.col("DateFinished")).alias("finished"),
                    F.trim(F.col("Inst")).alias("_inst")))
    sessions = kept.groupBy("subject", "event").agg(
        F.min("finished").alias("first_finished"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_inst").alias("instruments"), F.max("_repeat").alias("repeat"))
    return sessions, aside.drop("subject", "raw_event")


def fix_instruments(df: DataFrame, fixes: dict | None = None, banned=BANNED_INSTRUMENTS, col: str = "Inst") -> DataFrame:
    """Trim instrument names, correct known misspellings and drop banned
    instruments (null names are kept)."""
    fixes = INSTRUMENT_FIXES if fixes is None else fixes
    trimmed = F.trim(F.col(col))
    fix_map = F.create_map(*[F.lit(x) for kv in fixes.items() for x in kv]) if fixes else None
    fixed = F.coalesce(F.try_element_at(fix_map, trimmed), trimmed) if fix_map is not None else trimmed
    out = df.withColumn(col, fixed)
    return out.filter(~F.coalesce(F.col(col).isin(list(banned)), F.lit(False)))


def usable_penn(penn: DataFrame) -> DataFrame:
    """Curated battery rows that are neither flagged unusable nor superseded by
    a corrected re-run; null flags survive."""
    return penn.filter(~F.coalesce(F.col("p_unusable") == 1, F.lit(False))
                       & ~F.coalesce(F.col("CC") == "_CC", F.lit(False)))


def penn_keys(penn: DataFrame) -> DataFrame:
    """Distinct ``(subject, event)`` of usable curated battery rows."""
    return usable_penn(penn).select(F.trim(F.col("subid")).alias("subject"),
                                    F.trim(F.col("assessment")).alias("event")).distinct()
