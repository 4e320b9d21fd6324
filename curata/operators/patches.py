"""Keyed cell overrides ("patches") and the final not-expected sweep.

Study decisions that no field records (a session filed under another visit, a
permanently missing battery) arrive as a table of patches
``(subject, event, column, value, seq)``. The latest patch per key and column
wins; patches matching no row are reported rather than silently ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import ADULT_VISITS, make_pin
from curata.operators.status import NE, not_in


def latest_patches(patches: DataFrame, column: str) -> DataFrame:
    """The winning patch per ``(subject, event)`` for one column: highest
    ``seq``, ties broken by the greater value."""
    return (patches.filter(F.col("column") == column)
            .groupBy("subject", "event").agg(F.max(F.struct("seq", "value")).alias("_p"))
            .select("subject", "event", F.col("_p.value").alias("value")))


def apply_patches(df: DataFrame, patches: DataFrame, column: str = "status", subject: str = "subject",
                  event: str = "redcap_event") -> tuple[DataFrame, DataFrame]:
    """Override ``column`` on rows matching a patch; returns
    ``(patched rows with a 'patched' flag, unmatched patches)``.

    The winning patches are one row per key, so the join keeps the row count.
    """
    win = latest_patches(patches, column).withColumn("_hit", F.lit(True))
    p = win.select(F.col("subject").alias("_ps"), F.col("event").alias("_pe"), F.col("value").alias("_pv"), "_hit")
    j = df.join(p, (df[subject] == p["_ps"]) & (df[event] == p["_pe"]), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = j.select(*[(F.when(hit, F.col("_pv")).otherwise(df[c]) if c == column else df[c]).alias(c)
                     for c in df.columns], hit.alias("patched"))
    keys = df.select(F.col(subject).alias("_ks"), F.col(event).alias("_ke")).distinct()
    unmatched = patches.join(keys, (patches["subject"] == keys["_ks"]) & (patches["event"] == keys["_ke"]),
                             "left_anti")
    return out, unmatched


def reviewed(inventory: DataFrame, corrections: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Apply reviewed corrections to status columns; ``columns`` maps their field names to the inventory's.

    Of several corrections of one cell the one entered last counts. All fields
    are pivoted into one row per subject and event, so they cost one join.
    """
    last = [F.max(F.when(F.col("field") == field, F.struct("seq", "value"))).alias(f"_{column}") for field, column in columns.items()]
    wanted = (corrections.filter(F.col("field").isin(*columns)).groupBy(F.col("subject").alias("_ps"), F.col("redcap_event").alias("_pe"))
              .agg(*last))
    joined = inventory.join(wanted, (inventory["subject"] == wanted["_ps"]) & (inventory["redcap_event"] == wanted["_pe"]), "left")
    patched = {column: F.coalesce(F.col(f"_{column}.value"), inventory[column]).alias(column) for column in columns.values()}
    return joined.select(*[patched.get(c, inventory[c]) for c in inventory.columns])


def sweep_not_expected(df: DataFrame, visits=ADULT_VISITS, status: str = "status", subject: str = "subject",
                       event: str = "redcap_event") -> DataFrame:
    """Final override: events outside ``visits`` become ``NE`` with a blank
    PIN; visit rows keep their status and get ``subject_event`` as PIN."""
    off = not_in(event, visits)
    return (df.withColumn(status, F.when(off, F.lit(NE)).otherwise(F.col(status)))
            .withColumn("PIN", F.when(off, F.lit("")).otherwise(make_pin(F.col(subject), F.col(event)))))
