"""Reviewers' exclusion sheets: cleaning, reconciliation and breakdowns.

Sheets arrive as one row per sheet line, with preamble lines and the sheet's
header repeated as data. Everything is keyed by reviewer, subject and event;
reviewers are a parameter, so pivots use a fixed value list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import concat_reasons, is_blank
from curata.operators.linkage import imaging_keys

REVIEWERS = ("list_a", "list_b", "list_c")
HEADER_SUBJECT = "Subject ID"
DEFAULT_EVENT = "V1"


class SheetWithoutHeader(ValueError):
    """A sheet has no header line, so its data lines cannot be told apart."""


def read_exclusion_sheets(sheets: DataFrame, check: bool = True) -> DataFrame:
    """Clean sheet lines: drop everything up to each sheet's header line and
    lines without a subject; normalise subject and event.

    ``event_given`` records whether the sheet named an event (blank means the
    default ``V1`` for votes, or every event for exclusion). With ``check``,
    a sheet without a header line raises ``SheetWithoutHeader``; only the
    offending reviewer names reach the Spark driver.
    """
    header = (sheets.groupBy(F.col("reviewer").alias("_r"))
              .agg(F.min(F.when(F.trim(F.col("subject_id")) == HEADER_SUBJECT, F.col("line"))).alias("_h")))
    if check:
        bad = [r["_r"] for r in header.filter(F.col("_h").isNull()).select("_r").limit(100).collect()]
        if bad:
            raise SheetWithoutHeader(f"exclusion sheets without a header line: {sorted(map(str, bad))}")
    j = sheets.join(header, sheets["reviewer"] == header["_r"], "inner")
    raw_event = F.upper(F.trim(F.col("Event")))
    given = ~is_blank(F.col("Event"))
    return (j.filter((F.col("line") > F.col("_h")) & ~is_blank(F.col("subject_id")))
            .select("reviewer", "line", F.upper(F.trim(F.col("subject_id"))).alias("subject"),
                    F.when(given, raw_event).otherwise(F.lit(DEFAULT_EVENT)).alias("event"),
                    F.col("reason_for_exclusion").alias("reason"), F.col("additional_information").alias("info"),
                    F.col("amt_data_collected").alias("amount"), given.alias("event_given")))


def first_entry_per_key(clean: DataFrame) -> DataFrame:
    """The lowest line per reviewer, subject and event."""
    return (clean.groupBy("reviewer", "subject", "event")
            .agg(F.min(F.struct("line", "reason", "info", "amount")).alias("_e"))
            .select("reviewer", "subject", "event", "_e.line", "_e.reason", "_e.info", "_e.amount"))


def reconcile(clean: DataFrame, known: DataFrame | None = None, reviewers=REVIEWERS) -> DataFrame:
    """One row per subject and event named by any list: ``in_<x>`` flags,
    ``votes`` and the lists' reasons joined by ``...`` in list order.

    ``known`` (``subject``, ``event``) sets ``in_inventory``.
    """
    first = first_entry_per_key(clean)
    aggs = []
    for r in reviewers:
        aggs.append(F.max(F.col("reviewer") == r).alias(f"in_{r[-1]}"))
        aggs.append(F.max(F.when(F.col("reviewer") == r, F.col("reason"))).alias(f"_reason_{r[-1]}"))
    g = first.groupBy("subject", "event").agg(*aggs)
    flags = [F.coalesce(F.col(f"in_{r[-1]}"), F.lit(False)) for r in reviewers]
    votes = sum((f.cast("int") for f in flags[1:]), flags[0].cast("int"))
    out = g.select("subject", "event", *[f.alias(f"in_{r[-1]}") for f, r in zip(flags, reviewers)],
                   votes.alias("votes"),
                   concat_reasons(*[F.col(f"_reason_{r[-1]}") for r in reviewers]).alias("reasons"))
    if known is None:
        return out.withColumn("in_inventory", F.lit(False))
    k = known.select(F.col("subject").alias("_ks"), F.col("event").alias("_ke")).distinct() \
        .withColumn("_hit", F.lit(True))
    j = out.join(k, (out["subject"] == k["_ks"]) & (out["event"] == k["_ke"]), "left")
    return j.select(*[out[c] for c in out.columns], F.coalesce(F.col("_hit"), F.lit(False)).alias("in_inventory"))


def reason_crosstab(clean: DataFrame, reviewers=REVIEWERS) -> DataFrame:
    """Reasons against reviewers, zero-filled, after keeping each reviewer's
    first entry per subject and event; null reasons drop."""
    first = first_entry_per_key(clean).filter(F.col("reason").isNotNull())
    return (first.groupBy("reason")
            .agg(*[F.count_if(F.col("reviewer") == r).alias(r) for r in reviewers]))


def suggest_release(universe: DataFrame, sessions: DataFrame, staged_prefix: str = "IMG_STAGED") -> DataFrame:
    """Add ``study`` and ``suggest``: 1 when the subject-event has a staged
    scan or no scan at all (behavioural only), null when every scan is still
    queued. Votes do not enter the suggestion."""
    img = (imaging_keys(sessions).groupBy("subject", "event")
           .agg(F.max(F.coalesce(F.col("Project").startswith(staged_prefix), F.lit(False))).alias("_staged")))
    j = universe.join(img, (universe["subject"] == img["subject"]) & (universe["event"] == img["event"]), "left")
    study = (F.when(universe["subject"].startswith("ADL"), "adult")
             .when(universe["subject"].startswith("DEV"), "dev").otherwise("other"))
    suggest = F.when(F.col("_staged").isNull() | F.col("_staged"), F.lit(1))
    return j.select(*[universe[c] for c in universe.columns], study.alias("study"),
                    suggest.cast("int").alias("suggest"))
