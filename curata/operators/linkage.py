"""Linking people and sessions: aliases, parents and children, imaging, orphans.

Every link is an equi-join on normalised keys; dimension sides are made
distinct (a partial aggregate) before the join so joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import age_years, contains_ci, is_blank, token


def alias_crosswalk(aliases: DataFrame, adult_token: str = "ADL", dev_token: str = "DEV",
                    reject_note: str = "not the same person") -> DataFrame:
    """Adult-to-developmental ID crosswalk from unordered alias pairs.

    IDs are trimmed; pairs noted as false drop; each side is oriented by its
    cohort token, ID2 winning when both contain it; pairs lacking either ID
    drop. One row per distinct ``(adult_id, dev_id)`` with ``partners``, the
    number of developmental IDs of that adult ID.
    """
    a1, a2 = F.trim(F.col("subject_id1")), F.trim(F.col("subject_id2"))

    def pick(tok):
        return F.when(a2.contains(tok), a2).when(a1.contains(tok), a1)

    pairs = (aliases.filter(~contains_ci(F.col("Notes"), reject_note))
             .select(pick(adult_token).alias("adult_id"), pick(dev_token).alias("dev_id"))
             .filter(F.col("adult_id").isNotNull() & F.col("dev_id").isNotNull())
             .distinct())
    partners = pairs.groupBy("adult_id").agg(F.count(F.lit(1)).alias("partners"))
    return pairs.join(partners, "adult_id").select("adult_id", "dev_id", "partners")


def imaging_keys(sessions: DataFrame) -> DataFrame:
    """Scan sessions keyed by trimmed subject and event (second ``_`` token of
    the session ID)."""
    return sessions.select(F.trim(F.col("Subject")).alias("subject"), token(F.col("mr_id"), 1).alias("event"),
                           "mr_id", "Project")


def flag_imaging(spine: DataFrame, sessions: DataFrame, behavioral_event: str = "V2") -> DataFrame:
    """Add ``IntraDB``: the imaging project of the row's visit (the smallest
    session ID wins), ``Behavioral Only`` for an unscanned ``behavioral_event``
    row, else null. Sessions matching no row are ignored."""
    best = (imaging_keys(sessions).groupBy("subject", "event")
            .agg(F.min(F.struct("mr_id", "Project")).alias("_s")))
    j = spine.join(best, (spine["subject"] == best["subject"]) & (spine["redcap_event"] == best["event"]), "left")
    intradb = F.when(best["_s"].isNotNull(), best["_s"]["Project"]) \
        .when(spine["redcap_event"] == behavioral_event, F.lit("Behavioral Only"))
    return j.select(*[spine[c] for c in spine.columns], intradb.alias("IntraDB"))


def link_parent_child(children: DataFrame, parents: DataFrame, child_base: DataFrame) -> DataFrame:
    """Full join of child and parent visits on ``(subject, redcap_event)``.

    ``children``: child spine rows. ``parents``: parent visits with
    ``child_id``, ``parent_id``, ``parent_id_dif``, ``redcap_event`` and
    ``event_date``. ``child_base``: one row per child subject with ``dob``,
    ``site`` and ``sex``, used for visits without a child row. Null IDs match
    nothing, every matching pair gives a row, and unmatched rows of both sides
    stay. ``link`` is ``parentandchild``, ``child_only`` or
    ``parent_only``; ``attending_parent`` is the row's non-blank alternate
    parent, else the baseline parent; date and age are backfilled from the
    parent side and the child's birth date.
    """
    p = parents.select(F.col("child_id").alias("p_subject"), F.col("redcap_event").alias("p_event"),
                       F.col("parent_id").alias("p_parent_id"), F.col("parent_id_dif").alias("p_dif"),
                       F.col("event_date").alias("p_date"), F.lit(True).alias("p_here"))
    c = children.select(F.col("subject").alias("c_subject"), F.col("redcap_event").alias("c_event"),
                        F.col("event_date").alias("c_date"), F.col("event_age").alias("c_age"),
                        F.col("dob").alias("c_dob"), F.col("site").alias("c_site"), F.col("sex").alias("c_sex"),
                        F.lit(True).alias("c_here"))
    j = c.join(p, (c["c_subject"] == p["p_subject"]) & (c["c_event"] == p["p_event"]), "full")
    subject = F.coalesce(F.col("c_subject"), F.col("p_subject"))
    event = F.coalesce(F.col("c_event"), F.col("p_event"))
    has_c, has_p = F.col("c_here").isNotNull(), F.col("p_here").isNotNull()
    link = F.when(has_c & has_p, "parentandchild").when(has_c, "child_only").otherwise("parent_only")
    dif = F.trim(F.col("p_dif"))
    attending = F.when(has_p, F.when(~is_blank(dif), dif).otherwise(F.col("p_parent_id")))
    linked = j.select(subject.alias("subject"), event.alias("redcap_event"), link.alias("link"),
                      attending.alias("attending_parent"),
                      F.coalesce(F.col("c_date"), F.col("p_date")).alias("event_date"), "c_age", "c_dob", "c_site",
                      "c_sex", "c_here")
    cb = child_base.select(F.col("subject").alias("b_subject"), "dob", "site", "sex")
    out = linked.join(cb, linked["subject"] == cb["b_subject"], "left")
    of_child = {c: F.when(F.col("c_here"), F.col(f"c_{c}")).otherwise(F.col(c)) for c in ("dob", "site", "sex")}
    return out.select("subject", "redcap_event", "link", "attending_parent", "event_date",
                      F.coalesce(F.col("c_age"), age_years(F.col("event_date"), of_child["dob"])).alias("event_age"),
                      of_child["site"].alias("site"), of_child["sex"].alias("sex"))


def find_orphans(sessions: DataFrame, known: DataFrame, subject: str = "subject") -> DataFrame:
    """Session rows whose subject no known-ID list holds (``left_anti``)."""
    k = known.select(F.col(subject).alias("_known")).distinct()
    return sessions.join(k, sessions[subject] == k["_known"], "left_anti")
