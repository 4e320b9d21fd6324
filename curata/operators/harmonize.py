"""Harmonize raw record exports into subject-by-event rows.

A record export has one row per record and raw event; demographics sit only on
the baseline (``visit_1_arm_1``) row. Harmonizing attaches the baseline to every
event, drops flagged, test and baseline-less records, picks per event the
columns that become date, age and registration, and drops empty events.

Each step is one narrow projection except the baseline attachment, which is one
aggregate per record ID joined back on the ID.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions import SEX_CODES, has_flag, id_head, is_blank, parse_date, recode
from curata.functions.dates import DAYS_PER_YEAR
from curata.functions.numbers import WRITTEN_NUMBER

BASELINE_EVENT = "visit_1_arm_1"


@dataclass(frozen=True)
class EventSpec:
    """How one raw event becomes an inventory row.

    ``age_col`` None means the age is computed from the date and birth date.
    ``complete_col`` set marks a survey: it drops when its date is null and the
    completion code is ``'0'``; other events drop when registration is blank.
    ``extra_when`` (a SQL predicate) adds this row in addition to the primary
    one, for records whose row also holds a second survey.
    """

    raw_event: str
    redcap_event: str
    date_col: str
    register_col: str
    age_col: str | None = None
    complete_col: str | None = None
    sub_event: str | None = None
    extra_when: str | None = None


# Adult events in sub-event order. Follow-ups reuse the V3 date and age fields;
# the covid row may also hold the second survey (visit8 contains 8).
ADULT_EVENTS = (
    EventSpec("visit_1_arm_1", "V1", "v1_date", "visit", "age", sub_event="1.V1"),
    EventSpec("follow_up_1_arm_1", "F1", "v3_date", "visit3", "age_v3", sub_event="2.F1"),
    EventSpec("visit_2_arm_1", "V2", "v2_date", "visit2", "age_v2", sub_event="3.V2"),
    EventSpec("follow_up_2_arm_1", "F2", "v3_date", "visit4", "age_v3", sub_event="4.F2"),
    EventSpec("follow_up_3_arm_1", "F3", "v3_date", "visit5", "age_v3", sub_event="5.F3"),
    EventSpec("actigraphy_arm_1", "A", "v6_startdate", "visit6", "age_v6", sub_event="6.A"),
    EventSpec("covid_arm_1", "Covid", "covid_dt", "visit7", None, "covid_complete", sub_event="7.Covid1"),
    EventSpec("covid_arm_1", "Covid", "bt_covid_dt", "visit8", None, "covid_2_complete", sub_event="8.Covid2",
              extra_when="coalesce(contains(visit8, '8'), false)"),
    EventSpec("covid_remote_arm_1", "CR", "rt_covid_dt", "visit9", None, "covid_remote_complete",
              sub_event="9.Covid Remote"),
)

# Child events: one date field for visits, the youth survey for covid.
CHILD_EVENTS = (
    EventSpec("visit_1_arm_1", "V1", "intake_date", "visit", "age"),
    EventSpec("follow_up_1_arm_1", "F1", "intake_date", "visit4", "age"),
    EventSpec("visit_2_arm_1", "V2", "intake_date", "visit2", "age"),
    EventSpec("visit_3_arm_1", "V3", "intake_date", "visit3", "age"),
    EventSpec("covid_arm_1", "Covid", "covidy_dt", "visit8", "covidy_age", "covid_19_questionnaire_youth_complete"),
)

# Events of the 18+ database, which has event names of its own and two surveys.
TEEN_BASELINE_EVENT = "visit_arm_1"
TEEN_EVENTS = (
    EventSpec("visit_arm_1", "V1", "intake_date", "visit_type", "age"),
    EventSpec("follow_up_arm_1", "F1", "v3_date", "visit", "age_v3"),
    EventSpec("covid_arm_1", "Covid", "covid_dt", "visit7", None, "covid_complete"),
    EventSpec("covid_2_arm_1", "Covid2", "covid18_dt", "visit8", "covid18_age"),
)

# Parent events, keyed like the child's; the covid survey is the parent's own.
PARENT_EVENTS = (
    EventSpec("visit_1_arm_1", "V1", "intake_date", "visit"),
    EventSpec("follow_up_1_arm_1", "F1", "intake_date", "visit4"),
    EventSpec("visit_2_arm_1", "V2", "intake_date", "visit2"),
    EventSpec("visit_3_arm_1", "V3", "intake_date", "visit3"),
    EventSpec("covid_arm_1", "Covid", "covid_dt", "visit8", None, "covid_complete"),
)


def attach_baseline(records: DataFrame, fields: list[str], id_col: str = "id",
                    event_col: str = "redcap_event_name", prefix: str = "b_",
                    baseline_event: str = BASELINE_EVENT) -> DataFrame:
    """Copy baseline-row fields to every row of the same record.

    Rows of records without a baseline row get nulls. When a record has several
    baseline rows the smallest field tuple wins, so the result is deterministic.
    """
    base = (records.filter(F.col(event_col) == baseline_event)
            .groupBy(F.col(id_col).alias("_bid"))
            .agg(F.min(F.struct(*[F.col(f) for f in fields])).alias("_b")))
    joined = records.join(base, records[id_col] == base["_bid"], "left")
    return joined.select(*[records[c] for c in records.columns],
                         (base["_bid"].isNotNull()).alias(prefix + "present"),
                         *[F.col("_b")[f].alias(prefix + f) for f in fields])


def identify_records(records: DataFrame, fields: list[str], test_tokens=("TEST", "TRAINING"),
                     exact_test: str | None = None, baseline_event: str = BASELINE_EVENT) -> DataFrame:
    """Attach baseline fields and keep usable records.

    Adds ``subject`` (baseline ``subject_id`` before its first underscore,
    trimmed) and drops records without a baseline row, whose baseline ID carries
    a flag suffix, or that are test accounts (``exact_test`` compares the
    subject exactly, else any of ``test_tokens`` in any case).
    """
    fields = list(dict.fromkeys(["subject_id", *fields]))
    df = attach_baseline(records, fields, baseline_event=baseline_event)
    subject = id_head(F.col("b_subject_id"))
    if exact_test is not None:
        is_test = F.coalesce(subject == exact_test, F.lit(False))
    else:
        up = F.upper(subject)
        is_test = F.lit(False)
        for t in test_tokens:
            is_test = is_test | F.coalesce(up.contains(t), F.lit(False))
    return (df.withColumn("subject", subject)
            .filter(F.col("b_present") & ~has_flag(F.col("b_subject_id")) & ~is_test))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _date_sql(col: str) -> str:
    """SQL text of ``functions.parse_date``: blank or sentinel text is null."""
    c = _q(col)
    return (f"try_to_date(CASE WHEN trim({c}) = '' OR contains({c}, '2929') OR contains({c}, '####') "
            f"THEN NULL ELSE {c} END, 'yyyy-MM-dd')")


def _number_sql(col: str) -> str:
    """SQL text of ``functions.to_number``: junk is null."""
    return f"CASE WHEN trim({_q(col)}) RLIKE '{WRITTEN_NUMBER}' THEN try_cast(trim({_q(col)}) AS DOUBLE) END"


def _lit(v) -> str:
    return "CAST(NULL AS STRING)" if v is None else "'" + str(v).replace("'", "\\'") + "'"


def expand_events(df: DataFrame, specs, keep: list[str], dob_col: str | None = "b_dob",
                  event_col: str = "redcap_event_name", keep_unknown: bool = False) -> DataFrame:
    """One output row per matching ``EventSpec``.

    Builds the rows of every spec in one pass (an array of structs, inlined), so
    a record row holding two surveys becomes two rows without a union. Each row
    gets ``redcap_event``, ``sub_event``, ``event_date``, ``event_age``,
    ``register``, ``_complete``, ``_survey`` and ``_extra``. The expression is
    assembled as SQL text and parsed once, so building it costs one call
    however many events and fields the specs name.
    """
    ev = _q(event_col)
    items = []
    for s in specs:
        date = _date_sql(s.date_col)
        if s.age_col is not None:
            age = _number_sql(s.age_col)
        elif dob_col is not None:
            age = f"CAST(datediff({date}, {_date_sql(dob_col)}) AS DOUBLE) / {DAYS_PER_YEAR}D"
        else:
            age = "CAST(NULL AS DOUBLE)"
        cond = f"{ev} = {_lit(s.raw_event)}"
        if s.extra_when is not None:
            cond = f"({cond}) AND ({s.extra_when})"
        complete = f"CAST({_q(s.complete_col)} AS STRING)" if s.complete_col else "CAST(NULL AS STRING)"
        items.append(
            f"CASE WHEN {cond} THEN named_struct('_row', true, 'redcap_event', {_lit(s.redcap_event)}, "
            f"'sub_event', {_lit(s.sub_event)}, 'event_date', {date}, 'event_age', CAST({age} AS DOUBLE), "
            f"'register', CAST({_q(s.register_col)} AS STRING), '_complete', {complete}, "
            f"'_survey', {'true' if s.complete_col else 'false'}, "
            f"'_extra', {'true' if s.extra_when is not None else 'false'}) END")
    if keep_unknown:
        known = " OR ".join(f"{ev} = {_lit(s.raw_event)}" for s in specs) or "false"
        items.append(
            f"CASE WHEN NOT coalesce({known}, false) THEN named_struct('_row', true, "
            "'redcap_event', CAST(NULL AS STRING), 'sub_event', CAST(NULL AS STRING), "
            "'event_date', CAST(NULL AS DATE), 'event_age', CAST(NULL AS DOUBLE), "
            "'register', CAST(NULL AS STRING), '_complete', CAST(NULL AS STRING), '_survey', false, "
            "'_extra', false) END")
    # Non-matching specs give null elements, which inline turns into rows
    # without the _row marker; dropping them afterwards keeps everything in
    # generated code (a filter inside the array would be interpreted).
    return (df.selectExpr(*[_q(c) for c in keep], f"inline(array({', '.join(items)}))")
            .filter("_row").drop("_row"))


def non_empty_event(complete: Column | str = "_complete") -> Column:
    """Keep rule: surveys need a date or a completion code other than '0';
    visits need a non-blank registration."""
    complete = F.col(complete) if isinstance(complete, str) else complete
    empty_survey = F.col("event_date").isNull() & F.coalesce(F.trim(complete) == "0", F.lit(False))
    return F.when(F.col("_survey"), ~empty_survey).otherwise(~is_blank(F.col("register")))


ADULT_BASELINE = ["subject_id", "dob", "site", "gender"]


def adult_events(records: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Identified adult records expanded to sub-events, before dropping empty ones."""
    ident = identify_records(records, ADULT_BASELINE)
    return expand_events(ident, ADULT_EVENTS, ["id", "subject", "b_site", "b_gender", "b_dob"],
                         keep_unknown=keep_unknown)


def adult_spine(records: DataFrame) -> DataFrame:
    """The adult spine: one row per record and sub-event.

    Columns: REDCap_id, subject, redcap_event, sub_event, event_date, event_age,
    register, site, sex, dob.
    """
    ev = adult_events(records)
    return (ev.filter(non_empty_event())
            .select(F.col("id").alias("REDCap_id"), "subject", "redcap_event", "sub_event", "event_date",
                    "event_age", "register", F.col("b_site").alias("site"),
                    recode(F.col("b_gender"), SEX_CODES).alias("sex"),
                    parse_date(F.col("b_dob")).alias("dob")))


CHILD_BASELINE = ["subject_id", "dob", "site", "gender", "psuedo_guid"]
CHILD_FLAGS = ["misscat___9", "misscog___1", "misscog___2", "misscog___3"]


def child_spine(records: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The child spine: one row per record and event.

    Columns: REDCap_id, subject, redcap_event, event_date, event_age, register,
    site, sex, dob, psuedo_guid and the missing-data checkboxes misscat_9,
    misscog_1..3 of the same row, then the row's fields named in ``more``.
    """
    ident = identify_records(records, CHILD_BASELINE, exact_test="TEST")
    ev = expand_events(ident, CHILD_EVENTS, ["id", "subject", "b_site", "b_gender", "b_dob", "b_psuedo_guid",
                                              *CHILD_FLAGS, *more])
    return (ev.filter(non_empty_event())
            .select(F.col("id").alias("REDCap_id"), "subject", "redcap_event", "event_date", "event_age",
                    "register", F.col("b_site").alias("site"), recode(F.col("b_gender"), SEX_CODES).alias("sex"),
                    parse_date(F.col("b_dob")).alias("dob"), F.col("b_psuedo_guid").alias("psuedo_guid"),
                    *[F.col(c).alias(c.replace("___", "_")) for c in CHILD_FLAGS], *more))


def parent_events(records: DataFrame) -> DataFrame:
    """Parent rows that count as visits or surveys, with all their own columns.

    ``b_child_id`` and ``b_parent_id`` come from the baseline row. Visits with
    blank registration drop, and covid rows with a blank date and completion
    ``'0'`` drop. Rows of records without a baseline have a null child ID.
    """
    df = attach_baseline(records, ["child_id", "parent_id"])
    ev = expand_events(df, PARENT_EVENTS, [*records.columns, "b_child_id", "b_parent_id"], dob_col=None)
    covid_blank = is_blank(F.col("covid_dt"))
    return ev.filter(F.when(F.col("_survey"),
                            ~(covid_blank & F.coalesce(F.trim(F.col("_complete")) == "0", F.lit(False))))
                     .otherwise(~is_blank(F.col("register"))))


def parent_visits(records: DataFrame) -> DataFrame:
    """Parent rows keyed like the child's: one row per parent record and event.

    ``child_id`` and ``parent_id`` come from the baseline row, trimmed;
    ``parent_id_dif`` is the row's own alternate attending parent.
    """
    return parent_events(records).select(
        F.col("id").alias("parent_record"), F.trim(F.col("b_child_id")).alias("child_id"),
        F.trim(F.col("b_parent_id")).alias("parent_id"), "parent_id_dif", "redcap_event", "event_date", "register")


def baseline_rows(records: DataFrame) -> DataFrame:
    """Baseline (``visit_1_arm_1``) rows of an export."""
    return records.filter(F.col("redcap_event_name") == BASELINE_EVENT)


def subject_lookup(records: DataFrame, fields: list[str]) -> DataFrame:
    """One row per subject with the baseline ``fields`` of its smallest record ID."""
    return (baseline_rows(records)
            .withColumn("subject", id_head(F.col("subject_id")))
            .filter(F.col("subject").isNotNull())
            .groupBy("subject")
            .agg(F.min(F.struct("id", *[F.col(f) for f in fields])).alias("_b"))
            .select("subject", *[F.col("_b")[f].alias(f) for f in fields]))
