"""Publishing releases: adult records, tablet scores and items, the curated
battery and the interview, each as restricted and open tiers, and dated
snapshots of all of them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import event_code, norm_pin, normalize_ksads_id, split_id
from curata.operators import harmonize as H
from curata.operators import release as RL
from curata.operators import toolbox as T
from curata.plans.adult import RELEASE_ADULT_RECORDS_SQL, RELEASE_PENN_SQL, releasable_pins_of, toolbox_status_of
from curata.plans.family import CHILD_SPINE_CTE
from curata.plans.records import MERGED_KSADS_CTE, merged_ksads
from curata.plans.toolbox import RELEASE_TOOLBOX_RAW_SQL, RELEASE_TOOLBOX_SCORES_SQL
from curata.session import run_dir
from curata.sources import Tables, is_complete, publish, write_and_read
from curata.sources.snapshots import snapshot_root

# Adult record fields that identify a person or date a visit; open tiers omit them.
ADULT_RESTRICTED = ("dob", "psuedo_guid", "v1_date", "v2_date", "v3_date", "v6_startdate", "covid_dt",
                    "bt_covid_dt", "rt_covid_dt", "visit_notes")
# Tablet score fields kept out of open tiers.
SCORES_RESTRICTED = ("DeviceID", "source_file", "upload_ts")
# Tablet item fields kept out of open tiers.
RAW_RESTRICTED = ("DateCreated", "source_file")
# Curated battery fields kept out of open tiers.
PENN_RESTRICTED = ("test_date", "notes")
# Interview fields kept out of open tiers.
KSADS_RESTRICTED = ("dateofinterview", "additionalinfo")


class ReleaseInputs:
    """Allow-lists shared by the releases of one run: the adult spine, the
    releasable adult PINs and the child spine's keys.

    With ``materialize`` each is computed once, on first use, and stored as a
    table, so five releases do not rebuild the spines from the raw exports five
    times. Joins read only the columns they need, and the table's size tells
    Spark beforehand whether the records have to be shuffled to meet it.
    """

    def __init__(self, t: Tables, materialize: bool = False):
        self.t = t
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return write_and_read(self.t.spark, df, run_dir(self.t.spark, "release-inputs")) if self.materialize else df

    @cached_property
    def adult_spine(self) -> DataFrame:
        return self._keep(H.adult_spine(self.t.adult_records))

    @cached_property
    def adult_pins(self) -> DataFrame:
        return self._keep(releasable_pins_of(toolbox_status_of(self.adult_spine, self.t.toolbox_scores))
                          .select("PIN"))

    @cached_property
    def child_keys(self) -> DataFrame:
        return self._keep(H.child_spine(self.t.child_records).select("subject", "redcap_event").distinct())


def adult_release_tiers(t: Tables, inputs: ReleaseInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Adult records whose record and event are in the adult spine."""
    inputs = inputs or ReleaseInputs(t)
    records = t.adult_records
    keys = (inputs.adult_spine.select(F.col("REDCap_id").alias("_id"), F.col("redcap_event").alias("_ev"),
                                      F.col("subject").alias("_subject")).distinct())
    ev = event_code(records["redcap_event_name"])
    j = records.join(keys, (records["id"] == keys["_id"]) & (ev == keys["_ev"]))
    rel = j.select(F.col("_subject").alias("subject"), F.col("_ev").alias("redcap_event"), *records.columns)
    return RL.split_tiers(rel, list(ADULT_RESTRICTED))


def _write_tiers(spark, name, restricted, open_tier, partition_by=None) -> DataFrame:
    """Write the restricted tier, then the open tier as a projection of the
    written restricted table, so the release's joins run once."""
    root = run_dir(spark, name)
    out = write_and_read(spark, restricted, f"{root}/restricted", partition_by)
    write_and_read(spark, out.select(*open_tier.columns), f"{root}/open", partition_by, clustered=True)
    return out


def release_adult_records(spark: SparkSession, base: str) -> DataFrame:
    """Write both adult record tiers; returns the restricted tier."""
    t = Tables(spark, base)
    inputs = ReleaseInputs(t)
    restricted, open_tier = adult_release_tiers(t, inputs)
    out = _write_tiers(spark, "release_adult_records", restricted, open_tier)
    RL.check_keys_allowed(out, inputs.adult_spine, [("id", "REDCap_id"), ("redcap_event", "redcap_event")])
    return out


def scores_release_tiers(t: Tables, inputs: ReleaseInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Tablet scores of releasable adult PINs, instrument names fixed."""
    pins = (inputs or ReleaseInputs(t)).adult_pins.select(F.col("PIN").alias("_pin"))
    s = t.toolbox_scores.withColumn("norm_pin", norm_pin(F.col("PIN")))
    s = T.fix_instruments(s.join(pins, s["norm_pin"] == pins["_pin"], "left_semi"))
    rel = s.select("norm_pin", *t.toolbox_scores.columns)
    return RL.split_tiers(rel, list(SCORES_RESTRICTED))


def release_toolbox_scores(spark: SparkSession, base: str) -> DataFrame:
    """Write both tablet-score tiers; returns the restricted tier."""
    t = Tables(spark, base)
    inputs = ReleaseInputs(t)
    restricted, open_tier = scores_release_tiers(t, inputs)
    out = _write_tiers(spark, "release_toolbox_scores", restricted, open_tier)
    RL.check_keys_allowed(out, inputs.adult_pins, [("norm_pin", "PIN")])
    return out


def raw_release_tiers(t: Tables, inputs: ReleaseInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Every item row of releasable adult sessions, unchanged."""
    pins = (inputs or ReleaseInputs(t)).adult_pins.select(F.col("PIN").alias("_pin"))
    r = t.toolbox_raw.withColumn("norm_pin", norm_pin(F.col("PIN")))
    rel = r.join(pins, r["norm_pin"] == pins["_pin"], "left_semi").select("norm_pin", *t.toolbox_raw.columns)
    return RL.split_tiers(rel, list(RAW_RESTRICTED))


def release_toolbox_raw(spark: SparkSession, base: str) -> DataFrame:
    """Write both item-level tiers partitioned by instrument; returns the
    restricted tier."""
    restricted, open_tier = raw_release_tiers(Tables(spark, base))
    out = _write_tiers(spark, "release_toolbox_raw", restricted, open_tier, partition_by=["Inst"])
    return out.select(*restricted.columns)


def penn_release_tiers(t: Tables, inputs: ReleaseInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Usable adult battery rows of inventoried subject-events, repeats
    collapsed."""
    p = T.usable_penn(t.penn).filter(F.coalesce(F.col("subid").contains("ADL"), F.lit(False))).distinct()
    p = p.select(F.trim("subid").alias("subject"), F.trim("assessment").alias("redcap_event"), *t.penn.columns)
    keys = (inputs or ReleaseInputs(t)).adult_spine.select(F.col("subject").alias("_s"),
                                                           F.col("redcap_event").alias("_e"))
    rel = p.join(keys, (p["subject"] == keys["_s"]) & (p["redcap_event"] == keys["_e"]), "left_semi")
    return RL.split_tiers(rel, list(PENN_RESTRICTED))


def release_penn(spark: SparkSession, base: str) -> DataFrame:
    """Write both curated-battery tiers; returns the restricted tier."""
    restricted, open_tier = penn_release_tiers(Tables(spark, base))
    return _write_tiers(spark, "release_penn", restricted, open_tier)


def ksads_release_tiers(t: Tables, inputs: ReleaseInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Merged interviews, unusable ones dropped, of inventoried child visits."""
    k = merged_ksads(t).filter(~F.coalesce(F.trim(F.col("k_unusable")) == "1", F.lit(False)))
    subject, event = split_id(normalize_ksads_id("patientid"))
    keys = (inputs or ReleaseInputs(t)).child_keys.select(F.upper("subject").alias("_s"),
                                                          F.col("redcap_event").alias("_e"))
    rel = k.join(keys, (subject == keys["_s"]) & (event == F.upper(keys["_e"])), "left_semi")
    return RL.split_tiers(rel, list(KSADS_RESTRICTED))


def release_ksads(spark: SparkSession, base: str) -> DataFrame:
    """Write both interview tiers; returns the restricted tier."""
    restricted, open_tier = ksads_release_tiers(Tables(spark, base))
    return _write_tiers(spark, "release_ksads", restricted, open_tier)


@dataclass(frozen=True)
class Output:
    cohort: str
    instrument: str
    tiers: Callable[..., tuple[DataFrame, DataFrame]]
    partition_by: tuple[str, ...] = ()


SNAPSHOT_OUTPUTS = (
    Output("adult", "records", adult_release_tiers),
    Output("adult", "toolbox_scores", scores_release_tiers),
    Output("adult", "toolbox_raw", raw_release_tiers, ("Inst",)),
    Output("adult", "penn", penn_release_tiers),
    Output("dev", "ksads", ksads_release_tiers),
)


def write_snapshots(spark: SparkSession, t: Tables, snapshot_date: str, root: str,
                    outputs=SNAPSHOT_OUTPUTS) -> DataFrame:
    """Publish every tier to ``root/<cohort>/<instrument>/<tier>/<date>``.

    Each folder appears atomically when complete; finished folders are
    skipped on a rerun (without recomputing anything), and a stop mid-write
    leaves only a staging folder that the rerun supersedes. The shared
    allow-lists are computed once per run. The manifest (rows and columns of
    each output) is computed from the published folders and published beside
    them.
    """
    inputs = ReleaseInputs(t, materialize=True)
    parts = []
    for o in outputs:
        built = None
        written_restricted = None
        for i, tier in enumerate(("restricted", "open")):
            path = f"{root}/{o.cohort}/{o.instrument}/{tier}/{snapshot_date}"
            if is_complete(spark, path):
                written = spark.read.parquet(path)
            else:
                if built is None:
                    built = o.tiers(t, inputs)
                df = built[i]
                if written_restricted is not None:
                    df = written_restricted.select(*df.columns)
                publish(spark, df, path, list(o.partition_by) or None, clustered=written_restricted is not None)
                written = spark.read.schema(df.schema).parquet(path)
            if tier == "restricted":
                written_restricted = written
            parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(o.cohort).alias("cohort"), F.lit(o.instrument).alias("instrument"), F.lit(tier).alias("tier"),
                F.lit(snapshot_date).cast("date").alias("snapshot_date"), "rows",
                F.lit(len(written.columns)).alias("columns")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    mpath = f"{root}/_manifests/{snapshot_date}"
    publish(spark, manifest.coalesce(1), mpath)
    return spark.read.schema(manifest.schema).parquet(mpath)


def write_dated_snapshot(spark: SparkSession, base: str, snapshot_date: str = "2022-02-04") -> DataFrame:
    """Dated snapshot folders of every release tier, with their manifest."""
    return write_snapshots(spark, Tables(spark, base), snapshot_date, snapshot_root(spark, base))


# Reference SQL (DuckDB): the interview release, on the same merge as above.

RELEASE_KSADS_SQL = "WITH " + CHILD_SPINE_CTE + "," + MERGED_KSADS_CTE + """
SELECT m.* FROM merged m
WHERE NOT coalesce(trim(m.k_unusable) = '1', false)
  AND EXISTS (SELECT 1 FROM child_spine c
              WHERE upper(c.subject) = upper(trim(split_part(m.patientid, '_', 1)))
                AND upper(c.redcap_event) = upper(trim(CASE WHEN strpos(m.patientid, '_') > 0
                                                            THEN substr(m.patientid, strpos(m.patientid, '_') + 1) END)))
"""


def _manifest_row(cohort: str, instrument: str, tier: str, sql: str, columns: int) -> str:
    return (f"SELECT '{cohort}' AS cohort, '{instrument}' AS instrument, '{tier}' AS tier, "
            f"DATE '2022-02-04' AS snapshot_date, (SELECT count(*) FROM ({sql})) AS rows, {columns} AS columns")


# Manifest of a snapshot dated 2022-02-04: rows of each release statement and
# each tier's column count (open tiers drop the restricted fields).
WRITE_DATED_SNAPSHOT_SQL = "\nUNION ALL ".join([
    _manifest_row("adult", "records", "restricted", RELEASE_ADULT_RECORDS_SQL, 51),
    _manifest_row("adult", "records", "open", RELEASE_ADULT_RECORDS_SQL, 51 - len(ADULT_RESTRICTED)),
    _manifest_row("adult", "toolbox_scores", "restricted", RELEASE_TOOLBOX_SCORES_SQL, 15),
    _manifest_row("adult", "toolbox_scores", "open", RELEASE_TOOLBOX_SCORES_SQL, 15 - len(SCORES_RESTRICTED)),
    _manifest_row("adult", "toolbox_raw", "restricted", RELEASE_TOOLBOX_RAW_SQL, 10),
    _manifest_row("adult", "toolbox_raw", "open", RELEASE_TOOLBOX_RAW_SQL, 10 - len(RAW_RESTRICTED)),
    _manifest_row("adult", "penn", "restricted", RELEASE_PENN_SQL, 13),
    _manifest_row("adult", "penn", "open", RELEASE_PENN_SQL, 13 - len(PENN_RESTRICTED)),
    _manifest_row("dev", "ksads", "restricted", RELEASE_KSADS_SQL, 206),
    _manifest_row("dev", "ksads", "open", RELEASE_KSADS_SQL, 206 - len(KSADS_RESTRICTED)),
])
