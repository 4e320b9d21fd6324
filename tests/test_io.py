"""Sinks, snapshots, stored-table merges, the upload stream and sketches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curata.functions import norm_pin
from curata.plans import adult, release
from curata.sources import Tables, path_exists, publish, versioned, write_and_read
from curata.sources.records import SchemaMismatch, mark_bad_keys, read_export
from curata.sources.sinks import finished_outputs
from curata.streaming import uploads
from tests.conftest import data_dir


def scratch():
    return tempfile.mkdtemp(prefix="curata-io-")


def test_publish_skips_finished_output(spark):
    root = scratch()
    df = spark.createDataFrame([(1,)], "x int")
    assert publish(spark, df, f"{root}/out") is True
    assert publish(spark, spark.createDataFrame([(2,)], "x int"), f"{root}/out") is False
    assert [r.x for r in spark.read.parquet(f"{root}/out").collect()] == [1]


def test_clustered_rows_are_written_without_a_shuffle(spark, monkeypatch):
    hints = []
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda self, *names: hints.append(names) or self)
    root = scratch()
    rows = write_and_read(spark, spark.range(40).selectExpr("id", "id % 4 as part"), f"{root}/restricted", ["part"])
    again = write_and_read(spark, rows, f"{root}/open", ["part"], clustered=True)
    assert hints == [("rebalance", "part")]
    assert sorted(map(tuple, again.collect())) == [(i, i % 4) for i in range(40)]


def test_snapshot_rerun_gives_same_manifest(spark):
    root = scratch()
    t = Tables(spark, data_dir("sf0.001"))
    first = sorted(tuple(r) for r in release.write_snapshots(spark, t, "2022-02-04", root).collect())
    second = sorted(tuple(r) for r in release.write_snapshots(spark, t, "2022-02-04", root).collect())
    assert first == second
    assert path_exists(spark, f"{root}/adult/records/open/2022-02-04")
    open_cols = spark.read.parquet(f"{root}/adult/records/open/2022-02-04").columns
    assert not set(open_cols) & set(release.ADULT_RESTRICTED)


def test_stored_table_merge_is_idempotent(spark):
    table = f"{scratch()}/status"
    target = spark.createDataFrame([("a", "NO"), ("b", "YES")], "k string, status string")
    batch = spark.createDataFrame([("a", "YES"), ("c", "NO")], "k string, status string")
    versioned.create(spark, table, target)
    _, counts = versioned.merge_into(spark, table, batch, ["k"], ["status"])
    assert (counts["updated"], counts["inserted"], counts["version"]) == (1, 1, 1)
    _, again = versioned.merge_into(spark, table, batch, ["k"], ["status"])
    assert (again["updated"], again["inserted"], again["version"]) == (0, 0, 1)
    stored = sorted(tuple(r) for r in versioned.read_current(spark, table, batch.schema).collect())
    assert stored == [("a", "YES"), ("b", "YES"), ("c", "NO")]


def test_landing_rejects_unexpected_columns_and_quarantines_bad_keys(spark):
    root = scratch()
    # Made-up rows for the test: a blank key, a repeated key and a good row.
    df = spark.createDataFrame([("1", "v1", "a"), ("1", "v1", "a"), (" ", "v1", "b"), ("2", "v1", "c")],
                               "id string, redcap_event_name string, x string")
    df.write.parquet(f"{root}/t.parquet")
    try:
        read_export(spark, f"{root}/t.parquet", ("id", "redcap_event_name"))
        raise AssertionError("expected a schema mismatch")
    except SchemaMismatch:
        pass
    marked = mark_bad_keys(read_export(spark, f"{root}/t.parquet", ("id", "redcap_event_name", "x")), "bad").collect()
    assert sorted((r.id, r.bad) for r in marked) == [(" ", True), ("1", True), ("1", True), ("2", False)]


@pytest.mark.parametrize("join_every", [100, 1])
def test_upload_stream_restarts_without_double_counting(spark, monkeypatch, join_every):
    monkeypatch.setattr(uploads, "JOIN_EVERY", join_every)
    root = scratch()
    scores = spark.read.parquet(os.path.join(data_dir("sf0.001"), "toolbox_scores.parquet"))
    halves = scores.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{root}/landing/part-0")
    out, ckpt = f"{root}/summary", f"{root}/ckpt"
    uploads.run(spark, f"{root}/landing/*", scores.schema, out, ckpt)
    halves[1].write.parquet(f"{root}/landing/part-1")
    got = uploads.run(spark, f"{root}/landing/*", scores.schema, out, ckpt)
    again = uploads.run(spark, f"{root}/landing/*", scores.schema, out, ckpt)
    expected = (scores.groupBy(norm_pin(F.col("PIN")).alias("norm_pin"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.trim("Inst")).alias("instruments")))
    exp = {(r["norm_pin"], r["rows"], r["instruments"]) for r in expected.collect()}
    assert {(r["norm_pin"], r["rows"], r["instruments"]) for r in got.collect()} == exp
    assert {(r["norm_pin"], r["rows"]) for r in again.collect()} == {(a, b) for a, b, _ in exp}
    assert path_exists(spark, f"{out}/_joined") == (join_every == 1)


def test_backlog_takes_few_batches_however_many_files_it_has(spark):
    root = scratch()
    # Made-up uploads, one in each file.
    scores = spark.range(24).selectExpr("concat('ADL', id % 5, '_V1') as PIN", "'Odor' as Inst", "'2021-01-01' as DateFinished", "timestamp_ntz'2021-01-01 00:00:00' as upload_ts")
    scores.repartition(24).write.option("maxRecordsPerFile", 1).parquet(f"{root}/landing/part-0")
    got = uploads.run(spark, f"{root}/landing/*", scores.schema, f"{root}/summary", f"{root}/ckpt")
    assert sorted(r["rows"] for r in got.collect()) == [4, 5, 5, 5, 5]
    batches = [x for x in finished_outputs(spark, f"{root}/summary") if x.startswith("batch=")]
    assert 1 < len(batches) <= 2 * uploads.BACKLOG_BATCHES


def test_percentile_estimate_within_rank_bound(spark):
    base = data_dir("sf0.01")
    offsets = adult.event_offsets_wide(spark, base)
    est = {r["measure"]: r for r in adult.approx_event_gap_percentiles(spark, base).collect()}
    for m in adult.GAP_MEASURES:
        vals = sorted(r[0] for r in offsets.select(m).collect() if r[0] is not None)
        n = len(vals)
        assert est[m]["n"] == n
        prev = None
        for q in (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95):
            v = est[m][f"p{int(round(q * 100))}"]
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n
            assert prev is None or v >= prev
            prev = v
