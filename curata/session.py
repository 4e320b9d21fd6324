"""Session settings and output locations.

Jobs that write tables put them under an output root taken from the session:
``curata.output.dir`` when set, else a folder ``curata-output`` beside the
cluster's shared ``spark.checkpoint.dir``. Only when neither is configured (a
laptop or a test) does the library make its own temporary folder and register it
as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "curata.output.dir"

# Settings the jobs are written for: ANSI casts, UTC wall clock, adaptive
# execution with skew-join splitting and partition coalescing, and no Python
# call-site capture (it costs several JVM round trips per column expression,
# which dominates planning of wide projections).
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app: str = "curata", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings and no web UI."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    The configured folder comes first: it is stable across applications,
    while the SparkContext's own checkpoint folder gets a fresh subfolder per
    application, which would hide earlier snapshots from a rerun.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when the
    session names none (a laptop or a test). The folder is registered with
    the SparkContext; the static setting itself cannot change at runtime."""
    current = checkpoint_dir(spark)
    if current is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        current = tempfile.mkdtemp(prefix="curata-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write; chosen once per session and
    remembered in ``curata.output.dir``."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = ensure_checkpoint_dir(spark).rstrip("/") + "/curata-output"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
