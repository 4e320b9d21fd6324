"""Where jobs write: the configured root, else beside the checkpoint folder."""

from __future__ import annotations

from curata.session import OUTPUT_CONF, checkpoint_dir, output_root, run_dir


def test_output_root_prefers_setting_then_checkpoint_folder(spark):
    configured = spark.conf.get(OUTPUT_CONF)
    try:
        assert output_root(spark) == configured.rstrip("/")
        spark.conf.unset(OUTPUT_CONF)
        root = output_root(spark)
        assert root == checkpoint_dir(spark).rstrip("/") + "/curata-output"
        assert output_root(spark) == root
        a, b = run_dir(spark, "job"), run_dir(spark, "job")
        assert a != b and a.startswith(root + "/runs/job-")
    finally:
        spark.conf.set(OUTPUT_CONF, configured)
