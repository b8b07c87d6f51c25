"""The shared folder for written tables comes from the session."""

from __future__ import annotations

from fleetscope.session import run_folder, shared_root


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/") + "/job-")
    assert spark.sparkContext.getCheckpointDir() is not None
