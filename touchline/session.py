"""Spark session settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from run-time sizes,
converts a join to a broadcast only when the measured side is small, and
splits skewed shuffle partitions (a catch-all member can hold a third of all
appearance rows).  On a cluster these settings normally come from the
deployment; :func:`league_session` is for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def league_session(app_name: str = "touchline", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only when it is unset (a local run or a test) is a fresh folder made and
    recorded in the session, so later calls agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all nodes share; a local one would lose intermediate tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)
