"""Spark session defaults for the jobs.

Adaptive execution is always on: it coalesces small shuffle partitions, turns a
sort-merge join into a broadcast join only after measuring the small side at run
time, and splits skewed join partitions (one item holds a large share of the
ledger and invoice lines).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's join partition even where a later step then needs another exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "unitledger", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and state.

    Jobs that cut lineage or keep streaming state write there. On a cluster it
    must be a shared file system path, so it is read from the session's
    ``spark.checkpoint.dir`` (or the context's checkpoint folder) and a cluster
    session without one is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    # A single-machine session has no shared folder to name: a fresh private
    # folder on this machine serves as its checkpoint folder.
    value = tempfile.mkdtemp(prefix="unitledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(value)
    return value
