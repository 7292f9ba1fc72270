"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "stockwright",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution is on so that joins whose sides turn out small are
    re-planned as broadcasts at run time and skewed partitions are split.
    Time zone is pinned to UTC; all stored times are wall-clock
    ``timestamp_ntz`` values and never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The cluster names the folder in ``spark.checkpoint.dir``; it is read from
    the session.  Only a local run without that setting gets a fresh folder of
    its own; on a cluster a machine-local folder would lose checkpoints with
    the executor that wrote them, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return conf_dir or current
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        conf_dir = os.path.join("/tmp", f"stockwright-checkpoints-{uuid.uuid4().hex}")
        spark.conf.set(CHECKPOINT_CONF, conf_dir)
    sc.setCheckpointDir(conf_dir)
    return conf_dir


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/stockwright-runs/{name}-{uuid.uuid4().hex}"
