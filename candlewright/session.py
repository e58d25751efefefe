"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every time in this library is UTC.

    ``date_trunc``, ``to_date`` and the text timestamp parsers follow the
    session time zone, so a job that ran in another zone would put ticks in
    the wrong day, week or month.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  A local session that has none gets a
    fresh temporary folder.  On a cluster that would be a different folder on
    every machine, so there the setting is required.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        conf = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        conf = tempfile.mkdtemp(prefix="candlewright-")
        spark.conf.set(CHECKPOINT_CONF, conf)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<name>.parquet`` in a folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
