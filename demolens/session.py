"""Spark session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution (runtime
# re-planning of joins, partition coalescing, skew splitting), partition
# overwrite by month, streaming state kept in RocksDB (it can outgrow memory)
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "demolens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with ``DEFAULT_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when the
    session names one, else ``_checkpoints`` under the session's warehouse
    folder (also shared storage on a cluster).  Never a machine-local folder.
    The folder is registered with the context so ``DataFrame.checkpoint`` uses it."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job writes when the caller names none: under the
    session's warehouse folder, one subfolder per input folder so that jobs over
    different inputs never overwrite each other."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/demolens/{tag}"


def new_output_dir(spark: SparkSession, data_dir: str) -> str:
    """A folder of its own for one run, so that jobs running side by side never
    replace files that another is reading."""
    return f"{output_root(spark, data_dir)}/{uuid.uuid4().hex}"
