"""Cutting lineage in iterative jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from demolens.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and return a frame that
    reads it back, computing ``df`` once: it is persisted while the
    checkpoint job runs so that writing the files does not recompute it."""
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
