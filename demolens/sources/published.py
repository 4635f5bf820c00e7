"""Stored tables whose months change all at once.

Every write goes to a new folder; readers do not see it.  Then one small log entry names the month
(or all months) that the folder now holds.  A run that stops before that leaves the table as it
was, and a query that reads an older folder meanwhile is not disturbed.

    <folder>/data/version=<id>/period=<month>/   the rows of each write
    <folder>/log/                                one row per write, in order

Folders that are no longer current stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from demolens.functions.dates import as_period

LOG_SCHEMA = "number long, version string, period date"


class PublishedTable:
    """A table at ``folder`` with the columns ``schema`` (DDL, with ``period``).

    Jobs that publish to the same table must not run at the same time."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def _log(self) -> list:
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log").collect())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing was published yet
                return []
            raise

    def publish(self, rows: DataFrame, period=None) -> None:
        """Replace the month ``period`` by ``rows``, all taken for that month, or the whole table when no month is named."""
        log, version = self._log(), f"v{uuid.uuid4().hex}"
        period = None if period is None else as_period(period)
        if period is not None:
            rows = rows.withColumn("period", F.lit(period))
        path = f"{self.folder}/data/version={version}"
        rows.select(*self.schema.names).write.partitionBy("period").parquet(path)
        entry = [(log[-1].number + 1 if log else 1, version, period)]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def months(self) -> list:
        """The months that were published one by one, in order, also those without rows."""
        log = self._log()
        whole = max((entry.number for entry in log if entry.period is None), default=0)
        return sorted({entry.period for entry in log if entry.number > whole})

    def read(self, period=None) -> DataFrame:
        """The current rows, or those of one month; none if nothing was published."""
        months: dict = {}
        for entry in self._log():
            if entry.period is None:
                months = {None: entry.version}
            else:
                months[entry.period] = entry.version
        own, version = F.col("period"), F.col("version")
        later = [month for month in months if month is not None]
        if period is not None:
            period = as_period(period)
            months = {k: v for k, v in months.items() if k == period or (k is None and period not in months)}
        if not months:
            return self.spark.createDataFrame([], self.schema)
        current = F.lit(False)
        for month, at in months.items():
            if month is not None:
                current = current | ((version == at) & (own == F.lit(month)))
            else:
                replaced = F.coalesce(own.isin(later), F.lit(False)) if later else F.lit(False)
                current = current | ((version == at) & ~replaced)
        if period is not None:
            current = current & (own == F.lit(period))
        paths = [f"{self.folder}/data/version={at}" for at in sorted(set(months.values()))]
        stored = StructType([*self.schema, StructField("version", StringType())])
        rows = self.spark.read.schema(stored).option("basePath", f"{self.folder}/data").parquet(*paths)
        return rows.where(current).select(*self.schema.names)
