"""Stored tables from which users can be erased, and stay erased when tables are loaded again.

    <folder>/data/<id>/   the rows of each write: a table, or a list of erased users
    <folder>/log/         one row per write, in order; the last one of a table is current

A write counts from its log entry on.  An erasure that stops midway is finished by asking for it again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.operators.joins import bounded_broadcast

ERASED_USERS = "erased_users"
LOG_SCHEMA = (
    "number long, table_name string, version string, request string, rows_before long, rows_erased long, users_erased long"
)


class ErasableTables:
    """Tables with a ``uid`` column under ``folder``.

    Only one job may write to a folder at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._written: set[str] = set()

    def _log(self) -> list:
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log").collect(), key=lambda e: e.number)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing was stored yet
                return []
            raise

    def _enter(self, table: str, version: str, request: str | None = None, counts: tuple = (None, None, None)) -> None:
        entry = [(len(self._log()) + 1, table, version, request, *counts)]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def _write(self, rows: DataFrame) -> str:
        version = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/data/{version}")
        self._written.add(version)
        return version

    def _current(self) -> dict[str, str]:
        return {e.table_name: e.version for e in self._log() if e.table_name != ERASED_USERS}

    def _data(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/data/{version}")

    def read(self, table: str) -> DataFrame:
        """The rows that a table holds now."""
        return self._data(self._current()[table])

    def load(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as the table, without the users who were ever erased."""
        lists = [self._data(e.version) for e in self._log() if e.table_name == ERASED_USERS]
        for users in lists:
            rows = rows.join(bounded_broadcast(users), "uid", "left_anti")
        self._enter(table, self._write(rows))
        self._drop_superseded()

    def erase(self, request: str, users: DataFrame) -> DataFrame:
        """Remove every row of ``users`` (``uid``) from all tables, and keep them out of later loads.

        Returns what was removed, one row per table.  ``request`` names the erasure: asked for again,
        it does what is left to do with the users listed at first, and returns the same record."""
        log = self._log()
        listed = [e.version for e in log if e.table_name == ERASED_USERS and e.request == request]
        if not listed:
            listed = [self._write(users.select("uid").where("uid IS NOT NULL").distinct())]
            self._enter(ERASED_USERS, listed[0], request)
        erased = bounded_broadcast(self._data(listed[0]))
        done = {e.table_name for e in log if e.request == request}
        for table, version in self._current().items():
            if table in done:
                continue
            rows = self._data(version)
            found = rows.select("uid").join(erased.withColumn("listed", F.lit(1)), "uid", "left")
            users_found = F.count_distinct(F.when(F.col("listed") == 1, F.col("uid")))
            counts = tuple(found.agg(F.count("*"), F.count("listed"), users_found).first())
            left = self._write(rows.join(erased, "uid", "left_anti")) if counts[1] else version
            self._enter(table, left, request, counts)
        self._drop_superseded()
        return self.record(request)

    def record(self, request: str) -> DataFrame:
        """What an erasure removed from each table."""
        rows = [
            (e.table_name, e.rows_before, e.rows_erased, e.users_erased, e.rows_before - e.rows_erased)
            for e in self._log()
            if e.request == request and e.table_name != ERASED_USERS
        ]
        columns = "table_name string, rows_before long, rows_erased long, users_erased long, rows_left long"
        return self.spark.createDataFrame(rows, columns)

    def superseded(self) -> list[str]:
        """Folders of older versions, which may still hold erased users: whoever owns the tables has to delete them.

        Those that this object wrote are deleted already."""
        old = {e.version for e in self._log() if e.table_name != ERASED_USERS} - set(self._current().values())
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        places = [path(f"{self.folder}/data/{version}") for version in sorted(old)]
        return [place.toString() for place in places if self._files(place).exists(place)]

    def _files(self, place):
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _drop_superseded(self) -> None:
        current = set(self._current().values())
        for version in {e.version for e in self._log() if e.table_name != ERASED_USERS} & self._written - current:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/data/{version}")
            self._files(place).delete(place, True)
            self._written.discard(version)
