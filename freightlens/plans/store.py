"""Versioned outputs with an append-only commit log.

Every write goes to a fresh version folder; only after Spark's job commit
has finished is a one-row record appended to ``<root>/_commits``.  Readers
take the newest committed version of a name, so an output is replaced
atomically and a stopped job never exposes a half-written table.  The commit
log also records the run and a progress mark, which lets jobs resume.
"""

import time
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "name string, version string, run_id string, mark string, committed_at bigint"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partitions(spark: SparkSession, count: int):
    """Writes inside keep a file open for each of up to ``count`` partitions.

    Otherwise a task sorts all its rows by partition first and holds them in memory for it.
    """
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, str(count))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


class OutputStore:
    """Named, versioned Parquet (or CSV) outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """All commit records (empty when nothing was committed yet)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _record(self, name: str, version: str, run_id: str, mark: str) -> None:
        row = [(name, version, run_id, mark, time.time_ns())]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.commit_path))

    def write(self, df: DataFrame, name: str, run_id: str = "", mark: str = "",
              partition_by=None, fmt: str = "parquet", **options) -> str:
        """Write ``df`` as a new version of ``name`` and commit it; returns its path."""
        version = f"{self.root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("error").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(version)
        self._record(name, version, run_id, mark)
        return version

    def _latest(self, name: str, run_id: str = None):
        c = self.commits().where(F.col("name") == name)
        if run_id is not None:
            c = c.where(F.col("run_id") == run_id)
        rows = c.orderBy(F.col("committed_at").desc()).limit(1).collect()
        return rows[0] if rows else None

    def latest_path(self, name: str, run_id: str = None):
        row = self._latest(name, run_id)
        return row["version"] if row else None

    def latest_mark(self, name: str):
        row = self._latest(name)
        return row["mark"] if row else None

    def is_committed(self, name: str, run_id: str) -> bool:
        return self._latest(name, run_id) is not None

    def read(self, name: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
        """The newest committed version of ``name``."""
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name!r} under {self.root}")
        reader = self.spark.read.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(fmt).load(path)
