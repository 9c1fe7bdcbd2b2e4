"""Small helpers for column expressions, column names and intermediate results."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.session import work_location


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, made longer until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, with the shuffle files that led to it given back.

    Spark deletes shuffle files only once the driver has collected the objects
    that name them, which a driver with free memory puts off while disks fill up.
    """
    spark, written = df.sparkSession, df.checkpoint()
    del df  # its plan names them too
    spark.sparkContext._jvm.System.gc()
    return written


class Intermediates:
    """Tables written for one run under the shared work location, each deleted once nothing needs it."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.folder = work_location(self.spark, f"steps-{uuid.uuid4().hex}")
        self.written = 0

    def write(self, df: DataFrame) -> tuple[DataFrame, str]:
        """``df`` as read from its own new table, and the table's path."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.parquet(path), path

    def delete(self, path: str) -> None:
        """Delete a table that ``write`` made."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
