"""Small DataFrame helpers shared by the report operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the lines of one reading task are dealt; such a task reads some million lines.
PARTS_PER_READ = 8
#: A shuffle into more parts than this holds all lines of a reading task in memory (``spark.shuffle.sort.bypassMergeThreshold``).
UNSORTED_PARTS = 200


def dealt_by(lines: DataFrame, key: str, loads: int = 1) -> DataFrame:
    """``lines`` with those of equal ``key`` in one part, to be sorted and grouped there.

    The number of parts grows with the files read and the ``loads`` taken
    together from them, so that a part stays small.
    Beyond ``UNSORTED_PARTS`` there are no more parts than reading tasks, as
    each of these then holds its own lines too.
    """
    reads = lines.select(F.lit(1)).rdd.getNumPartitions()
    return lines.repartition(max(1, min(PARTS_PER_READ * loads * reads, max(UNSORTED_PARTS, reads))), key)


def grand_total(measure: str) -> Column:
    """The sum of ``measure`` over all rows of an aggregated report.

    Use only on report rows that are already grouped (one row per zone, fee
    type or region): the window has no partition key, so those few rows meet
    in one task, while the grouping below it stays fully distributed and the
    grouped input is not computed a second time.
    """
    return F.sum(measure).over(Window.partitionBy())


def label_order(c: Column, labels) -> Column:
    """Position of ``c`` in an ordered label list, for sorting by label order."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), c)


def label_counts(df: DataFrame, column: str, labels, name: str = "count") -> DataFrame:
    """Rows per label of ``column``, listing absent labels as 0.

    One global aggregation with a conditional count per label, then the
    counts are unpivoted; no join with a label table is needed.
    """
    one = df.agg(*[F.count_if(F.col(column) == F.lit(x)).alias(f"_{i}")
                   for i, x in enumerate(labels)])
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias(column), F.col(f"_{i}").alias(name))
        for i, x in enumerate(labels)
    ])).alias("r")).select("r.*")
    return stacked.orderBy(F.col(name).desc(), F.col(column).asc())
