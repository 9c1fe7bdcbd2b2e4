"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes to documents become signed counts, which are summed per group and
committed once per batch.  Totals are the sum over committed batches, so a
batch costs as much as its changes, whatever the size of the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.plans.store import OutputStore

GROUP = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def inserted(counted: DataFrame) -> DataFrame:
    """Signed rows for new documents; ``counted`` has the group columns and n_tokens."""
    return counted.select(*GROUP, F.lit(1).cast("long").alias("n_docs"),
                          F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))


def deleted(counted: DataFrame) -> DataFrame:
    """Signed rows for documents that are gone, counted as they were."""
    return inserted(counted).select(*GROUP, (-F.col("n_docs")).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows for documents whose text, group or tokenizer changed."""
    return deleted(before).union(inserted(after))


class TokenTotals:
    """Totals under one root folder, shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = OutputStore(spark, root)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed rows; False if a batch of that name is committed already.

        The deltas are written first and count only once the batch is entered
        in the commit log.  A batch that was stopped before is simply run
        again, and totals read one version of each batch, so running it twice
        never counts it twice.
        """
        name = f"batch-{batch}"
        if self.store.latest_path(name):
            return False
        deltas = changes.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        self.store.write(deltas.where("n_docs != 0 or n_tokens != 0"), name, run_id=batch)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; null is a value like others.

        Groups without documents left are dropped; without any batch there are no rows.
        """
        paths = self.store.commits().groupBy("name").agg(F.min_by("version", "committed_at").alias("version"))
        paths = [row.version for row in paths.collect()]
        if not paths:
            return self.spark.createDataFrame([], TOTALS)
        return (self.spark.read.schema(TOTALS).parquet(*paths).groupBy(*GROUP)
                .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_docs != 0 or n_tokens != 0"))
