"""Spark session settings and the shared work location for jobs.

On a cluster the session comes from the platform; ``local_session`` is for
single-machine runs and tests.  Jobs that must cut lineage or keep state
write under the folder named by ``spark.checkpoint.dir``.
"""

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# The line-cleaning projection types fifteen text fields in one generated
# method, larger than the JVM's default limit for just-in-time compilation
# (8000 bytes of bytecode); without this option it runs interpreted and
# several times slower.  Clusters should pass the same option to executors.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "freightlens",
                  extra: dict = None) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (SparkSession.builder
               .config("spark.driver.extraJavaOptions", JIT_OPTIONS)
               .config("spark.executor.extraJavaOptions", JIT_OPTIONS))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.locality.wait", "0")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    Read from ``spark.checkpoint.dir``.  A session on one machine that has none
    gets a fresh private folder; on a cluster that is an error, as executors
    don't share their disks.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="freightlens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A location under the checkpoint root for one job's outputs or state."""
    return f"{checkpoint_root(spark)}/{name}"
