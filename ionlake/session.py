"""Session helpers: a tuned local session for tools and tests, and the shared work folder.

Jobs that must write intermediate tables, models or streaming state use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; the library
never falls back to a machine-local folder there. Only a local-mode session without the setting
gets a fresh temporary folder, so laptops and tests work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "ionlake") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and streaming state.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local-mode session gets
    a new temporary folder (and the setting is filled in); any other master raises, because a
    folder on one machine is not visible to the executors of a cluster.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or object storage) "
            "before running jobs that write intermediate data"
        )
    d = tempfile.mkdtemp(prefix="ionlake-")
    spark.conf.set(CHECKPOINT_CONF, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique path under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


def table_state(df: DataFrame) -> list[int]:
    """Row count and a sum of row hashes: two numbers that change with the rows of a table."""
    return list(df.agg(F.count("*"), F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40)))).first())


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the work folder and read it back, so that later steps
    share one copy that every executor can reach and a lost executor costs only its running tasks."""
    path = new_work_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *key: str, least: int = 1) -> DataFrame:
    """Deal the rows evenly, or by ``key``, over all tasks of a shuffle, ``least`` at least. Adaptive execution merges partitions of few bytes,
    which leaves most cores idle where every row costs much or becomes many rows."""
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, least), *key)


#: Rows of a wide table that one task sorts in some hundred megabytes.
SORTED_ROWS = 500_000


def sorting_parts(df: DataFrame) -> int | None:
    """Partitions for sorting the rows of ``df``, or None where the session's own number of shuffle partitions
    will do. That number is fixed, so without this a task's share grows with the table."""
    parts = -(-df.count() // SORTED_ROWS)
    return parts if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read a named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))
