"""Spark session defaults and the shared working folder.

Jobs that write intermediate or published tables put them under the folder
named by ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, object store); it is read from the session and never
invented there.  Only a local-mode session without the setting gets a
fresh scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Where a local session without that setting keeps its stored tables; Spark
#: does not let a running session change ``spark.checkpoint.dir`` itself.
LOCAL_DIR_CONF = "accesslens.local_dir"


def build_session(master: str = "local[*]", app_name: str = "accesslens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are planned for.

    AQE stays on so that shuffle partitions coalesce at runtime and skewed
    join partitions (one client can send a third of all lines) are split.
    Time is pinned to UTC because event times are instants.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, from ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a new scratch
    folder is made and remembered in the session, so that later calls agree.
    On a cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; jobs keep "
            "their intermediate and published tables there")
    value = tempfile.mkdtemp(prefix="accesslens-")
    spark.conf.set(LOCAL_DIR_CONF, value)
    return value


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table ``name`` in ``folder`` and read it back.

    The result is computed once and no longer depends on earlier stages, so a
    lost executor costs a re-read, not a recomputation.
    """
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
