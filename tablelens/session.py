"""Session settings and durable intermediate tables.

Intermediate tables (the cleaned film table, vocabularies, fitted models, stream progress)
are written under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes an intermediate result with it,
and reading a written table cuts the lineage that a retry would otherwise recompute.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings recommended for every job of this library. Adaptive execution re-plans joins
# with measured sizes: a lookup side that turns out small is broadcast, and oversized
# partitions of a hot key are split (skew join) instead of landing in one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_counter = itertools.count()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tablelens", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: intermediate tables need a folder shared by "
            "all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/tablelens/{name}-{next(_counter)}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return the table read back.

    Later reads are column-pruned scans of the written files, and the lineage behind them
    is cut, so a lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
