"""A stored catalogue table that can be corrected in place by title id.

Parquet files cannot be updated row by row, so the table is partitioned by a hash bucket of
the title id. A correction reads only the buckets that hold corrected titles (the bucket
filter prunes partitions), applies the fixes there, and overwrites just those partitions
(dynamic partition overwrite); every other file of the table is left as it is. Such a write puts
its files aside and exchanges them for the old ones when all tasks are done, so the job may read
the buckets that it overwrites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.patches import apply_patches

BUCKET = "title_bucket"
# The number of buckets is the outer partition column, so that it is stored with the table.
BUCKETS = "title_buckets"
# A correction rewrites whole buckets: about this many rows for one title, however large the table.
ROWS_PER_BUCKET = 1_000_000


def title_bucket(title_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(title_id), F.lit(buckets)).cast("int")


def write_catalogue(movies: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store the catalogue partitioned by title bucket, by default one for each million rows.

    The rebalance hint clusters rows by bucket before the write (adaptive execution splits
    oversized buckets and merges small ones), so each bucket gets a few files rather than one
    small file from every task.
    """
    if buckets is None:
        buckets = max(1, math.ceil(movies.count() / ROWS_PER_BUCKET))
    (movies.withColumns({BUCKETS: F.lit(buckets), BUCKET: title_bucket(F.col("imdb_title_id"), buckets)})
     .hint("rebalance", BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKETS, BUCKET).parquet(path))


def read_catalogue(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def update_titles(spark: SparkSession, path: str, fixes: DataFrame, columns: list[str]) -> int:
    """Apply ``fixes`` (one row per title id; NULL keeps the old value) to ``columns`` of the
    stored catalogue in place. Returns the number of partitions rewritten."""
    stored = spark.read.parquet(path)
    if BUCKETS not in stored.columns or not (layout := stored.select(BUCKETS).first()):
        return 0  # An empty table has no partitions.
    keys = fixes.select(title_bucket(F.col("imdb_title_id"), layout[BUCKETS]).alias(BUCKET)).distinct()
    touched = sorted(r[BUCKET] for r in keys.collect())
    if not touched:
        return 0
    affected = stored.where(F.col(BUCKET).isin(touched))
    (apply_patches(affected, fixes, "imdb_title_id", columns).hint("rebalance", BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKETS, BUCKET).parquet(path))
    return len(touched)
