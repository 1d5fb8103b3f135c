"""Rankings, top-k and group-size distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    k rows per partition (TakeOrderedAndProject), so no task sees more than k rows per
    input partition; the rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def group_sizes(df: DataFrame, key: str, count_col: str = "n_films") -> DataFrame:
    """Rows per distinct key value, a NULL key being one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def count_of_counts(df: DataFrame, key: str, size_col: str = "n_films",
                    groups_col: str = "n_directors") -> DataFrame:
    """How many groups have each size: two aggregations, the second over one row per group."""
    sizes = group_sizes(df, key, size_col)
    return sizes.groupBy(size_col).agg(F.count(F.lit(1)).cast("bigint").alias(groups_col))


def categorical_summary(df: DataFrame, value: str) -> DataFrame:
    """Present values, distinct values, the most frequent value (ties to the smallest) and its
    frequency. NULL is left out; on no values n and n_unique are 0, top and freq NULL."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("__n")))
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col("__n").alias("c")),
                    F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v")))
    agg = counts.agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("n_unique"),
                     best.alias("__best"))
    return agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.col("n_unique").cast("bigint").alias("n_unique"),
                      F.col("__best.v").alias("top"), F.col("__best.c").cast("bigint").alias("freq"))
