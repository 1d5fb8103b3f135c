"""Group-wise mode imputation.

The mode of a column within a group counts every row, a missing value being a value of its
own: when missing values outvote known ones the row stays missing. Ties go to the smallest
value in code-point order, a missing value sorting where the text 'nan' would.

Every statistic here is computed from one row per (group, value) with its count, so a hot
group (a third of all rows under one key) is reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.joins import attach_lookup

MISSING_LABEL = "nan"


def _sort_key(value: str) -> F.Column:
    # Missing sorts as the text 'nan'; a real 'nan' text ties it and is ordered after it.
    return F.struct(F.coalesce(F.col(value), F.lit(MISSING_LABEL)), F.col(value).isNotNull())


def value_counts(df: DataFrame, by: Sequence[str], value: str,
                 weight: str | None = None) -> DataFrame:
    """One row per (group, value) with its row count ``n`` (or summed ``weight``); NULL is a
    value."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*by, value).agg(n.alias("n"))


def group_mode(df: DataFrame, by: Sequence[str], value: str, missing_votes: bool = True,
               mode_col: str = "mode", count_col: str = "mode_count",
               weight: str | None = None) -> DataFrame:
    """One row per group: the modal value and its count.

    With ``missing_votes`` off only known values compete (a group with none has no row).
    ``weight`` names a column holding how many rows each input row stands for.
    """
    counts = value_counts(df, by, value, weight)
    if not missing_votes:
        counts = counts.where(F.col(value).isNotNull())
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col("n").alias("c")),
                    F.struct((-F.col("n")).alias("neg"), _sort_key(value).alias("key")))
    return counts.groupBy(*by).agg(best.alias("__best")).select(
        *by, F.col("__best.v").alias(mode_col), F.col("__best.c").alias(count_col))


def group_modes(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per group: row count, top count and every value tied for it, in sort order.

    Group totals come from an aggregate over the distinct (group, value) rows and are joined
    back to them, so a hot group is never gathered by a window.
    """
    counts = value_counts(df, by, value)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("n_rows"), F.max("n").alias("top_count"))
    tied = attach_lookup(counts, totals, by).where(F.col("n") == F.col("top_count"))
    modes = F.transform(
        F.array_sort(F.collect_list(F.struct(_sort_key(value).alias("k"),
                                             F.col(value).alias("v")))),
        lambda s: s["v"])
    return tied.groupBy(*by).agg(
        F.first("n_rows").cast("bigint").alias("n_rows"),
        F.first("top_count").cast("bigint").alias("top_count"),
        modes.alias("modes"))


def impute_mode(df: DataFrame, value: str, by: Sequence[str], missing_votes: bool = True,
                keep_original: str | None = None, weight: str | None = None) -> DataFrame:
    """Fill missing ``value`` with the mode of its group; present values never change.

    ``keep_original`` names a column that receives the value before filling. The per-group
    mode table is joined back null-safely (rows with a missing group key form one group).
    """
    modes = group_mode(df, by, value, missing_votes=missing_votes, weight=weight)
    return fill_from_modes(df, value, by, modes, keep_original)


def fill_from_modes(df: DataFrame, value: str, by: Sequence[str], modes: DataFrame,
                    keep_original: str | None = None, broadcast_limit: int | None = None) -> DataFrame:
    """Fill missing ``value`` from a table with one ``mode`` per group, as ``impute_mode`` does.

    The table may come from other, narrower rows than ``df``. A written one can be measured:
    up to ``broadcast_limit`` bytes it is broadcast, and ``df`` isn't shuffled to meet it.
    """
    modes = modes.select(*by, F.col("mode").alias("__mode"))
    out = df
    if keep_original:
        out = out.withColumn(keep_original, F.col(value))
    out = attach_lookup(out, modes, by, broadcast_limit=broadcast_limit)
    return out.withColumn(value, F.coalesce(F.col(value), F.col("__mode"))).drop("__mode")
