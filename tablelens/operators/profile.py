"""Table profiles: per-column missing and present counts, column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_form(wide: DataFrame, names: Sequence[str], value_col: str) -> DataFrame:
    """One row per column of a single-row DataFrame: (column_name, value)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, {value_col})")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is NULL, one output row per column, in one pass."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _long_form(wide, cols, "n_null").select(
        "column_name", F.col("n_null").cast("bigint").alias("n_null"))


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type name and present-value count of every column, in one pass."""
    cols = df.columns
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    counts = _long_form(wide, cols, "non_null")
    types = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position bigint, column_name string, data_type string")
    return types.join(counts, "column_name").select(
        "position", "column_name", "data_type", F.col("non_null").cast("bigint").alias("non_null"))
