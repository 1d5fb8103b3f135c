"""Key-based cell corrections (patch tables)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_patches(df: DataFrame, patches: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` of every row whose ``key`` has a patch row.

    A NULL patch value keeps the old value; patches naming no row change nothing; the row
    count and column order are kept. The patch table has one row per key, so the left join
    never multiplies rows.
    """
    renamed = patches.select(F.col(key).alias("__pk"),
                             *[F.col(c).alias(f"__patch_{c}") for c in columns])
    joined = df.join(renamed, df[key] == renamed["__pk"], "left")
    out = joined.select(*[
        F.coalesce(F.col(f"__patch_{c}"), df[c]).alias(c) if c in columns else df[c]
        for c in df.columns])
    return out
