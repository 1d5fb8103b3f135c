"""Joins: lookup attachment and join coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Lookups estimated at or under this many bytes are broadcast when a limit is asked for.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Size estimate of a (small, already written) table from one aggregate: text lengths
    plus eight bytes per other value, plus a per-row overhead."""
    parts = [F.count(F.lit(1)) * 16]
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            parts.append(F.coalesce(F.sum(F.octet_length(F.col(f"`{f.name}`"))), F.lit(0)))
        else:
            parts.append(F.count(F.lit(1)) * 8)
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return int(df.agg(total.alias("b")).first()["b"] or 0)


def attach_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str],
                  null_safe: bool = True, broadcast_limit: int | None = None) -> DataFrame:
    """Left-join a per-key lookup table (one row per key) onto every row.

    Keys match null-safely by default, so rows with a missing key find the lookup row of the
    missing key. The lookup grows with the data, so a broadcast is never assumed. With
    ``broadcast_limit`` (bytes) the lookup, which should then be a written table, is measured
    and broadcast only when it fits, which keeps the big side where it is; otherwise, and
    without a limit, the plan is a shuffle join that adaptive execution may still turn into a
    broadcast from measured sizes, and whose oversized hot-key partitions it splits.
    """
    if broadcast_limit is not None and estimated_bytes(lookup) <= broadcast_limit:
        lookup = F.broadcast(lookup)
    renamed = lookup
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lk_{k}")
    cond = None
    for k in keys:
        left, right = rows[k], renamed[f"__lk_{k}"]
        c = left.eqNullSafe(right) if null_safe else left == right
        cond = c if cond is None else cond & c
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"__lk_{k}" for k in keys])


def join_coverage(left: DataFrame, right: DataFrame, key: str,
                  left_name: str = "movie", right_name: str = "rating") -> DataFrame:
    """Row counts of an equi-join: both sides, matched pairs, unmatched rows, repeated keys.

    Each side is first reduced to one row per key with its row count (map-side partial
    aggregation), so the full outer join that follows meets every key at most once per side
    and a hot key costs no more than any other.
    """
    lcount = left.groupBy(key).agg(F.count(F.lit(1)).alias("__l"))
    rcount = right.groupBy(key).agg(F.count(F.lit(1)).alias("__r"))
    both = lcount.join(rcount, key, "full_outer")
    l, r = F.col("__l"), F.col("__r")
    totals = both.agg(
        F.coalesce(F.sum(l), F.lit(0)).alias(f"{left_name}_rows"),
        F.coalesce(F.sum(r), F.lit(0)).alias(f"{right_name}_rows"),
        F.coalesce(F.sum(l * r), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(r.isNull(), l)), F.lit(0)).alias(f"{left_name}_rows_unmatched"),
        F.coalesce(F.sum(F.when(l.isNull(), r)), F.lit(0)).alias(f"{right_name}_rows_unmatched"),
        F.count_if(l > 1).alias(f"{left_name}_ids_repeated"),
        F.count_if(r > 1).alias(f"{right_name}_ids_repeated"),
    )
    names = totals.columns
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (measure, n)").select(
        "measure", F.col("n").cast("bigint").alias("n"))
