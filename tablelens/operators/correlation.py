"""Pearson correlation matrices with pairwise deletion of missing values.

For every pair of columns the correlation uses only the rows where both are present. Each
task turns its Arrow batches into pairwise moment matrices with a few matrix products
(counts, sums, sums of squares and cross products, minima and maxima over the rows where both
columns are present), so a task emits one row per column pair however many rows it holds.
Spark then adds the partial moments up per pair. Columns are shifted by their overall means
first, which keeps the centred sums of squares well conditioned. A pair whose values are
constant over its rows, or with fewer than two rows, gets a NULL correlation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = (
    "i int, j int, n bigint, sx double, sy double, sxx double, syy double, sxy double, "
    "lox double, hix double, loy double, hiy double")


def _pair_moments(k: int, shifts: np.ndarray):
    iu, ju = np.triu_indices(k)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shifts
            present = ~np.isnan(x)
            p = present.astype("float64")
            xz = np.where(present, x, 0.0)
            n = p.T @ p
            s = xz.T @ p              # s[a, b]: sum of column a over rows where a and b present
            ss = (xz * xz).T @ p
            sxy = xz.T @ xz
            low, high = np.where(present, x, np.inf), np.where(present, x, -np.inf)
            # Beside a column without missing values, the others keep the bounds of all their rows.
            lo = np.repeat(low.min(axis=0)[:, None], k, axis=1)
            hi = np.repeat(high.max(axis=0)[:, None], k, axis=1)
            for b in np.flatnonzero(~present.all(axis=0)):
                rows = present[:, b]
                lo[:, b] = low[rows].min(axis=0, initial=np.inf)
                hi[:, b] = high[rows].max(axis=0, initial=-np.inf)
            yield pd.DataFrame({
                "i": iu.astype("int32"), "j": ju.astype("int32"),
                "n": n[iu, ju].astype("int64"),
                "sx": s[iu, ju], "sy": s[ju, iu], "sxx": ss[iu, ju], "syy": ss[ju, iu],
                "sxy": sxy[iu, ju],
                "lox": lo[iu, ju], "hix": hi[iu, ju], "loy": lo[ju, iu], "hiy": hi[ju, iu],
            })

    return moments


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long-form matrix: one row per ordered pair (col_x, col_y), diagonal included, with n,
    the rows where both are present, and r. Symmetric by construction."""
    cols = list(columns)
    k = len(cols)
    x = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    # k means, one small aggregate; they only shift the data and do not change r.
    row = x.agg(*[F.avg(f"c{i}") for i in range(k)]).first()
    shifts = np.array([0.0 if v is None else float(v) for v in row], dtype="float64")
    partial = x.mapInPandas(_pair_moments(k, shifts), _MOMENTS_SCHEMA)
    sums = partial.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("lox").alias("lox"), F.max("hix").alias("hix"),
        F.min("loy").alias("loy"), F.max("hiy").alias("hiy"))
    n = F.col("n").cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    constant = (F.col("lox") >= F.col("hix")) | (F.col("loy") >= F.col("hiy"))
    raw = cxy / F.sqrt(cxx * cyy)
    r = F.when((F.col("n") >= 2) & ~constant & (cxx > 0) & (cyy > 0),
               F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw))))
    # Both orders come from one row: a union of the two would compute the moments of all rows twice.
    orders = F.array_distinct(F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    full = sums.select(F.col("n").cast("bigint").alias("n"), r.alias("r"), F.inline(orders))
    # Every ordered pair gets a row; pairs never present together have n = 0.
    grid = df.sparkSession.createDataFrame(
        [(i, j) for i in range(k) for j in range(k)], "i int, j int")
    names = F.array(*[F.lit(c) for c in cols])
    out = grid.join(full, ["i", "j"], "left")
    return out.select(names[F.col("i")].alias("col_x"), names[F.col("j")].alias("col_y"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r")
