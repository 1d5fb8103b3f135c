"""Elastic-net fits for many penalties and folds from one reading of the rows.

A linear model's error depends on its rows only through the sums of the products of every two values that
stand in one row. These sums are a table, added up once for each fold; every fit takes those of its training
folds, so neither more steps nor more fits read the rows again. The penalty leaves a feature without weight
unless it explains a share of the label's spread. So few features have one, however many there are, and a fit
searches among these alone. All others are then tested against its errors, and the fit goes on with
any that deserves a weight: the result is the optimum over all features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize

# The label and the constant 1 stand among a row's values, before its features.
_LABEL, _ONE = -2, -1
# A feature whose variance is below this share of its mean square is constant but for rounding.
_CONSTANT = 1e-12
_TOLERANCE = 1e-8
_MOST_STEPS = 200_000
# The first search takes the features that have this share of the pull that a weight needs.
_FIRST_SHARE = 0.7


def _positions_and_values(features: str) -> tuple[F.Column, F.Column]:
    vector = F.unwrap_udt(features)
    every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return F.when(vector["type"] == 0, vector["indices"]).otherwise(every), vector["values"]


@dataclass
class SparseLinearModel:
    """A fitted linear model; features without an entry in ``weights`` have none."""

    weights: dict[int, float]
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``features``) and their ``prediction``."""
        weights, intercept = self.weights, self.intercept
        predict = F.udf(lambda at, values: intercept + sum(weights.get(i, 0.0) * x for i, x in zip(at, values)), "double")
        return rows.withColumn("prediction", predict(*_positions_and_values("features")))


def product_sums(rows: DataFrame, label: str, lowest: float) -> DataFrame:
    """``fold``, ``i``, ``j`` and ``s``: the sum of the products of values i and j over the fold's rows, for
    every two that meet in a row, in both orders. Labels count from ``lowest``."""
    value = lambda i, x: F.struct(i.cast("int").alias("i"), x.cast("double").alias("x"))
    own = F.array(value(F.lit(_LABEL), F.col(label) - lowest), value(F.lit(_ONE), F.lit(1.0)))
    values = rows.select("fold", F.concat(own, F.zip_with(*_positions_and_values("features"), value)).alias("v"))
    pairs = values.select("fold", "v", F.inline("v").alias("i", "x")).select("fold", "i", "x", F.inline("v").alias("j", "y"))
    half = materialize(pairs.where("i <= j").groupBy("fold", "i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("s")), "product_sums")
    return half.unionByName(half.where("i < j").select("fold", F.col("j").alias("i"), F.col("i").alias("j"), "s"))


def _optimum(size: int, l1_share: float):
    """A function that finds weights and intercept of the elastic net by accelerated proximal steps. It takes
    product sums whose value 0 is the label, 1 the constant and the others up to ``size`` the features."""

    def optimum(i: np.ndarray, j: np.ndarray, s: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
        times = lambda v: np.bincount(i, s * v[j], size)
        unit = np.eye(2, size)
        n = times(unit[1])[1]
        mean, square = times(unit[1]) / n, np.bincount(i[i == j], s[i == j], size) / n
        variance = square - mean ** 2
        scale = np.where(variance > _CONSTANT * square, 1 / np.sqrt(np.maximum(variance, 1e-300)), 0.0)
        spread = 1 / scale[0] if scale[0] else 0.0
        scale[:2] = 0
        if not spread or not scale.any():
            return np.zeros(size), mean[0]
        pull = scale * (times(unit[0]) / n - mean * mean[0])
        l1, l2 = penalty * l1_share, penalty * (1 - l1_share) / spread

        def slope(u):
            v = scale * u
            return scale * (times(v) / n - mean * (mean @ v)) + l2 * u

        u = np.random.default_rng(0).random(size) * (scale > 0)
        for _ in range(100):
            u = slope(u / np.linalg.norm(u))
        steepest = 1.1 * np.linalg.norm(u)
        u = z = np.zeros(size)
        t = 1.0
        for _ in range(_MOST_STEPS):
            there = z - (slope(z) - pull) / steepest
            new = np.sign(there) * np.maximum(np.abs(there) - l1 / steepest, 0)
            if np.abs(new - z).max() * steepest < _TOLERANCE:
                return scale * new, mean[0] - mean @ (scale * new)
            if (z - new) @ (new - u) > 0:
                t = 1.0
            t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
            u, z = new, new + (before - 1) / t * (new - u)
        raise RuntimeError(f"the fit with penalty {penalty} hadn't converged after {_MOST_STEPS} steps")

    return optimum


def _deserving(sums: DataFrame, fits: Sequence[tuple[float, int]], models: Sequence[SparseLinearModel],
               n_rows: dict[int, float], l1_share: float, share: float) -> set[int]:
    """Features whose covariance with the errors of a model exceeds ``share`` of what a weight costs there."""
    errors = {_LABEL: [1.0] * len(fits), _ONE: [-m.intercept for m in models]}
    for k, model in enumerate(models):
        for at, weight in model.weights.items():
            errors.setdefault(at, [0.0] * len(fits))[k] = -weight
    table = [(fold, at, [0.0 if fold == held else x for x, (_, held) in zip(row, fits)])
             for fold in n_rows for at, row in errors.items()]
    parts = sums.where(f"i > {_ONE}").join(F.broadcast(
        sums.sparkSession.createDataFrame(table, "fold int, j int, e array<double>")), ["fold", "j"], "left")
    held_out = sorted({fold for _, fold in fits})
    training = lambda fold, j: F.sum(F.when((F.col("fold") != fold) & (F.col("j") == j), F.col("s")).otherwise(0.0))
    found = parts.groupBy("i").agg(*[F.coalesce(F.sum(F.col("s") * F.col("e")[k]), F.lit(0.0)).alias(f"e{k}") for k in range(len(fits))],
                                   *[training(f, F.col("i")).alias(f"square{f}") for f in held_out],
                                   *[training(f, F.lit(_ONE)).alias(f"sum{f}") for f in held_out])
    deserves = F.lit(False)
    for k, (penalty, fold) in enumerate(fits):
        n = sum(n_rows.values()) - n_rows[fold]
        square = F.col(f"square{fold}")
        variance = (square - F.col(f"sum{fold}") * F.col(f"sum{fold}") / n) / n
        cost = share * penalty * l1_share * F.sqrt(F.greatest(variance, F.lit(0.0)))
        deserves = deserves | ((variance > _CONSTANT * square / n) & (F.abs(F.col(f"e{k}")) / n > cost))
    return {r["i"] for r in found.where(deserves).select("i").collect()}


def fit_folds(rows: DataFrame, label: str, fits: Sequence[tuple[float, int]], l1_share: float) -> list[SparseLinearModel]:
    """For each (penalty, fold) of ``fits`` the elastic net fitted on the ``rows`` (label, features, fold) of
    all other folds: Spark ML's objective for standardized features."""
    context = rows.sparkSession.sparkContext
    lowest = float(rows.agg(F.min(label)).first()[0])
    sums = product_sums(rows, label, lowest)
    own = {(r["fold"], r["j"]): r["s"] for r in sums.where(f"i = {_ONE} and j < 0").collect()}
    n_rows = {fold: s for (fold, j), s in own.items() if j == _ONE}

    def mean(held: int) -> float:
        return sum(own[f, _LABEL] for f in n_rows if f != held) / sum(n for f, n in n_rows.items() if f != held)

    models = [SparseLinearModel({}, mean(fold)) for _, fold in fits]
    chosen: set[int] = set()
    share = _FIRST_SHARE
    while new := _deserving(sums, fits, models, n_rows, l1_share, share) - chosen:
        chosen |= new
        share = 1 + 1e-4
        values = np.array([_LABEL, _ONE, *sorted(chosen)])
        kept = rows.sparkSession.createDataFrame([(int(x),) for x in values], "i int")
        among = sums.join(F.broadcast(kept), "i").join(F.broadcast(kept.withColumnRenamed("i", "j")), "j")
        table = among.select("fold", "i", "j", "s").toArrow()
        fold, i, j, s = (table[c].to_numpy() for c in table.column_names)
        shared = context.broadcast((fold, np.searchsorted(values, i), np.searchsorted(values, j), s))

        def solve(fit: tuple[float, int], shared=shared, optimum=_optimum(len(values), l1_share)) -> tuple[np.ndarray, float]:
            fold, i, j, s = shared.value
            train = fold != fit[1]
            return optimum(i[train], j[train], s[train], fit[0])

        solved = context.parallelize(fits, len(fits)).map(solve).collect()
        models = [SparseLinearModel({int(values[k]): float(w[k]) for k in np.flatnonzero(w)}, float(b)) for w, b in solved]
    return [SparseLinearModel(m.weights, m.intercept + lowest) for m in models]
