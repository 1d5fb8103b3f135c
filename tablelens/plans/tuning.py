"""Choose the rating model's penalty by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.elastic_net import SparseLinearModel, fit_folds
from tablelens.plans.films import summary_films
from tablelens.plans.model import ELASTIC_NET, LABEL, assemble, rating_features, vocabularies
from tablelens.session import materialize

PENALTIES = [0.01, 0.03, 0.1, 0.3]
FOLDS = 5


def fit_fold(rows: DataFrame, fold: int, penalty: float) -> SparseLinearModel:
    """The elastic-net model with this penalty, fitted on the rows of all other folds."""
    return fit_folds(rows, LABEL, [(penalty, fold)], ELASTIC_NET["elastic_net_param"])[0]


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model rows with their feature vectors, written once for all fits, and their ``fold``. A
    checksum of the title id decides it, so copies of a title are in one fold."""
    vocab = vocabularies(spark, data_dir)
    assembled = assemble(rating_features(summary_films(spark, data_dir), vocab), vocab)
    fold = F.pmod(F.crc32(F.col("imdb_title_id").cast("binary")), F.lit(FOLDS)).cast("int")
    return materialize(assembled.select("imdb_title_id", LABEL, "features", fold.alias("fold")), "fold_rows")


def cross_validate(rows: DataFrame, penalties: Sequence[float] = PENALTIES, parallel: int = 4) -> DataFrame:
    """``penalty``, ``n``, ``rmse``, ``r2`` and ``is_best`` over all ``rows`` (label, features, fold).

    For each penalty, every fold's rows are predicted by a model fitted on the other folds. The errors
    of all rows are pooled. ``r2`` is NULL where all labels are equal; of equal errors the smallest
    penalty is best. All models are fitted from one reading of the rows; up to ``parallel`` predict side by side.
    """
    spark = rows.sparkSession
    rows = rows.cache()
    folds = [r["fold"] for r in rows.select("fold").distinct().collect()]
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in two folds at least")

    fits = [(p, f) for p in penalties for f in folds]
    models = fit_folds(rows, LABEL, fits, ELASTIC_NET["elastic_net_param"])

    def squared_error(task: tuple[tuple[float, int], SparseLinearModel]) -> tuple[float, float]:
        (penalty, fold), model = task
        predicted = model.transform(rows.where(F.col("fold") == fold))
        return penalty, predicted.agg(F.sum(F.pow(F.col(LABEL) - F.col("prediction"), 2))).first()[0]

    with ThreadPoolExecutor(parallel) as pool:
        errors = list(pool.map(squared_error, zip(fits, models, strict=True)))
    # Ratings have one decimal, so their spread is exact.
    label = F.col(LABEL).cast("decimal(18,1)")
    n, total, squares = rows.agg(F.count("*"), F.sum(label), F.sum(label * label)).first()
    rows.unpersist()
    spread = float(squares - total * total / n)
    sums = {p: sum(e for q, e in errors if q == p) for p in penalties}
    best = min(sums, key=lambda p: (sums[p], p))
    return spark.createDataFrame(
        [(p, n, (e / n) ** 0.5, 1 - e / spread if spread > 0 else None, p == best) for p, e in sums.items()],
        "penalty double, n bigint, rmse double, r2 double, is_best boolean")


def rating_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated errors of the rating model for each penalty; the least one is marked."""
    return cross_validate(fold_rows(spark, data_dir))
