"""Cross-validation of the rating model's penalty."""

from __future__ import annotations

import zlib

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tablelens.plans.tuning import FOLDS, cross_validate, fit_fold, fold_rows


def test_folds_and_a_separate_fit(spark, sf001):
    rows = fold_rows(spark, sf001)
    assert all(r.fold == zlib.crc32(r.imdb_title_id.encode()) % FOLDS for r in rows.select("imdb_title_id", "fold").collect())
    got = cross_validate(rows, [0.03, 0.3]).collect()
    assert [r.n for r in got] == [rows.count()] * 2
    assert [r.is_best for r in got].count(True) == 1
    assert min(got, key=lambda r: r.rmse).is_best
    # One fold by the setting of the stored model, fitted to a much smaller tolerance.
    train, test = rows.where("fold <> 2"), rows.where("fold = 2")
    exact = LinearRegression(labelCol="avg_vote", regParam=0.03, elasticNetParam=0.8, tol=1e-12, maxIter=3000).fit(train)
    error = lambda model: model.transform(test).agg(F.avg(F.pow(F.col("avg_vote") - F.col("prediction"), 2))).first()[0]
    assert error(fit_fold(rows, 2, 0.03)) == pytest.approx(error(exact), rel=1e-4)


def test_pooled_errors_of_a_constant_label(spark):
    rows = [(f"t{k}", 5.0, Vectors.dense([float(k)]), k % 2) for k in range(8)]
    table = spark.createDataFrame(rows, ["imdb_title_id", "avg_vote", "features", "fold"])
    assert [tuple(r) for r in cross_validate(table, [0.3, 0.1]).collect()] == [(0.3, 8, 0.0, None, False), (0.1, 8, 0.0, None, True)]
    with pytest.raises(ValueError):
        cross_validate(table.where("fold = 0"))
