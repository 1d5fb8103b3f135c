"""Elastic-net fits from product sums. The rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tablelens.operators.elastic_net import fit_folds


def _rows(spark):
    size, n = 300, 3000
    value = lambda k: Vectors.sparse(size, [0, 1 + k * k % (size - 1)], [2000.0 + k % 83, 1.0])
    return spark.createDataFrame([(5 + k % 83 / 40 + (k * k % (size - 1)) % 7 / 5, value(k), k % 4) for k in range(n)],
                                 ["y", "features", "fold"])


def test_more_fits_read_the_rows_no_more_often(spark):
    rows = _rows(spark).cache()
    read = spark.sparkContext.accumulator(0)

    def counted(y):
        read.add(1)
        return y

    watched = rows.withColumn("y", F.udf(counted, "double").asNondeterministic()("y"))
    fits = [(p, f) for p in (0.01, 0.05, 0.2) for f in range(4)]
    models = fit_folds(watched, "y", fits, 0.8)
    assert read.value <= 2 * rows.count()
    for (penalty, fold), model in list(zip(fits, models))[::5]:
        exact = LinearRegression(labelCol="y", regParam=penalty, elasticNetParam=0.8, tol=1e-12, maxIter=3000).fit(
            rows.where(F.col("fold") != fold))
        weights = np.zeros(300)
        weights[list(model.weights)] = list(model.weights.values())
        assert weights == pytest.approx(exact.coefficients.toArray(), abs=1e-4)
        assert model.intercept == pytest.approx(exact.intercept, abs=0.05)
