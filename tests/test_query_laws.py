"""Contract laws and brute-force checks of the jobs without a reference statement."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.plans import analyses as A
from tablelens.plans import jobs, report
from tablelens.plans.films import films_table


@pytest.fixture(scope="module")
def films(spark, sf001):
    return films_table(spark, sf001)


def _rank_ok(values: pd.Series, value, p: float) -> bool:
    n = len(values)
    below = int((values < value).sum())
    at_or_below = int((values <= value).sum())
    return below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_duration_quantiles_approx(spark, sf001, films):
    durations = films.select("duration").where("duration is not null").toPandas()["duration"]
    rows = jobs.duration_quantiles_approx(spark, sf001).collect()
    assert sorted(r.p for r in rows) == sorted(A.DURATION_PROBABILITIES)
    for r in rows:
        assert r.n_values == len(durations)
        assert r.value in set(durations)
        assert _rank_ok(durations, r.value, r.p)


def test_rating_by_decade_approx(spark, sf001, films):
    pdf = films.where("decade is not null").select("decade", "avg_vote").toPandas()
    for r in jobs.rating_by_decade_approx(spark, sf001).collect():
        v = pdf[pdf.decade == r.decade].avg_vote
        assert r.n == len(v) and math.isclose(r.mean, v.mean(), rel_tol=1e-9)
        assert r.min == v.min() and r.max == v.max()
        for p, q in [(0.25, r.q25), (0.5, r.median), (0.75, r.q75)]:
            assert q in set(v) and _rank_ok(v, q, p)


def test_distinct_directors_approx(spark, sf001, films):
    r = jobs.distinct_directors_approx(spark, sf001).first()
    exact = films.agg(F.countDistinct("director").alias("d"),
                      F.countDistinct("first_country").alias("c")).first()
    assert abs(r.n_directors - exact.d) <= 0.05 * exact.d
    assert abs(r.n_first_countries - exact.c) <= 0.05 * exact.c


def test_decade_outliers_match_box_counts(spark, sf001):
    outliers = jobs.decade_rating_outliers(spark, sf001).groupBy("decade").count()
    boxes = jobs.rating_box_by_decade(spark, sf001).select("decade", "n_outliers")
    merged = boxes.join(outliers, "decade", "left").fillna(0, ["count"])
    assert merged.where(F.col("count") != F.col("n_outliers")).count() == 0


def test_counting_laws(spark, sf001, films):
    n = films.count()
    coverage = {r.measure: r.n for r in jobs.join_coverage(spark, sf001).collect()}
    assert coverage["joined_rows"] == n
    prod = jobs.director_productivity(spark, sf001).agg(
        F.sum(F.col("n_films") * F.col("n_directors"))).first()[0]
    assert prod == n
    hist = jobs.duration_histogram(spark, sf001).agg(F.sum("n")).first()[0]
    assert hist == films.where("duration is not null").count()


def test_report_export(spark, sf001, scratch):
    index = report.export_reports(spark, sf001, scratch + "/reports").collect()
    assert {r.name for r in index} == set(report.REPORTS)
    for r in index:
        assert spark.read.parquet(r.path).count() == r.n_rows


def test_rating_revisions_by_hand(spark, sf001):
    from tablelens.sources.catalogue import read_table
    raw = read_table(spark, sf001, "ratings").select(
        "imdb_title_id", "retrieved_at", "weighted_average_vote", "total_votes").toPandas()
    raw = raw.drop_duplicates(["imdb_title_id", "retrieved_at"]).sort_values("retrieved_at")
    want = {}
    for title, g in raw.groupby("imdb_title_id"):
        if len(g) > 1:
            want[title] = (len(g), g.weighted_average_vote.iloc[0], g.weighted_average_vote.iloc[-1],
                           int(g.total_votes.iloc[-1] - g.total_votes.iloc[0]))
    got = {r.imdb_title_id: (r.n_scrapes, r.first_weighted_vote, r.last_weighted_vote,
                             r.total_votes_change)
           for r in jobs.rating_revisions(spark, sf001).collect()}
    assert got == want and len(got) > 0
