"""Stored daily summaries and the growing vocabulary. The small rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from tablelens.plans.analyses import gross_by_rating
from tablelens.plans.drift import MEASURES, add_summaries, rating_drift, trailing_windows
from tablelens.plans.ingest import written_export
from tablelens.plans.vocabulary import new_names, vocabulary_update
from tablelens.sources.catalogue import read_table
from tablelens.sources.csv_lines import accepted_rows, parse_lines, rejected_lines
from tablelens.sources.title_store import TitleStore


def _check_windows(rows, got, days: int) -> None:
    values = {}
    for r in rows:
        values.setdefault(r.day, []).append(r)
    assert {(r.measure, r.day) for r in got} == {(m, d) for m in MEASURES for d in values}
    for r in got:
        window = sorted(x[r.measure] for k in range(days) for x in values.get(r.day - dt.timedelta(days=k), []))
        n = len(window)
        assert r.n == n and r.mean == pytest.approx(sum(window) / n, rel=1e-9)
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert q in window
            assert sum(x < q for x in window) <= p * n + 0.01 * n + 1e-9
            assert sum(x <= q for x in window) >= p * n - 0.01 * n - 1e-9


def test_windows_equal_all_rows(spark, sf001, scratch):
    ratings = read_table(spark, sf001, "ratings")
    rows = ratings.selectExpr(*MEASURES, "cast(retrieved_at as date) as day").collect()
    _check_windows(rows, rating_drift(spark, sf001).collect(), 30)
    # Two batches give the same windows as one, for another length too.
    store = TitleStore(spark, scratch)
    add_summaries(store, ratings.where("total_votes % 2 = 0"))
    add_summaries(store, ratings.where("total_votes % 2 = 1"))
    _check_windows(rows, trailing_windows(store.read("daily_summaries"), 7).collect(), 7)


def test_names_keep_their_numbers(spark):
    known = spark.createDataFrame([("director", "A", 0), ("director", "B", 1)], "field string, name string, idx bigint")
    names = [("director", n) for n in "BCCDDEa"] + [("production_company", n) for n in ("nan", "X", "X")]
    got = new_names(known, spark.createDataFrame(names, "field string, name string"), 4).collect()
    assert {tuple(r) for r in got} == {("director", "C", 2, 4), ("director", "D", 3, 4), ("director", "E", 4, 4), ("director", "a", 5, 4),
                                       ("production_company", "X", 0, 4), ("production_company", "nan", 1, 4)}


def test_vocabulary_has_no_gaps_and_grows_once(spark, sf001, scratch):
    path = os.path.join(scratch, "vocabulary")
    rows = [tuple(r) for r in vocabulary_update(spark, sf001, path).collect()]
    for field in ("director", "production_company"):
        assert sorted(r[2] for r in rows if r[0] == field) == list(range(sum(r[0] == field for r in rows)))
    assert max(Counter((r[0], r[1]) for r in rows).values()) == 1
    assert {r[3] for r in rows} == {0, 1, 2}
    # Versions follow each other, so each one is the start of the next.
    for field in ("director", "production_company"):
        versions = [version for _, version in sorted((r[2], r[3]) for r in rows if r[0] == field)]
        assert versions == sorted(versions)
    assert sorted(map(tuple, vocabulary_update(spark, sf001, path).collect())) == sorted(rows)


def test_written_exports_hold_a_text_once(spark):
    # Made-up lines: one is accepted, one lacks its fields.
    good = ",".join(["tt1", "T", "T", "2000", "2000", "Drama", "90"] + ["x"] * 7 + ["6.5", "10"] + [""] * 6)
    lines = spark.createDataFrame([("f", 2, good), ("f", 3, "tt2,T")], "file_name string, line_no bigint, line string")
    written = written_export(parse_lines(lines), "export")
    assert [(r.line_no, r.line) for r in written.orderBy("line_no").collect()] == [(2, None), (3, "tt2,T")]
    assert accepted_rows(written).first().imdb_title_id == "tt1"
    assert rejected_lines(written).first().line == "tt2,T"
