"""Ratings exports, records over several lines and the catalogue refresh.

The export lines written out below are made up for the tests, some deliberately malformed.
"""

from __future__ import annotations

import datetime

from tablelens.plans.ingest import catalogue_refresh, multiline_csv_ingest
from tablelens.plans.refresh import latest_exports, refreshed_catalogue, title_changes
from tablelens.sources.catalogue import CSV_LINES_SCHEMA, RATING_COLUMNS, read_table
from tablelens.sources.csv_records import join_records
from tablelens.sources.rating_lines import parse_rating_lines


def test_records_equal_a_walk_through_each_file(spark, sf001):
    lines = read_table(spark, sf001, "movie_export_lines")
    want, open_key, last_file = {}, None, None
    for name, number, line in sorted(map(tuple, lines.collect())):
        if name != last_file or open_key is None:
            open_key, last_file = (name, number), name
            want[open_key] = line
        else:
            want[open_key] += "\n" + line
        if want[open_key].count('"') % 2 == 0:
            open_key = None
    for together in (7, 100_000):
        got = {(r.file_name, r.line_no): r.line for r in join_records(lines, together).collect()}
        assert got == want
    assert any("\n" in text for text in want.values())


def test_rating_lines_follow_their_header(spark):
    values = {c: "7" for c in RATING_COLUMNS} | {
        "imdb_title_id": "tt1", "mean_vote": "6.5", "us_voters_rating": "NA", "retrieved_at": "2021-02-01 09:30:00.25"}
    rows = []
    for name, order in (("a.csv", RATING_COLUMNS), ("b.csv", RATING_COLUMNS[::-1])):
        texts = [",".join(order), ", ".join(values[c] for c in order), ""]
        for column, bad in (("total_votes", '"1,234"'), ("retrieved_at", "2021-02-30 09:30:00"), ("mean_vote", "x")):
            texts.append(",".join((values | {column: bad})[c] for c in order))
        texts.append("tt1,7")
        rows += [(name, k + 1, text) for k, text in enumerate(texts)]
    rows += [("c.csv", 1, ",".join(RATING_COLUMNS[1:])), ("c.csv", 2, ",".join(values.values()))]
    found = {(r.file_name, r.line_no): r for r in parse_rating_lines(spark.createDataFrame(rows, CSV_LINES_SCHEMA)).collect()}
    assert set(found) == {(f, n) for f in ("a.csv", "b.csv") for n in (2, 4, 5, 6, 7)} | {("c.csv", 2)}
    assert {k for k, r in found.items() if r.reason is None} == {("a.csv", 2), ("b.csv", 2)}
    assert found["a.csv", 2][4:] == found["b.csv", 2][4:]
    row = found["b.csv", 2]
    assert (row.imdb_title_id, row.mean_vote, row.us_voters_rating, row.votes_10) == ("tt1", 6.5, None, 7)
    stamp = parse_rating_lines(spark.createDataFrame(rows[:2], CSV_LINES_SCHEMA)).selectExpr("unix_micros(retrieved_at)").first()[0]
    assert stamp == int(datetime.datetime(2021, 2, 1, 9, 30, tzinfo=datetime.timezone.utc).timestamp()) * 10 ** 6 + 250_000


def test_refreshing_twice_changes_nothing(spark, sf001):
    changes = catalogue_refresh(spark, sf001).collect()
    assert {r.change for r in changes} == {"added", "changed", "same"}
    assert all(bool(r.changed_columns) == (r.change == "changed") for r in changes)
    movies = read_table(spark, sf001, "movies")
    exported = latest_exports(multiline_csv_ingest(spark, sf001))
    again = title_changes(refreshed_catalogue(movies, exported), exported)
    assert {r.change for r in again.select("change").distinct().collect()} == {"same"}
    assert again.count() == len(changes)
