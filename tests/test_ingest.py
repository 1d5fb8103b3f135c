"""CSV export parsing, the quarantine and the restartable stream ingest.

The export lines below are made up for the tests, some deliberately malformed.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablelens.sources.catalogue import CSV_LINES_SCHEMA, MOVIE_COLUMNS, read_table
from tablelens.sources.csv_lines import accepted_rows, parse_lines, rejected_lines
from tablelens.streaming.catalogue_stream import ingested, read_lines_stream, start_csv_ingest
from tablelens.streaming.rating_stream import (
    country_table,
    latest_table,
    read_ratings_stream,
    start_rating_stream,
)

HEADER = ",".join(MOVIE_COLUMNS)


def _line(*overrides: str) -> str:
    fields = ["tt09000001", "A Title", "A Title", "2001", "2001-05-06", '"Drama, Crime"', "101",
              "Peru", "Spanish", "Ana Lima", "NA", "Studio 1", '"Ana Lima, Bo Ruiz"',
              "A short text.", "6.5", "120", "N/A", "", "nan", "55.0", "3.0", "null"]
    for item in overrides:
        i, v = item.split("=", 1)
        fields[int(i)] = v
    return ",".join(fields)


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, text) for i, text in enumerate(lines)],
                                 CSV_LINES_SCHEMA)


def test_dialect(spark):
    lines = [
        HEADER,
        _line(),
        _line("1=\"say \"\"hi\"\", ok\""),              # doubled quotes inside a quoted field
        _line().replace(",", ", "),                      # a space after every comma
        "",
        "   ",
        _line("6=104 min"),                              # not a whole number
        _line("14=6,5"),                                 # one field too many
        _line("1=\"unterminated"),                       # missing closing quote
        _line("1=\"bad\"quote\""),                       # stray quote inside a quoted field
        _line("1=plain\"quote"),                         # a quote inside an unquoted field is text
        _line("14=NaN", "19=NA"),                        # missing numbers are allowed
        _line("15=1.5"),                                 # votes must be whole
    ]
    parsed = parse_lines(_lines(spark, lines)).cache()
    ok = {r.line_no: r for r in accepted_rows(parsed).collect()}
    bad = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert set(ok) == {2, 3, 4, 11, 12}
    assert set(bad) == {7, 8, 9, 10, 13}
    assert ok[2].genre == "Drama, Crime" and ok[2].writer is None and ok[2].budget is None
    assert ok[2].usa_gross_income is None and ok[2].reviews_from_critics is None
    assert ok[2].duration == 101 and ok[2].avg_vote == 6.5
    assert ok[3].title == 'say "hi", ok'
    assert ok[4].title == "A Title" and ok[4].genre == "Drama,  Crime"  # quoted text kept
    assert ok[11].title == 'plain"quote'
    assert ok[12].avg_vote is None and ok[12].metascore is None
    assert "whole" in bad[7] and "22" in bad[8] and "quote" in bad[9] and "quote" in bad[10]


def test_every_line_lands_once(spark, sf001):
    lines = read_table(spark, sf001, "movie_csv_lines")
    parsed = parse_lines(lines)
    ok, bad = accepted_rows(parsed), rejected_lines(parsed)
    data = lines.where((F.col("line_no") != 1) & ~F.col("line").rlike("^ *$"))
    keys = ["file_name", "line_no"]
    assert ok.count() + bad.count() == data.count()
    assert ok.join(bad, keys).count() == 0
    assert data.join(ok.select(*keys).unionByName(bad.select(*keys)), keys, "left_anti").count() == 0


def _write_parts(spark, df, folder, parts, start):
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        piece.write.parquet(os.path.join(folder, f"part-{start + i:03d}"))


def test_stream_ingest_restart_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "movie_csv_lines")
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    progress = os.path.join(scratch, "progress")
    first, second = lines.randomSplit([0.5, 0.5], seed=11)
    _write_parts(spark, first, source, 3, 0)
    start_csv_ingest(read_lines_stream(spark, source + "/*", 1), out, progress).awaitTermination()
    # Stopped; more lines arrive; restarted from the saved progress.
    _write_parts(spark, second, source, 3, 3)
    start_csv_ingest(read_lines_stream(spark, source + "/*", 1), out, progress).awaitTermination()
    accepted, rejected = ingested(spark, out)
    batch = parse_lines(lines)
    cols = accepted.columns
    assert sorted(map(tuple, accepted.collect())) == sorted(
        map(tuple, accepted_rows(batch).select(*cols).collect()))
    assert sorted(map(tuple, rejected.collect())) == sorted(
        map(tuple, rejected_lines(batch).select(*rejected.columns).collect()))


def test_rating_stream_restart_equals_batch(spark, sf001, scratch):
    from tablelens.plans.films import films_table
    ratings = read_table(spark, sf001, "ratings")
    movies = read_table(spark, sf001, "movies")
    source = os.path.join(scratch, "ratings")
    out = os.path.join(scratch, "out")
    progress = os.path.join(scratch, "progress")
    first, second = ratings.randomSplit([0.6, 0.4], seed=5)
    _write_parts(spark, first, source, 2, 0)
    start_rating_stream(read_ratings_stream(spark, source + "/*", 1), movies, out,
                        progress).awaitTermination()
    _write_parts(spark, second, source, 2, 2)
    start_rating_stream(read_ratings_stream(spark, source + "/*", 1), movies, out,
                        progress).awaitTermination()
    got = {r.first_country: (r.n_films, r.mean_vote) for r in latest_table(spark, out).collect()}
    films = films_table(spark, sf001)
    want = {r.first_country: (r.n, r.m) for r in films.groupBy("first_country").agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_vote").alias("m")).collect()}
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k][0] == n and abs(got[k][1] - m) < 1e-9
    direct = {r.first_country: r.n_films for r in country_table(movies, ratings).collect()}
    assert direct == {k: v[0] for k, v in got.items()}


def test_streams_over_empty_sources(spark, scratch):
    from tablelens.sources.catalogue import RATINGS_SCHEMA
    lines_src, ratings_src = scratch + "/lines", scratch + "/ratings"
    spark.createDataFrame([], CSV_LINES_SCHEMA).write.parquet(lines_src + "/part-000")
    spark.createDataFrame([], RATINGS_SCHEMA).write.parquet(ratings_src + "/part-000")
    start_csv_ingest(read_lines_stream(spark, lines_src + "/*"), scratch + "/out1",
                     scratch + "/p1").awaitTermination()
    accepted, rejected = ingested(spark, scratch + "/out1")
    assert accepted.count() == 0 and rejected.count() == 0
    assert "imdb_title_id" in accepted.columns and "reason" in rejected.columns
    movies = spark.createDataFrame([], "imdb_title_id string, production_company string, "
                                   "country string, avg_vote double")
    start_rating_stream(read_ratings_stream(spark, ratings_src + "/*"), movies, scratch + "/out2",
                        scratch + "/p2").awaitTermination()
    assert latest_table(spark, scratch + "/out2").columns == ["first_country", "n_films", "mean_vote"]


def test_lines_with_many_commas_empty_first_fields_and_line_ends(spark):
    lines = [HEADER, "," * 200_000, _line("0="), _line("15=120\r"), _line("21=2\r"), _line()]
    parsed = {r.line_no: r for r in parse_lines(_lines(spark, lines)).collect()}
    assert parsed[2].reason == "expected 22 fields, found 200001"
    assert parsed[3].reason is None and parsed[3].imdb_title_id is None
    assert parsed[4].reason == "duration or votes is not a whole number"
    assert parsed[6].reason is None


def test_jobs_called_again_on_their_output_go_on(spark, sf001, scratch):
    from tablelens.streaming.catalogue_stream import catalogue_stream_ingest
    from tablelens.streaming.rating_stream import country_rating_stream
    for job in (catalogue_stream_ingest, country_rating_stream):
        out = os.path.join(scratch, job.__name__)
        first = sorted(map(repr, job(spark, sf001, out).collect()))
        files = sorted(os.listdir(os.path.join(out, "_progress", "commits")))
        assert first and sorted(map(repr, job(spark, sf001, out).collect())) == first
        assert sorted(os.listdir(os.path.join(out, "_progress", "commits"))) == files


def test_catalogue_files(spark, scratch):
    from tablelens.sources.catalogue import MOVIES_FIELDS
    from tablelens.sources.csv_files import read_catalogue_csv
    header = ",".join(name for name, _ in MOVIES_FIELDS)
    # Made-up records; the second has a stray quote.
    lines = [header, 'tt1, "A, ""b""",' + "," * 19, 'tt2,"bad"quote",' + "," * 19, "", "tt3,short"]
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    rows = read_catalogue_csv(spark, scratch)
    got = sorted((r.imdb_title_id or "", r.title or "", r.record or "") for r in rows.collect())
    assert got == sorted(2 * [("tt1", 'A, "b"', ""), ("", "", lines[2]), ("", "", lines[4])])
    assert rows.count() == 6 and rows.where("reason is null").select("year").count() == 2
    with open(os.path.join(scratch, "breaks.txt"), "w") as f:
        f.write(header + '\ntt1,"two\nlines",' + "," * 19 + "\n")
    several = read_catalogue_csv(spark, os.path.join(scratch, "breaks.txt"), multi_line=True).collect()
    assert [(r.title, r.reason) for r in several] == [("two\nlines", None)]
