"""Exports with unknown columns, from stored lines and from files.

The export lines written out below are made up for the tests, some deliberately malformed.
"""

from __future__ import annotations

import os

from tablelens.plans.ingest import csv_type_inference
from tablelens.sources.catalogue import CSV_LINES_SCHEMA, MOVIES_FIELDS, RATINGS_FIELDS, read_table
from tablelens.sources.csv_files import read_lines, read_rating_csv, read_typed_csv
from tablelens.sources.csv_types import load_typed
from tablelens.sources.rating_lines import parse_rating_lines


def _lines(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(f, k + 1, t) for f, texts in files.items() for k, t in enumerate(texts)], CSV_LINES_SCHEMA)


def test_types_follow_all_values(spark):
    export = load_typed(_lines(spark, {
        "a.csv": ["whole,decimal,mixed,none,big", "1,2,3,NA,1", "+2,-2e3,104 min,,9223372036854775808", " ", '"5",.5,"a ""b""",nan,7'],
        "b.csv": ["mixed, whole", "7, 8", '7,"8', "7,8,9"],
        "c.csv": ["", "1,2"], "d.csv": ["x,x", "1,2"], "e.csv": ["alone"]}))
    assert {r[0]: tuple(r[1:]) for r in export.types.collect()} == {
        "whole": ("bigint", 0, 4, 0, 0), "decimal": ("double", 0, 1, 2, 0), "mixed": ("string", 0, 2, 0, 2),
        "none": ("string", 3, 0, 0, 0), "big": ("double", 0, 2, 1, 0)}
    rows = {(r.file_name, r.line_no): r for r in export.rows.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("b.csv", 2)}
    assert (rows["a.csv", 3].decimal, rows["a.csv", 5].mixed, rows["b.csv", 2].whole, rows["b.csv", 2].big) == (-2000.0, 'a "b"', 8, None)
    assert {(r.file_name, r.line_no, r.line) for r in export.rejected.collect()} == {
        ("b.csv", 3, '7,"8'), ("b.csv", 4, "7,8,9"), ("c.csv", 2, "1,2"), ("d.csv", 2, "1,2")}


def test_an_export_without_lines_has_no_columns(spark):
    export = load_typed(spark.createDataFrame([], CSV_LINES_SCHEMA))
    assert (export.types.count(), export.rows.count(), export.rejected.count()) == (0, 0, 0)


def test_types_of_stored_exports(spark, sf001):
    found = {(r.source, r.column_name): r for r in csv_type_inference(spark, sf001).collect()}
    assert len(found) == 2 * len(MOVIES_FIELDS) + len(RATINGS_FIELDS)
    # A running time such as '104 min' makes its column text.
    assert found["movie_csv_lines", "duration"].data_type == "string"
    assert found["movie_csv_lines", "duration"].n_text > 0
    assert found["movie_csv_lines", "title"].data_type == "string"
    assert found["movie_csv_lines", "avg_vote"].data_type == "double"
    assert found["rating_csv_lines", "votes_10"].data_type == "bigint"


def test_files_equal_their_stored_lines(spark, sf001, scratch):
    stored = read_table(spark, sf001, "rating_csv_lines").orderBy("file_name", "line_no").collect()
    folder = os.path.join(scratch, "ratings")
    os.makedirs(folder)
    for name in {r.file_name for r in stored}:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.writelines(r.line + "\n" for r in stored if r.file_name == name)
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_lines(spark, folder)
        assert {(r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect()} == {tuple(r) for r in stored}
        got = read_rating_csv(spark, folder).where("reason is null").drop("file_name", "line", "reason")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    want = parse_rating_lines(read_table(spark, sf001, "rating_csv_lines")).where("reason is null").drop("file_name", "line", "reason")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    typed = read_typed_csv(spark, folder)
    assert typed.rows.count() + typed.rejected.count() == sum(1 for r in stored if r.line_no > 1 and r.line.strip(" "))
    assert {r.column_name for r in typed.types.collect()} == {name for name, _ in RATINGS_FIELDS}
