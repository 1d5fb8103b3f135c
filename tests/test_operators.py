"""Edge cases of the column functions and operators, on small tables built here.

All names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_partial_date, parse_whole_number
from tablelens.functions.numbers import floor_to_multiple, round_ratio_half_even
from tablelens.functions.text import list_first, list_length, strip_whitespace
from tablelens.operators.correlation import correlation_matrix
from tablelens.operators.impute import group_mode, group_modes, impute_mode
from tablelens.operators.joins import join_coverage
from tablelens.operators.patches import apply_patches
from tablelens.operators.ranking import categorical_summary, top_k


def test_list_fields(spark):
    df = spark.createDataFrame([("a, b,",), ("",), (None,), ("a , b",), ("solo",)], "s string")
    got = df.select(list_length(F.col("s")).alias("n"), list_first(F.col("s")).alias("f")).collect()
    assert [r.n for r in got] == [3, 1, 1, 2, 1]
    assert [r.f for r in got] == ["a", "", None, "a ", "solo"]


def test_strip_unicode_whitespace(spark):
    df = spark.createDataFrame([("\ta ",), ("　in side ",), ("  ",), (None,),
                                ("\x1cx\x1f",)], "s string")
    got = [r.s for r in df.select(strip_whitespace(F.col("s")).alias("s")).collect()]
    assert got == ["a", "in side", "", None, "x"]


def test_lenient_year_and_date(spark):
    df = spark.createDataFrame([("2019", "2019"), ("2019-03", "2019.0"), ("2019-02-30", "TV 2019"),
                                ("TV 2019", "12d"), (None, None), ("2019-3", "-5")],
                               "d string, y string")
    got = df.select(parse_partial_date(F.col("d")).alias("d"),
                    parse_whole_number(F.col("y")).alias("y")).collect()
    assert [r.d for r in got] == [dt.date(2019, 1, 1), dt.date(2019, 3, 1), None, None, None, None]
    assert [r.y for r in got] == [2019, 2019, None, None, None, -5]


def test_floor_bands(spark):
    df = spark.createDataFrame([(1999,), (2000,), (-5,), (None,)], "y bigint")
    got = [r.b for r in df.select(floor_to_multiple(F.col("y"), 10).alias("b")).collect()]
    assert got == [1990, 2000, -10, None]


def test_round_ratio_half_even(spark):
    # (numerator with one decimal, count, places) -> expected
    cases = [("6.5", 1, 0, 6.0), ("7.5", 1, 0, 8.0), ("12.25", 1, 1, 12.2), ("1.015", 1, 2, 1.02),
             ("18.3", 3, 2, 6.1), ("25.3", 4, 2, 6.32), ("25.5", 4, 2, 6.38)]
    df = spark.createDataFrame([(s, n) for s, n, _, _ in cases], "s string, n bigint")
    for (s, n, places, want), row in zip(cases, df.collect()):
        got = spark.createDataFrame([(s, n)], "s string, n bigint").select(
            round_ratio_half_even(F.col("s").cast("decimal(18,3)"), F.col("n"), 3, places)).first()[0]
        assert got == want, (s, n, places, got)


def test_mode_rules(spark):
    rows = [
        (None, "Peru"), (None, "Peru"), (None, None),        # NULL company is one group
        ("c1", "Peru"), ("c1", "Chile"), ("c1", None),       # three-way tie -> smallest text
        ("c2", "Peru"), ("c2", None), ("c2", None),          # missing values outvote
        ("c3", None), ("c3", None),                          # nothing known
        ("c4", ""), ("c4", None),                            # empty string is a value
    ]
    df = spark.createDataFrame(rows, "company string, country string")
    filled = impute_mode(df, "country", ["company"], keep_original="before")
    def show(v):
        return "~" if v is None else v
    got = sorted((show(r.company), show(r.before), show(r.country)) for r in filled.collect())
    assert ("~", "~", "Peru") in got
    assert ("c1", "~", "Chile") in got
    assert ("c2", "~", "~") in got
    assert ("c3", "~", "~") in got
    assert ("c4", "~", "") in got
    assert filled.count() == df.count()
    known = {r.company: (r.mode, r.mode_count) for r in
             group_mode(df, ["company"], "country", missing_votes=False).collect()}
    assert known["c2"] == ("Peru", 1)
    assert "c3" not in known
    modes = {r.company: (r.n_rows, r.top_count, r.modes) for r in
             group_modes(df, ["company"], "country").collect()}
    assert modes["c1"] == (3, 1, ["Chile", "Peru", None])  # NULL sorts as "nan", after capitals
    assert modes["c2"] == (3, 2, [None])


def test_correlation_computes_the_moments_once(spark):
    matrix = correlation_matrix(spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0)], "x double, y double"), ["x", "y"])
    assert matrix._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    assert {(r.col_x, r.col_y): (r.n, r.r) for r in matrix.collect()} == {
        ("x", "x"): (3, 1.0), ("x", "y"): (2, 1.0), ("y", "x"): (2, 1.0), ("y", "y"): (2, 1.0)}


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 6.0, 5.0),
                                (4.0, None, 5.0), (None, 9.0, 5.0)], "x double, y double, c double")
    got = {(r.col_x, r.col_y): (r.n, r.r) for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")][0] == 3 and math.isclose(got[("x", "y")][1], 0.755929, rel_tol=1e-6)
    assert got[("x", "y")] == got[("y", "x")]
    assert got[("x", "x")] == (4, 1.0)
    assert got[("x", "c")][1] is None and got[("c", "c")][1] is None
    assert len(got) == 9


def test_top_k_ties_and_null_last(spark):
    df = spark.createDataFrame([("B", 9.0), ("A", 9.0), ("C", 8.0), (None, 9.0)], "k string, m double")
    got = top_k(df, [F.desc("m"), F.asc_nulls_last("k")], 3).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in got] == [(1, "A"), (2, "B"), (3, None)]


def test_categorical_summary(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = categorical_summary(df, "c").first()
    assert (r.n, r.n_unique, r.top, r.freq) == (4, 2, "a", 2)
    empty = spark.createDataFrame([(None,)], "c string")
    r = categorical_summary(empty, "c").first()
    assert (r.n, r.n_unique, r.top, r.freq) == (0, 0, None, None)


def test_join_coverage_counts(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "id string")
    right = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("z",)], "id string")
    got = {r.measure: r.n for r in join_coverage(left, right, "id").collect()}
    assert got == {"movie_rows": 4, "rating_rows": 5, "joined_rows": 7, "movie_rows_unmatched": 1,
                   "rating_rows_unmatched": 1, "movie_ids_repeated": 1, "rating_ids_repeated": 1}


def test_patches_keep_rows_and_nulls(spark):
    df = spark.createDataFrame([("t1", "2001", "x"), ("t1", "2001", "x"), ("t2", "1999", "y")],
                               "id string, year string, other string")
    fixes = spark.createDataFrame([("t1", None), ("t9", "2020")], "id string, year string")
    once = apply_patches(df, fixes.withColumn("year", F.coalesce("year", F.lit("2002"))), "id", ["year"])
    twice = apply_patches(once, fixes.withColumn("year", F.coalesce("year", F.lit("2002"))), "id", ["year"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    kept = apply_patches(df, fixes, "id", ["year"]).collect()
    assert sorted(r.year for r in kept) == ["1999", "2001", "2001"]


def test_catalogue_store_updates_in_place(spark, scratch):
    from tablelens.sources.catalogue_store import read_catalogue, update_titles, write_catalogue
    movies = spark.createDataFrame([(f"tt{i:08d}", "2000", f"2000-01-{1 + i % 28:02d}") for i in range(50)]
                                   + [("tt00000003", "2000", "2000-01-04")],
                                   "imdb_title_id string, year string, date_published string")
    fixes = spark.createDataFrame([("tt00000003", "2001-02-03", None), ("tt99999999", "1999", "1999")],
                                  "imdb_title_id string, date_published string, year string")
    path = scratch + "/catalogue"
    write_catalogue(movies, path, buckets=8)
    rewritten = update_titles(spark, path, fixes, ["date_published", "year"])
    assert 1 <= rewritten <= 2
    once = sorted(map(tuple, read_catalogue(spark, path, movies.columns).collect()))
    update_titles(spark, path, fixes, ["date_published", "year"])
    twice = sorted(map(tuple, read_catalogue(spark, path, movies.columns).collect()))
    assert once == twice and len(once) == 51
    fixed = [r for r in once if r[0] == "tt00000003"]
    assert fixed == [("tt00000003", "2000", "2001-02-03")] * 2
    untouched = [r for r in once if r[0] != "tt00000003"]
    assert untouched == sorted(map(tuple, movies.where("imdb_title_id != 'tt00000003'").collect()))


def test_catalogue_store_corrects_without_a_copy(spark, scratch):
    from tablelens.session import checkpoint_root
    from tablelens.sources.catalogue_store import read_catalogue, update_titles, write_catalogue
    schema = "imdb_title_id string, year string, date_published string"
    movies = spark.createDataFrame([("a", None, None), ("a", None, None), ("b", "", "1999"), ("c", "2000", None), (None, "2000", None)], schema)
    fixes = spark.createDataFrame([("a", "2001", None), ("b", None, "2002"), ("c", None, None)], schema)
    path = scratch + "/catalogue"
    write_catalogue(movies, path, buckets=2)
    intermediate = Path(checkpoint_root(spark).removeprefix("file:")) / "tablelens"
    before = set(intermediate.glob("*"))
    assert update_titles(spark, path, fixes, ["date_published", "year"]) > 0
    assert set(intermediate.glob("*")) == before
    got = [tuple(r) for r in read_catalogue(spark, path, movies.columns).collect()]
    assert sorted(got, key=str) == sorted([("a", "2001", None), ("a", "2001", None), ("b", "", "2002"), ("c", "2000", None), (None, "2000", None)], key=str)


def test_lookup_broadcast_only_under_limit(spark):
    from tablelens.operators.joins import attach_lookup
    rows = spark.range(1000).select((F.col("id") % 7).cast("string").alias("k"))
    lookup = spark.createDataFrame([(str(i), i) for i in range(7)], "k string, v bigint")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    small = attach_lookup(rows, lookup, ["k"], broadcast_limit=1 << 20)
    assert "BroadcastHashJoin" in plan(small)
    assert small.where(F.col("v").isNull()).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        large = attach_lookup(rows, lookup, ["k"], broadcast_limit=10)
        assert "BroadcastHashJoin" not in plan(large)
        assert large.where(F.col("v").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_hot_group_is_reduced_before_the_shuffle(spark):
    # One company holds a third of the rows; the mode must still be exact and the counts
    # must be partially aggregated before any exchange.
    hot = [("hot", "Peru" if i % 3 else None) for i in range(3000)]
    cold = [(f"c{i}", "Chile") for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "company string, country string").repartition(8)
    modes = group_mode(df, ["company"], "country")
    assert {r.company: r.mode for r in modes.where("company = 'hot'").collect()} == {"hot": "Peru"}
    text = modes._jdf.queryExecution().executedPlan().toString()
    pair_exchange = re.search(r"Exchange hashpartitioning\(company#\d+, country#\d+", text)
    below = text[pair_exchange.start():]
    assert "partial_count" in below[:below.index("Exchange", 1)]
    company_exchange = re.search(r"Exchange hashpartitioning\(company#\d+, \d+\)", text)
    assert "partial_min_by" in text[company_exchange.start():pair_exchange.start()]


def test_round_ratio_half_even_against_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(7)
    cases = []
    for _ in range(600):
        den = rng.randint(1, 40)
        places = rng.randint(0, 3)
        # Numerators in tenths; every fifth case is placed exactly on a rounding tie.
        if rng.random() < 0.2:
            step = Fraction(1, 10 ** places)
            num = (rng.randint(-500, 500) * step + step / 2) * den
            if (num * 10).denominator != 1:
                continue
            tenths = int(num * 10)
        else:
            tenths = rng.randint(-100000, 100000)
        cases.append((tenths, den, places))
    df = spark.createDataFrame(cases, "tenths bigint, den bigint, places int")
    got = {}
    for places in range(4):
        part = df.where(F.col("places") == places).select(
            "tenths", "den",
            round_ratio_half_even((F.col("tenths") / 10).cast("decimal(18,1)"), F.col("den"), 1,
                                  places).alias("r"))
        got.update({(r.tenths, r.den, places): r.r for r in part.collect()})
    for tenths, den, places in cases:
        # The exact quotient, rounded half-even in rational arithmetic.
        scaled = Fraction(tenths, 10 * den) * 10 ** places
        floor = scaled.numerator // scaled.denominator
        rest = scaled - floor
        up = rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1)
        want = (floor + (1 if up else 0)) / 10 ** places
        assert got[(tenths, den, places)] == want, (tenths, den, places)


def test_country_volume_summary_describes_films_per_country(spark, sf001):
    from tablelens.plans.films import films_table
    from tablelens.plans.jobs import country_volume_summary

    films = films_table(spark, sf001).toPandas()
    sizes = films.groupby("first_country", dropna=False).size().astype(float)
    found = country_volume_summary(spark, sf001).first()
    expected = [sizes.size, sizes.mean(), sizes.std(), sizes.min(), *sizes.quantile([0.25, 0.5, 0.75]), sizes.max()]
    assert list(found) == pytest.approx(expected)
