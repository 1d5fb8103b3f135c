"""Cleaning the film catalogue: from stored tables to the ``films`` table.

Steps, in order: join catalogue rows to rating rows by title id; strip every text column;
fill a missing country with its production company's modal country; fill a missing language
with the modal language of its (filled) country text; derive item counts and first items of
the country, language and genre lists; apply the hand-kept title fixes; parse year and
publication date leniently and derive month and decade; round the rating; band the running
time into ten-minute steps; fill missing director and writer credits.

Title fixes are applied to the stripped catalogue rows before they meet the rating rows (fixes
touch only date and year, which nothing before them reads), and both joins are keyed on the
stripped title id, so they share one hash partitioning. The modes come from three narrow columns
and the number of rating rows of each title, so film rows are written only once: as the film
table, in the checkpoint folder. Every report afterwards is a column-pruned scan of it. Reports alone
need no long texts, and most of them and the rating model need few columns; the table is then built with
these alone.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablelens.functions.dates import parse_partial_date, parse_whole_number
from tablelens.functions.numbers import floor_to_multiple
from tablelens.functions.text import list_first, list_length, strip_whitespace
from tablelens.operators.impute import fill_from_modes, group_mode, impute_mode
from tablelens.operators.joins import DEFAULT_BROADCAST_LIMIT
from tablelens.operators.patches import apply_patches
from tablelens.session import materialize
from tablelens.sources.catalogue import (
    MOVIE_COLUMNS,
    MOVIES_FIELDS,
    RATING_COLUMNS,
    Catalogue,
)

MISSING_DIRECTOR = "Non available"
LIST_COLUMNS = ["country", "language", "genre"]
DERIVED_COLUMNS = ["n_country", "first_country", "n_language", "first_language", "n_genre",
                   "first_genre", "decade", "round_vote", "month", "duration_rounded"]
FILM_COLUMNS = MOVIE_COLUMNS + RATING_COLUMNS[1:] + DERIVED_COLUMNS
# Most of a film row's bytes; no report reads them.
LONG_TEXTS = ["original_title", "writer", "actors", "description"]
# Extra columns the stage keeps for the imputation audits.
VOTE_COLUMNS = ["production_company", "country", "language"]
AUDIT_COLUMNS = ["country_before", "language_before"]
# What the rating model and all reports but the correlations, the best films and the box office read.
SUMMARY_COLUMNS = ["imdb_title_id", "year", "duration", "country", "language", "director", "production_company",
                   "avg_vote", *DERIVED_COLUMNS, *AUDIT_COLUMNS]
MODEL_COLUMNS = ["year", "month", "duration", "director", "production_company", "avg_vote"]


def strip_text_columns(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every string column."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: strip_whitespace(F.col(c)) for c in text})


def list_features(df: DataFrame) -> DataFrame:
    """Item count and first item of the country, language and genre lists."""
    cols = {}
    for c in LIST_COLUMNS:
        cols[f"n_{c}"] = list_length(F.col(c)).cast("bigint")
        cols[f"first_{c}"] = list_first(F.col(c))
    return df.withColumns(cols)


def release_fields(df: DataFrame) -> DataFrame:
    """Year as bigint, publication date as date, month and decade (lenient: junk is NULL)."""
    year = parse_whole_number(F.col("year"))
    date = parse_partial_date(F.col("date_published"))
    return df.withColumns({
        "year": year,
        "date_published": date,
        "month": F.month(date).cast("bigint"),
        "decade": floor_to_multiple(year, 10),
    })


def credit_fill(df: DataFrame) -> DataFrame:
    """A missing director becomes 'Non available'; a missing writer takes the director."""
    director = F.coalesce(F.col("director"), F.lit(MISSING_DIRECTOR))
    return df.withColumns({"director": director,
                           "writer": F.coalesce(F.col("writer"), director)})


def apply_title_fixes(movies: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace publication date and year by title id where a fix gives a value."""
    return apply_patches(movies, fixes, "imdb_title_id", ["date_published", "year"])


def impute_country_language(joined_stripped: DataFrame) -> DataFrame:
    """Country by production company, then language by the filled country text."""
    by_company = impute_mode(joined_stripped, "country", ["production_company"],
                             keep_original="country_before")
    return impute_mode(by_company, "language", ["country"], keep_original="language_before")


def imputation_votes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """How many film rows have each company, country and language before any imputation.

    Every film row has a vote. As only three of its columns matter, catalogue rows vote with the
    number of rating rows of their title and are reduced to distinct triples at once.
    """
    n_ratings = ratings.groupBy("imdb_title_id").agg(F.count(F.lit(1)).alias("n"))
    narrow = movies.select("imdb_title_id", *[strip_whitespace(F.col(c)).alias(c) for c in VOTE_COLUMNS])
    return narrow.join(n_ratings.hint("shuffle_hash"), "imdb_title_id").groupBy(*VOTE_COLUMNS).agg(F.sum("n").alias("n_films"))


def modes_of_votes(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Written tables of each company's modal country and each filled country's modal language."""
    countries = materialize(group_mode(votes, ["production_company"], "country", weight="n_films"),
                            "country_modes")
    filled = fill_from_modes(votes, "country", ["production_company"], countries)
    languages = materialize(group_mode(filled, ["country"], "language", weight="n_films"),
                            "language_modes")
    return countries, languages


def imputation_modes(catalogue: Catalogue) -> tuple[DataFrame, DataFrame]:
    return modes_of_votes(materialize(imputation_votes(catalogue.movies, catalogue.ratings), "imputation_votes"))


def build_film_stage(catalogue: Catalogue, modes: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The cleaned film table plus the audit columns.

    By default one lazy plan. With ``modes``, the written tables of ``imputation_modes``, it is the plan
    for large inputs: the tables are measured before they are joined on, so that small ones are
    broadcast and the film rows are never re-shuffled by company or country. The modes may then come
    from more films than the catalogue holds.
    """
    text_cols = [name for name, kind in MOVIES_FIELDS if kind == "string" and name != "imdb_title_id"]
    movies = catalogue.movies.select(
        F.col("imdb_title_id").alias("__raw_id"),
        strip_whitespace(F.col("imdb_title_id")).alias("imdb_title_id"),
        *[strip_whitespace(F.col(c)).alias(c) if c in text_cols else F.col(c)
          for c in MOVIE_COLUMNS if c != "imdb_title_id"])
    fixed = apply_title_fixes(movies, catalogue.title_fixes)
    ratings = catalogue.ratings.select(
        F.col("imdb_title_id").alias("__r_raw_id"),
        strip_whitespace(F.col("imdb_title_id")).alias("__r_id"), *RATING_COLUMNS[1:])
    # Stored ids must be identical. Equal raw ids have equal stripped ids, so the join is keyed
    # on the stripped id (the fix join's key) and raw equality is checked on the pairs; it is
    # written as mutual prefixes so the planner keeps it a residual condition instead of a
    # second join key that would re-partition the fixed catalogue rows.
    same_raw = (fixed["__raw_id"].startswith(ratings["__r_raw_id"])
                & ratings["__r_raw_id"].startswith(fixed["__raw_id"]))
    # A title has a handful of rating rows, so each task can look them up by hash: the much wider
    # catalogue rows needn't be sorted, which would spill them to disk.
    joined = fixed.join(ratings.hint("shuffle_hash"), (fixed["imdb_title_id"] == ratings["__r_id"]) & same_raw, "inner")
    joined = joined.select(*MOVIE_COLUMNS, *RATING_COLUMNS[1:])
    if modes:
        countries, languages = modes
        filled = fill_from_modes(joined, "country", ["production_company"], countries,
                                 "country_before", DEFAULT_BROADCAST_LIMIT)
        filled = fill_from_modes(filled, "language", ["country"], languages,
                                 "language_before", DEFAULT_BROADCAST_LIMIT)
    else:
        filled = impute_country_language(joined)
    typed = release_fields(list_features(filled)).withColumns({
        "round_vote": F.rint(F.col("avg_vote")).cast("bigint"),
        "duration_rounded": floor_to_multiple(F.col("duration"), 10),
    })
    return credit_fill(typed).select(*FILM_COLUMNS, *AUDIT_COLUMNS)


def build_films(catalogue: Catalogue) -> DataFrame:
    """The cleaned film table (lazy)."""
    return build_film_stage(catalogue).select(*FILM_COLUMNS)


_stage_lock = threading.Lock()
_stages: dict[tuple[str, str], list[DataFrame]] = {}
_modes: dict[tuple[str, str], tuple[DataFrame, DataFrame]] = {}


def _written_stage(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """These columns of the film stage. They are read from a table that this application has written with
    all of them; if there is none, one with these alone is written, so others are neither shuffled nor stored."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _stage_lock:
        written = _stages.setdefault(key, [])
        stage = next((x for x in written if set(columns) <= set(x.columns)), None)
        if stage is None:
            catalogue = Catalogue.read(spark, data_dir)
            if key not in _modes:
                _modes[key] = imputation_modes(catalogue)
            stage = materialize(build_film_stage(catalogue, _modes[key]).select(*columns), "films")
            written.append(stage)
    return stage.select(*columns)


def film_stage(spark: SparkSession, data_dir: str, long_texts: bool = True) -> DataFrame:
    """The film stage for ``data_dir``, written once per application and then reused; without
    ``long_texts`` it lacks ``LONG_TEXTS``."""
    return _written_stage(spark, data_dir, [c for c in FILM_COLUMNS + AUDIT_COLUMNS if long_texts or c not in LONG_TEXTS])


def summary_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``SUMMARY_COLUMNS`` of every film row."""
    return _written_stage(spark, data_dir, SUMMARY_COLUMNS)


def category_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director and production company of every film row."""
    return _written_stage(spark, data_dir, ["director", "production_company"])


def films_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned film table for ``data_dir`` (materialized once per application)."""
    return film_stage(spark, data_dir).select(*FILM_COLUMNS)


def report_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned film table without its long texts, for reports that read more than ``SUMMARY_COLUMNS``."""
    return film_stage(spark, data_dir, long_texts=False).drop(*AUDIT_COLUMNS)
