"""Runnable jobs: each takes a session and the folder holding the stored tables and returns
its result as a DataFrame. The cleaned film table is built once per application and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.impute import group_mode, group_modes
from tablelens.operators.joins import attach_lookup, join_coverage as coverage
from tablelens.operators.profile import null_counts, table_profile as profile
from tablelens.plans import analyses as A
from tablelens.plans import cast as C
from tablelens.plans import model as M
from tablelens.plans.films import (
    MODEL_COLUMNS,
    apply_title_fixes as fix_titles,
    credit_fill as fill_credits,
    films_table,
    release_fields as parse_release,
    report_films,
    strip_text_columns as strip_text,
    summary_films,
)
from tablelens.session import work_path
from tablelens.sources.catalogue import Catalogue, join_ratings, read_table
from tablelens.sources.catalogue_store import read_catalogue, update_titles, write_catalogue

# -- the cleaned film table and its parts --------------------------------------------------


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned film table (catalogue joined to ratings, cleaned and imputed)."""
    return films_table(spark, data_dir)


def strip_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with leading and trailing Unicode whitespace removed from every text column."""
    return strip_text(read_table(spark, data_dir, "movies"))


def apply_title_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue, correct it in place by title id, and return the stored table."""
    store = work_path(spark, "catalogue")
    movies = read_table(spark, data_dir, "movies")
    write_catalogue(movies, store)
    update_titles(spark, store, read_table(spark, data_dir, "title_fixes"),
                  ["date_published", "year"])
    return read_catalogue(spark, store, movies.columns)


def release_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, publication date, month and decade of every catalogue row, parsed leniently after fixes."""
    movies = strip_text(read_table(spark, data_dir, "movies"))
    fixed = fix_titles(movies, read_table(spark, data_dir, "title_fixes"))
    return parse_release(fixed).select("imdb_title_id", "year", "date_published", "month", "decade")


def credit_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director and writer of every catalogue row with missing credits filled."""
    movies = strip_text(read_table(spark, data_dir, "movies"))
    return fill_credits(movies).select("imdb_title_id", "director", "writer")


def list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count and first item of the country, language and genre lists of every film row."""
    return summary_films(spark, data_dir).select(
        "imdb_title_id", "n_country", "first_country", "n_language", "first_language", "n_genre",
        "first_genre")


def impute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film row's country before and after filling from its company's modal country."""
    return summary_films(spark, data_dir).select(
        "imdb_title_id", "production_company", "country_before", "country")


def impute_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film row's language before and after filling from its country's modal language."""
    return summary_films(spark, data_dir).select(
        "imdb_title_id", "country", "language_before", "language")


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing country and language counts before and after each imputation step."""
    return A.missing_audit(summary_films(spark, data_dir))


def company_country_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production company, every country value tied for most frequent, missing included."""
    stage = summary_films(spark, data_dir)
    return group_modes(stage, ["production_company"], "country_before")


def company_country_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production company, the country used to fill missing ones and the mode among known ones."""
    stage = summary_films(spark, data_dir)
    voted = group_mode(stage, ["production_company"], "country_before", missing_votes=True,
                       mode_col="mode", count_col="mode_count")
    known = group_mode(stage, ["production_company"], "country_before", missing_votes=False,
                       mode_col="mode_known", count_col="known_count")
    out = attach_lookup(voted, known, ["production_company"])
    return out.select("production_company", "mode", F.col("mode_count").cast("bigint"),
                      "mode_known", F.coalesce("known_count", F.lit(0)).cast("bigint")
                      .alias("known_count"))


def country_language_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filled country text, the language used to fill missing ones."""
    stage = summary_films(spark, data_dir)
    sizes = stage.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    mode = group_mode(stage, ["country"], "language_before", mode_col="mode",
                      count_col="mode_count")
    out = attach_lookup(sizes, mode, ["country"])
    return out.select("country", "n_rows", "mode", F.col("mode_count").cast("bigint"))


# -- raw-table checks ----------------------------------------------------------------------


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the catalogue-to-ratings join: both sides, pairs, unmatched rows, repeated ids."""
    cat = Catalogue.read(spark, data_dir)
    return coverage(cat.movies.select("imdb_title_id"), cat.ratings.select("imdb_title_id"),
                    "imdb_title_id")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every column of the joined, uncleaned table."""
    cat = Catalogue.read(spark, data_dir)
    return profile(join_ratings(cat.movies, cat.ratings))


def catalogue_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the stored catalogue."""
    return null_counts(read_table(spark, data_dir, "movies"))


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics of every numeric column of the joined, uncleaned table, to one place."""
    cat = Catalogue.read(spark, data_dir)
    return A.catalogue_summary(join_ratings(cat.movies, cat.ratings))


def model_input_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in the six columns that feed the rating model."""
    return null_counts(summary_films(spark, data_dir), MODEL_COLUMNS)


# -- reports over the film table -----------------------------------------------------------


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_films(spark, data_dir)


def rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight rating statistics per release decade, rounded to two places."""
    return A.rating_by_decade(_films(spark, data_dir))


def rating_box_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ratings per release decade."""
    return A.rating_box_by_decade(_films(spark, data_dir))


def rating_by_decade_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-decade rating summary with approximate quartiles in bounded memory."""
    return A.rating_by_decade_approx(_films(spark, data_dir))


def decade_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose rating lies beyond the box-plot fences of their decade."""
    return A.decade_rating_outliers(_films(spark, data_dir))


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight rating statistics per first genre, to one place, best mean first."""
    return A.rating_by_genre(_films(spark, data_dir))


def rating_box_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ratings per first genre."""
    return A.rating_box_by_genre(_films(spark, data_dir))


def rating_box_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ratings per ten-minute running-time band."""
    return A.rating_box_by_duration(_films(spark, data_dir))


def rating_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and film count per ten-minute running-time band."""
    return A.rating_by_duration(_films(spark, data_dir))


def duration_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of running-time band and band mean rating, bands weighing the same."""
    return A.duration_rating_correlation(_films(spark, data_dir))


def film_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric film columns."""
    return A.film_correlations(report_films(spark, data_dir))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics of film running time."""
    return A.duration_summary(_films(spark, data_dir))


def duration_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time statistics per first genre, to one place, longest mean first."""
    return A.duration_by_genre(_films(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film counts in 100 equal-width running-time bins."""
    return A.duration_histogram(_films(spark, data_dir))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate running-time deciles and quartiles in one bounded-memory pass."""
    return A.duration_quantiles_approx(_films(spark, data_dir))


def top_countries_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best-rated first countries with at least 10 films."""
    return A.top_countries_by_rating(_films(spark, data_dir))


def top_major_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best-rated first countries with at least 263 films."""
    return A.top_major_countries(_films(spark, data_dir))


def top_countries_above_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best-rated first countries among those at or above the third quartile of films per country."""
    return A.top_countries_above_quartile(_films(spark, data_dir))


def top_countries_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 first countries with the most films."""
    return A.top_countries_by_volume(_films(spark, data_dir))


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 first countries with the most films."""
    return A.country_ranking(_films(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values, distinct values, most frequent value and its count of the first country."""
    return A.country_summary(_films(spark, data_dir))


def single_film_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many first countries have exactly one film."""
    return A.single_film_countries(_films(spark, data_dir))


def country_lookup(spark: SparkSession, data_dir: str, country: str = "Brazil") -> DataFrame:
    """Film count of one named first country (no row when it has none)."""
    return A.country_lookup(_films(spark, data_dir), country)


def country_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics of the number of films per first country."""
    return A.country_volume_summary(_films(spark, data_dir))


def director_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many directors made each number of films."""
    return A.director_productivity(_films(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 directors with the best mean rating, no minimum number of films."""
    return A.top_directors(_films(spark, data_dir))


def top_established_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-rated directors with at least 5 rated films; mean rounded after ranking."""
    return A.top_established_directors(_films(spark, data_dir))


def distinct_directors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct directors and first countries."""
    return A.distinct_directors_approx(_films(spark, data_dir))


# -- the rating model ----------------------------------------------------------------------


def director_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The director vocabulary: each director's 0-based index by falling film count."""
    return M.vocabularies(spark, data_dir).director.select("director", "n_films", "idx")


def company_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company vocabulary: each company's 0-based index by falling film count ('nan' for missing)."""
    return M.vocabularies(spark, data_dir).company.select("production_company", "n_films", "idx")


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's year, month, duration and one-hot category slots."""
    vocab = M.vocabularies(spark, data_dir)
    feats = M.rating_features(_films(spark, data_dir), vocab)
    return feats.select(
        "imdb_title_id", "avg_vote", *[F.col(c).cast("double").alias(c) for c in M.CONTINUOUS],
        F.col("director_slot").cast("bigint"), F.col("company_slot").cast("bigint"),
        F.lit(vocab.n_features).cast("bigint").alias("n_features"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model title's side of the hashed 70/30 training/test split."""
    rows = M.model_rows(_films(spark, data_dir)).select("imdb_title_id").distinct()
    return rows.select("imdb_title_id", M.train_test_split().alias("is_train"))


def rating_model_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the least-squares rating model."""
    return M.held_out_predictions(M.fit_rating_model(spark, data_dir, **M.LEAST_SQUARES))


def rating_model_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test sizes and held-out R-squared of the least-squares model."""
    return M.held_out_r2(M.fit_rating_model(spark, data_dir, **M.LEAST_SQUARES))


def rating_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and named weights of the least-squares model."""
    return M.coefficients(M.fit_rating_model(spark, data_dir, **M.LEAST_SQUARES))


def rating_model_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the elastic-net rating model."""
    return M.held_out_predictions(M.fit_rating_model(spark, data_dir, **M.ELASTIC_NET))


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and named weights of the elastic-net model."""
    return M.coefficients(M.fit_rating_model(spark, data_dir, **M.ELASTIC_NET))


def elastic_net_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test sizes and held-out R-squared of the elastic-net model."""
    return M.held_out_r2(M.fit_rating_model(spark, data_dir, **M.ELASTIC_NET))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose rating was scraped more than once, with how the figures moved."""
    return A.rating_revisions(read_table(spark, data_dir, "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent rating scrape of every title."""
    return A.latest_ratings(read_table(spark, data_dir, "ratings"))


def top_films_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-rated films of each release decade."""
    return A.top_films_by_decade(report_films(spark, data_dir))


def gross_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide box office in dollars per rounded film rating: mean and box-plot statistics."""
    return A.gross_by_rating(report_films(spark, data_dir))


def late_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that arrived after later-stamped ones, with their delay."""
    return A.late_rating_rows(read_table(spark, data_dir, "rating_arrivals"))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared films separate every actor from the most-cast actor."""
    return C.costar_distance(read_table(spark, data_dir, "movies"))
