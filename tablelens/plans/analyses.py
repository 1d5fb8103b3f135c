"""Reports over the cleaned film table: summaries, box plots, rankings and correlations.

Each function takes the ``films`` DataFrame (see ``tablelens.plans.films``) or the raw
catalogue tables and returns a DataFrame; nothing is collected. Ratings carry one decimal
and running times are whole minutes, which is what the ``scale`` arguments below state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tablelens.functions.numbers import exact_mean, round_ratio_half_even
from tablelens.operators.column_summary import describe_columns
from tablelens.operators.correlation import correlation_matrix
from tablelens.operators.profile import null_counts
from tablelens.operators.ranking import (
    categorical_summary,
    count_of_counts,
    group_sizes,
    top_k,
)
from tablelens.operators.stats import (
    approx_quantiles,
    approx_summary,
    box_stats,
    equal_width_histogram,
    exact_describe,
    outlier_rows,
)
from tablelens.session import materialize

RATING_SCALE = 1
MINUTES_SCALE = 0
# Sums and interpolated values of such amounts still fit into DECIMAL(38).
GROSS_DIGITS = 24


def numeric_columns(df: DataFrame) -> list[str]:
    """bigint and double columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (LongType, DoubleType))]


# -- ratings by decade, genre and running time ---------------------------------------------

def rating_by_decade(films: DataFrame) -> DataFrame:
    """Eight rating statistics per release decade, rounded to 2 places."""
    return exact_describe(films.where(F.col("decade").isNotNull()), "avg_vote", ["decade"],
                          RATING_SCALE, places=2)


def rating_box_by_decade(films: DataFrame) -> DataFrame:
    return box_stats(films.where(F.col("decade").isNotNull()), "avg_vote", ["decade"], RATING_SCALE)


def rating_by_decade_approx(films: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-decade summary with approximate quartiles, for groups too large for exact ranks."""
    return approx_summary(films.where(F.col("decade").isNotNull()), "avg_vote", ["decade"],
                          accuracy)


def decade_rating_outliers(films: DataFrame) -> DataFrame:
    """Films whose rating lies beyond the box-plot fences of their decade."""
    rows = outlier_rows(films.select("imdb_title_id", "decade", "avg_vote"), "avg_vote",
                        ["decade"], RATING_SCALE)
    return rows.select("imdb_title_id", "decade", "avg_vote", "fence_lo", "fence_hi")


def rating_by_genre(films: DataFrame) -> DataFrame:
    """Eight rating statistics per first genre, rounded to 1 place, best mean first."""
    stats = exact_describe(films, "avg_vote", ["first_genre"], RATING_SCALE, places=1)
    return stats.orderBy(F.desc_nulls_last("mean"), F.asc_nulls_last("first_genre"))


def rating_box_by_genre(films: DataFrame) -> DataFrame:
    return box_stats(films, "avg_vote", ["first_genre"], RATING_SCALE)


def rating_box_by_duration(films: DataFrame) -> DataFrame:
    return box_stats(films, "avg_vote", ["duration_rounded"], RATING_SCALE)


def rating_by_duration(films: DataFrame) -> DataFrame:
    """Mean rating and film count per ten-minute running-time band."""
    agg = films.groupBy("duration_rounded").agg(
        F.sum(F.col("avg_vote").cast("decimal(18,1)")).alias("__s"),
        F.count("avg_vote").alias("__n"), F.count(F.lit(1)).alias("n_films"))
    return agg.select("duration_rounded", exact_mean(F.col("__s"), F.col("__n")).cast("double")
                      .alias("mean_vote"), F.col("n_films").cast("bigint").alias("n_films"))


def duration_rating_correlation(films: DataFrame) -> DataFrame:
    """Correlation of band and band mean, each band weighing the same."""
    return correlation_matrix(rating_by_duration(films), ["duration_rounded", "mean_vote"])


def film_correlations(films: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric film columns, pairwise complete."""
    return correlation_matrix(films, numeric_columns(films))


def top_films_by_decade(films: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-rated films of each decade, ties by votes, then title id.

    Spark cuts each task's rows to the first ``k`` of a decade before it shuffles them.
    """
    once = (films.where(F.col("decade").isNotNull())
            .select("decade", "imdb_title_id", "title", "avg_vote", "votes").dropDuplicates(["imdb_title_id"]))
    best = Window.partitionBy("decade").orderBy(F.desc("avg_vote"), F.desc("votes"), "imdb_title_id")
    return (once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("decade", F.col("rank").cast("bigint").alias("rank"), "imdb_title_id", "title", "avg_vote", "votes"))


def gross_by_rating(films: DataFrame) -> DataFrame:
    """Worldwide box office in dollars per rounded rating: mean and box-plot statistics.

    Other currencies and texts that aren't an amount count as films without a gross, and so do
    amounts of more than ``GROSS_DIGITS`` digits.
    """
    digits = F.regexp_extract("worlwide_gross_income", r"^\$ *([0-9]+)\z", 1)
    rows = films.select("round_vote", F.when(digits != "", digits).try_cast(f"decimal({GROSS_DIGITS},0)").alias("gross"))
    means = rows.groupBy("round_vote").agg(
        F.count(F.lit(1)).alias("n_films"), F.count("gross").alias("n_gross"),
        (F.sum("gross").cast("double") / F.nullif(F.count("gross"), F.lit(0))).alias("mean_gross"))
    # Amounts hardly repeat, so the ranking is spread over tasks.
    boxes = box_stats(rows, "gross", ["round_vote"], 0, spread=True, digits=GROSS_DIGITS).drop("n")
    return means.join(boxes, "round_vote", "left").select(
        "round_vote", "n_films", "n_gross", "mean_gross", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))


# -- running time --------------------------------------------------------------------------

def duration_summary(films: DataFrame) -> DataFrame:
    return exact_describe(films, "duration", [], MINUTES_SCALE, places=None)


def duration_by_genre(films: DataFrame) -> DataFrame:
    stats = exact_describe(films, "duration", ["first_genre"], MINUTES_SCALE, places=1)
    return stats.orderBy(F.desc_nulls_last("mean"), F.asc_nulls_last("first_genre"))


def duration_histogram(films: DataFrame, bins: int = 100) -> DataFrame:
    return equal_width_histogram(films, "duration", bins, MINUTES_SCALE)


# Probabilities reported by the approximate running-time quantiles: the deciles and quartiles.
DURATION_PROBABILITIES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.25, 0.75]


def duration_quantiles_approx(films: DataFrame, accuracy: int = 10000) -> DataFrame:
    return approx_quantiles(films, "duration", DURATION_PROBABILITIES, accuracy)


# -- countries -----------------------------------------------------------------------------

def _country_means(films: DataFrame) -> DataFrame:
    return films.groupBy("first_country").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.sum(F.col("avg_vote").cast("decimal(18,1)")).alias("__s"),
        F.count("avg_vote").alias("__nv"))


def _rank_by_mean(groups: DataFrame, key: str, k: int) -> DataFrame:
    keyed = groups.withColumn("__mean", exact_mean(F.col("__s"), F.col("__nv")))
    return top_k(keyed, [F.desc_nulls_last("__mean"), F.asc_nulls_last(key)], k)


def top_countries_by_rating(films: DataFrame, min_films: int = 10, k: int = 15) -> DataFrame:
    """Best mean rating among first countries with at least ``min_films`` films."""
    groups = _country_means(films).where(F.col("n_films") >= min_films)
    ranked = _rank_by_mean(groups, "first_country", k)
    return ranked.select("rank", "first_country", F.col("__mean").cast("double").alias("mean_vote"))


def top_major_countries(films: DataFrame, min_films: int = 263, k: int = 15) -> DataFrame:
    return top_countries_by_rating(films, min_films, k)


def top_countries_above_quartile(films: DataFrame, k: int = 15) -> DataFrame:
    """Best mean rating among first countries whose film count reaches the third quartile
    of films per country (computed from the data, not pasted in)."""
    groups = _country_means(films)
    quartile = exact_describe(groups.select(F.col("n_films")), "n_films", [], 0, None)
    threshold = quartile.select("q75").scalar()
    kept = groups.select("*", threshold.alias("min_films")).where(
        F.col("n_films") >= F.col("min_films"))
    ranked = _rank_by_mean(kept, "first_country", k)
    return ranked.select("rank", "first_country", F.col("__mean").cast("double").alias("mean_vote"),
                         F.col("n_films").cast("bigint").alias("n_films"),
                         F.col("min_films").cast("double").alias("min_films"))


def _top_by_volume(films: DataFrame, k: int) -> DataFrame:
    sizes = group_sizes(films, "first_country")
    ranked = top_k(sizes, [F.desc("n_films"), F.asc_nulls_last("first_country")], k)
    return ranked.select("rank", "first_country", F.col("n_films").cast("bigint").alias("n_films"))


def top_countries_by_volume(films: DataFrame, k: int = 15) -> DataFrame:
    return _top_by_volume(films, k)


def country_ranking(films: DataFrame, k: int = 50) -> DataFrame:
    return _top_by_volume(films, k)


def country_summary(films: DataFrame) -> DataFrame:
    return categorical_summary(films, "first_country")


def single_film_countries(films: DataFrame) -> DataFrame:
    sizes = group_sizes(films, "first_country")
    return sizes.agg(F.count_if(F.col("n_films") == 1).cast("bigint").alias("n_countries"))


def country_lookup(films: DataFrame, country: str = "Brazil") -> DataFrame:
    """Film count of one first country; no row when it has none. The filter reaches the scan."""
    return (films.where(F.col("first_country") == F.lit(country)).groupBy("first_country")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_films")))


def country_volume_summary(films: DataFrame) -> DataFrame:
    sizes = group_sizes(films, "first_country")
    return exact_describe(sizes, "n_films", [], 0, None)


# -- directors -----------------------------------------------------------------------------

def director_productivity(films: DataFrame) -> DataFrame:
    return count_of_counts(films, "director", "n_films", "n_directors")


def _director_means(films: DataFrame) -> DataFrame:
    return films.groupBy("director").agg(
        F.count(F.lit(1)).alias("n_films"), F.count("avg_vote").alias("__nv"),
        F.sum(F.col("avg_vote").cast("decimal(18,1)")).alias("__s"))


def top_directors(films: DataFrame, k: int = 20) -> DataFrame:
    ranked = _rank_by_mean(_director_means(films), "director", k)
    return ranked.select("rank", "director", F.col("__mean").cast("double").alias("mean_vote"),
                         F.col("n_films").cast("bigint").alias("n_films"))


def top_established_directors(films: DataFrame, min_votes: int = 5, k: int = 20) -> DataFrame:
    """Ranked on the exact mean, then the mean is rounded to 1 place (halves to even)."""
    groups = _director_means(films).where(F.col("__nv") >= min_votes)
    ranked = _rank_by_mean(groups, "director", k)
    return ranked.select("rank", "director",
                         round_ratio_half_even(F.col("__s"), F.col("__nv"), 1, 1).alias("mean_vote"),
                         F.col("__nv").cast("bigint").alias("n_votes"))


def distinct_directors_approx(films: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct directors and first countries in fixed memory.

    Each task builds a mergeable sketch of 2^lg_k registers per column (relative standard
    error about 1.04 / sqrt(2^lg_k), 0.8% at the default) and the sketches are merged; the
    sketch is one binary buffer, so the aggregation stays in generated code.
    """
    def estimate(c: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")
    return films.agg(estimate("director").alias("n_directors"),
                     estimate("first_country").alias("n_first_countries"))


# -- imputation audits ---------------------------------------------------------------------

def missing_audit(stage: DataFrame) -> DataFrame:
    """Missing country and language counts before and after each imputation, in one pass."""
    c0, c1 = F.col("country_before"), F.col("country")
    l0, l1 = F.col("language_before"), F.col("language")
    wide = stage.agg(
        F.count_if(c0.isNull()).alias("no_country_before"),
        F.count_if(c1.isNull()).alias("no_country_after"),
        F.count_if(l0.isNull()).alias("no_language_before"),
        F.count_if(c1.isNull() & l0.isNull()).alias("no_country_no_language"),
        F.count_if(l1.isNull()).alias("no_language_after"))
    names = wide.columns
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (check, n)").select(
        "check", F.col("n").cast("bigint").alias("n"))


def model_input_null_counts(films: DataFrame, columns: Sequence[str]) -> DataFrame:
    return null_counts(films, columns)


def catalogue_summary(joined: DataFrame, scale: int = 3) -> DataFrame:
    """Eight statistics of every numeric column of the joined, uncleaned table, rounded to 1 place; a
    column with no values gets n = 0. The numeric columns of the join are written once."""
    columns = numeric_columns(joined)
    return describe_columns(materialize(joined.select(*columns), "numeric_columns"), columns, scale, places=1)


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Titles scraped at more than one time: scrape count, first and latest scrape time, and
    the weighted rating and vote total at each, with their change.

    Exact repeated rows (same title and scrape time) count once. One aggregation keyed by
    title over one row per (title, scrape time); ``min_by``/``max_by`` pick the first and
    latest figures without a window, so a much-scraped title costs one group, not a sort.
    """
    scrapes = ratings.groupBy("imdb_title_id", "retrieved_at").agg(
        F.first("weighted_average_vote").alias("w"), F.first("total_votes").alias("v"))
    first = F.min_by(F.struct("w", "v"), "retrieved_at")
    last = F.max_by(F.struct("w", "v"), "retrieved_at")
    per_title = scrapes.groupBy("imdb_title_id").agg(
        F.count(F.lit(1)).alias("n_scrapes"), F.min("retrieved_at").alias("first_retrieved_at"),
        F.max("retrieved_at").alias("last_retrieved_at"), first.alias("__f"), last.alias("__l"))
    moved = per_title.where(F.col("n_scrapes") > 1)
    change = (F.col("__l.w").cast("decimal(18,1)") - F.col("__f.w").cast("decimal(18,1)"))
    return moved.select(
        "imdb_title_id", F.col("n_scrapes").cast("bigint").alias("n_scrapes"),
        "first_retrieved_at", "last_retrieved_at",
        F.col("__f.w").alias("first_weighted_vote"), F.col("__l.w").alias("last_weighted_vote"),
        change.cast("double").alias("weighted_vote_change"),
        (F.col("__l.v") - F.col("__f.v")).alias("total_votes_change"))


def late_rating_rows(arrivals: DataFrame) -> DataFrame:
    """Rating rows that arrived after a later-stamped one, with that stamp and the delay in seconds.

    Rows are range-partitioned by arrival and written once. Each slice keeps its own running latest
    stamp, and one row per slice carries the latest stamp of all slices before it.
    """
    slices = materialize(arrivals.repartitionByRange("arrival_no").select(
        "*", F.spark_partition_id().alias("__slice")), "arrivals")
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.groupBy("__slice").agg(F.max("retrieved_at").alias("__top")).select(
        "__slice", F.max("__top").over(earlier).alias("__carried"))
    before = Window.partitionBy("__slice").orderBy("arrival_no").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("retrieved_at").over(before), "__carried")
    rows = slices.join(F.broadcast(carried), "__slice").withColumn("latest_before", latest)
    delay = F.unix_micros("latest_before") - F.unix_micros("retrieved_at")
    return rows.where(F.col("latest_before") > F.col("retrieved_at")).select(
        "arrival_no", "imdb_title_id", "retrieved_at", "latest_before", (delay / 1e6).alias("late_seconds"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One ratings row per title: its most recent scrape (repeats and older scrapes dropped).

    One aggregation keyed by title with ``max_by`` over the whole row; rows equal in title and
    scrape time are identical, so the pick is well defined without a window or a sort.
    """
    others = [c for c in ratings.columns if c != "imdb_title_id"]
    latest = F.max_by(F.struct(*others), "retrieved_at")
    return ratings.groupBy("imdb_title_id").agg(latest.alias("__r")).select(
        "imdb_title_id", *[F.col(f"__r.{c}").alias(c) for c in others])
