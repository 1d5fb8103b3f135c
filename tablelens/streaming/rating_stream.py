"""Keep per-first-country film counts and mean ratings current while rating rows stream in.

Each arriving rating row forms film rows with the catalogue rows of its title (a stream-static
join). The per-country table depends on those film rows only through, per (production company,
country text), the number of film rows and the sum and count of their ratings: a row with a
known country counts towards that country's first item, and a row with a missing country
towards the first item of its company's modal country, which the same per-(company, country)
counts decide (missing values voting). So that aggregate is the stream's only state, kept by a
streaming aggregation in Spark's state store and restored from the checkpoint on restart; it
has one row per distinct (company, country) pair however many ratings arrive. Late rows just
add to their group; nothing is dropped and no watermark is needed.

Each micro-batch writes the full state snapshot and the derived table under ``batch_id=<n>``
with that folder overwritten, so a batch replayed after a restart replaces its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.numbers import exact_mean
from tablelens.functions.text import list_first, strip_whitespace
from tablelens.operators.impute import group_mode
from tablelens.operators.joins import attach_lookup
from tablelens.session import work_path
from tablelens.sources.catalogue import RATINGS_SCHEMA, read_table, stream_path

GROUP_KEYS = ["production_company", "country"]
_STATE_FIELDS = ["production_company string", "country string", "n_rows bigint",
                 "vote_sum decimal(28,1)", "vote_n bigint"]
_STATE_SCHEMA = ", ".join(_STATE_FIELDS)


def film_contributions(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per film row formed by the rating rows (identical stored title ids), with the
    stripped company and country and the rating."""
    catalogue = movies.select(
        F.col("imdb_title_id").alias("__raw_id"),
        strip_whitespace(F.col("production_company")).alias("production_company"),
        strip_whitespace(F.col("country")).alias("country"), "avg_vote")
    keyed = ratings.select(F.col("imdb_title_id").alias("__raw_id"))
    return keyed.join(catalogue, "__raw_id", "inner")


def group_state(contributions: DataFrame) -> DataFrame:
    """Per (company, country): film rows, and the exact sum and count of their ratings."""
    return contributions.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("avg_vote").cast("decimal(18,1)")).alias("vote_sum"),
        F.count("avg_vote").alias("vote_n"))


def country_table_from_state(state: DataFrame) -> DataFrame:
    """first_country, n_films, mean_vote from the per-(company, country) state."""
    modes = group_mode(state, ["production_company"], "country", mode_col="__mode",
                       count_col="__mode_n", weight="n_rows").drop("__mode_n")
    filled = attach_lookup(state, modes, ["production_company"])
    country = F.coalesce(F.col("country"), F.col("__mode"))
    by_country = filled.groupBy(list_first(country).alias("first_country")).agg(
        F.sum("n_rows").alias("n_films"), F.sum("vote_sum").alias("__s"),
        F.sum("vote_n").alias("__nv"))
    return by_country.select("first_country", F.col("n_films").cast("bigint").alias("n_films"),
                             exact_mean(F.col("__s"), F.col("__nv")).cast("double")
                             .alias("mean_vote"))


def country_table(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The same table computed in one batch from static rating rows."""
    return country_table_from_state(group_state(film_contributions(ratings, movies)))


def _snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """A written state; fails if it is missing, as going on without it would lose groups."""
    return spark.read.schema(_STATE_SCHEMA).parquet(f"{root}/state/batch_id={batch_id}")


def next_state(previous: DataFrame | None, changed: DataFrame) -> DataFrame:
    """The state after a batch: the previous snapshot with the changed groups replaced."""
    if previous is None:
        return changed
    cond = None
    for k in GROUP_KEYS:
        c = previous[k].eqNullSafe(changed[k])
        cond = c if cond is None else cond & c
    kept = previous.join(changed, cond, "left_anti")
    return kept.unionByName(changed)


def start_rating_stream(ratings: DataFrame, movies: DataFrame, output_dir: str,
                        checkpoint_dir: str, available_now: bool = True):
    """Start the stream from a streaming DataFrame of rating rows.

    Batch n writes the full state snapshot ``state/batch_id=n`` (snapshot n-1 with this
    batch's changed groups replaced) and the table derived from it; a batch therefore reads
    one snapshot, whose size is the number of (company, country) groups, not the history.
    Streaming batch ids are consecutive, and a replayed batch reads the same snapshot n-1.
    """
    root = output_dir.rstrip("/")
    state = group_state(film_contributions(ratings, movies))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*[f.split(" ")[0] for f in _STATE_FIELDS])
        previous = _snapshot(spark, root, batch_id - 1) if batch_id > 0 else None
        next_state(previous, changed).write.mode("overwrite").parquet(
            f"{root}/state/batch_id={batch_id}")
        table = country_table_from_state(_snapshot(spark, root, batch_id))
        table.write.mode("overwrite").parquet(f"{root}/by_country/batch_id={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ratings_stream(spark: SparkSession, source: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def latest_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The per-country table written by the most recent batch (empty before any batch)."""
    try:
        written = spark.read.parquet(f"{output_dir.rstrip('/')}/by_country")
    except AnalysisException:
        return spark.createDataFrame([], "first_country string, n_films bigint, mean_vote double")
    last = written.agg(F.max("batch_id")).scalar()
    return written.where(F.col("batch_id") == last).drop("batch_id")


def country_rating_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the rating stream over the stored ratings until all rows are processed; return the
    running per-country table as it stands at the end. Called again with the same ``output_dir``
    it counts only new rows; without one it starts afresh under the checkpoint folder."""
    out = output_dir or work_path(spark, "rating_stream")
    movies = read_table(spark, data_dir, "movies")
    query = start_rating_stream(read_ratings_stream(spark, stream_path(data_dir, "ratings")),
                                movies, out, f"{out}/_progress")
    query.awaitTermination()
    return latest_table(spark, out)
