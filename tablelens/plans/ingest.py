"""Batch ingest of the catalogue's CSV export lines, and scoring of the new titles."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans.film_update import create_film_store, update_films
from tablelens.plans.films import credit_fill, film_stage, release_fields, strip_text_columns
from tablelens.plans.model import ELASTIC_NET, fit_rating_model, load_rating_model, score_rows
from tablelens.plans.refresh import latest_exports, title_changes
from tablelens.session import materialize, work_path
from tablelens.sources.catalogue import RATING_COLUMNS, Catalogue, read_table
from tablelens.sources.csv_lines import accepted_rows, parse_lines, rejected_lines
from tablelens.sources.csv_records import join_records
from tablelens.sources.csv_types import load_typed
from tablelens.sources.rating_lines import parse_rating_lines
from tablelens.sources.title_store import TitleStore

_lock = threading.Lock()
_parsed: dict[tuple[str, str], DataFrame] = {}


def written_export(parsed: DataFrame, name: str) -> DataFrame:
    """Judged lines, written. The text of a line is kept where it was rejected; accepted ones have their fields."""
    return materialize(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), name)


def parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line judged once and written; accepted rows and rejects both read it."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _lock:
        if key not in _parsed:
            lines = read_table(spark, data_dir, "movie_csv_lines")
            _parsed[key] = written_export(parse_lines(lines), "csv_ingest")
        return _parsed[key]


def catalogue_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows parsed from the CSV export lines (malformed lines rejected)."""
    return accepted_rows(parsed_export(spark, data_dir))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the CSV ingest: rejected lines verbatim with the reason."""
    return rejected_lines(parsed_export(spark, data_dir))


def ratings_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows of the ratings exports, whatever each file's column order; rejected lines
    are written beside them with the reason."""
    lines = read_table(spark, data_dir, "rating_csv_lines")
    parsed = materialize(parse_rating_lines(lines), "ratings_ingest")
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def multiline_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows of exports whose quoted fields hold line breaks; rejected records are
    written beside them with the reason."""
    records = join_records(read_table(spark, data_dir, "movie_export_lines"))
    return accepted_rows(written_export(parse_lines(records), "multiline_ingest"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of the three exports, found from all its values, with the counts that
    decide it. The rows are written with these types, the rejected records beside them."""
    found = None
    for source in ("movie_csv_lines", "rating_csv_lines", "movie_export_lines"):
        lines = read_table(spark, data_dir, source)
        export = load_typed(join_records(lines) if source == "movie_export_lines" else lines)
        materialize(export.rejected, "rejected_records")
        types = export.types.select(F.lit(source).alias("source"), "*")
        found = types if found is None else found.unionByName(types)
    return found


def catalogue_refresh(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Take the new exports into the stored catalogue; return what changed for each title.

    ``store_path`` names the catalogue's ``TitleStore``: a new one starts from the given catalogue, a
    later call goes on from what the last one stored. Only exported titles are written. Without a path
    the store lies in the checkpoint folder.
    """
    store = TitleStore(spark, store_path or work_path(spark, "refreshed_catalogue"))
    if store.version < 0:
        store.commit({"movies": (read_table(spark, data_dir, "movies"), None)})
    exported = materialize(latest_exports(multiline_csv_ingest(spark, data_dir)), "latest_exports")
    changes = materialize(title_changes(store.read("movies"), exported), "title_changes")
    store.commit({"movies": (exported, exported)})
    return changes


def film_table_update(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Bring the stored film table up to date with the new catalogue and ratings exports; return the
    new rows of every film that changed, through imputation too.

    ``store_path`` names the ``TitleStore`` of the film table and its sources, as for ``catalogue_refresh``.
    """
    store = TitleStore(spark, store_path or work_path(spark, "film_store"))
    catalogue = Catalogue.read(spark, data_dir)
    if store.version < 0:
        create_film_store(store, catalogue, film_stage(spark, data_dir))
    return update_films(store, latest_exports(multiline_csv_ingest(spark, data_dir)),
                        latest_exports(ratings_csv_ingest(spark, data_dir), RATING_COLUMNS), catalogue.title_fixes)


def clean_new_titles(rows: DataFrame) -> DataFrame:
    """Clean ingested rows the way the catalogue is cleaned: strip, parse dates, fill credits."""
    return credit_fill(release_fields(strip_text_columns(rows)))


def score_new_titles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict the rating of every title of the CSV export with the stored elastic-net model
    and its vocabularies; the scored titles are written and returned. ``model_path`` names a model
    saved by an earlier application; without it the model of this application is used."""
    fitted = (load_rating_model(spark, model_path) if model_path
              else fit_rating_model(spark, data_dir, **ELASTIC_NET))
    rows = clean_new_titles(catalogue_csv_ingest(spark, data_dir))
    scored = score_rows(fitted, rows).select(
        "file_name", "line_no", "imdb_title_id",
        F.col("prediction").cast("double").alias("prediction"))
    return materialize(scored, "scored_titles")
