"""Run the whole film analysis and save every named result table under one folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans import jobs
from tablelens.plans.films import report_films
from tablelens.session import work_path
from tablelens.sources.sinks import write_results

# The saved tables: rankings, summaries, box statistics, histogram, correlations, model figures.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "missing_audit": jobs.missing_audit,
    "rating_by_decade": jobs.rating_by_decade,
    "rating_box_by_decade": jobs.rating_box_by_decade,
    "rating_by_genre": jobs.rating_by_genre,
    "rating_box_by_genre": jobs.rating_box_by_genre,
    "rating_box_by_duration": jobs.rating_box_by_duration,
    "rating_by_duration": jobs.rating_by_duration,
    "top_countries_by_rating": jobs.top_countries_by_rating,
    "top_major_countries": jobs.top_major_countries,
    "top_countries_by_volume": jobs.top_countries_by_volume,
    "country_ranking": jobs.country_ranking,
    "country_summary": jobs.country_summary,
    "top_countries_above_quartile": jobs.top_countries_above_quartile,
    "single_film_countries": jobs.single_film_countries,
    "decade_rating_outliers": jobs.decade_rating_outliers,
    "catalogue_summary": jobs.catalogue_summary,
    "country_volume_summary": jobs.country_volume_summary,
    "duration_histogram": jobs.duration_histogram,
    "duration_summary": jobs.duration_summary,
    "duration_by_genre": jobs.duration_by_genre,
    "film_correlations": jobs.film_correlations,
    "duration_rating_correlation": jobs.duration_rating_correlation,
    "director_productivity": jobs.director_productivity,
    "top_directors": jobs.top_directors,
    "top_established_directors": jobs.top_established_directors,
    "model_input_null_counts": jobs.model_input_null_counts,
    "rating_model_r2": jobs.rating_model_r2,
    "rating_model_coefficients": jobs.rating_model_coefficients,
    "elastic_net_r2": jobs.elastic_net_r2,
    "elastic_net_coefficients": jobs.elastic_net_coefficients,
}


def export_reports(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write every report under ``output_dir``/<name>; returns (name, path, n_rows)."""
    report_films(spark, data_dir)  # written first, as it holds what every report reads
    tables = {name: (lambda fn=fn: fn(spark, data_dir)) for name, fn in REPORTS.items()}
    return write_results(spark, tables, output_dir)


def film_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis saved to a fresh folder under the checkpoint root."""
    return export_reports(spark, data_dir, work_path(spark, "film_report"))
