"""Take new catalogue exports into the stored catalogue and report what they change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import strip_whitespace
from tablelens.sources.catalogue import MOVIE_COLUMNS, MOVIES_FIELDS


def latest_exports(records: DataFrame, columns: Sequence[str] = MOVIE_COLUMNS) -> DataFrame:
    """One row per exported title, its last record by file name, then line number. ``columns`` are the
    title id and the values, by default those of the catalogue."""
    values = F.max_by(F.struct(*columns[1:]), F.struct("file_name", "line_no"))
    return (records.where(F.col("imdb_title_id").isNotNull()).groupBy("imdb_title_id")
            .agg(values.alias("__values")).select("imdb_title_id", "__values.*"))


def _compared(name: str) -> Column:
    """The values that count for a change: text without white space at its ends."""
    return F.struct(*[(strip_whitespace(F.col(c)) if kind == "string" else F.col(c)).alias(c)
                      for c, kind in MOVIES_FIELDS[1:]]).alias(name)


def title_changes(movies: DataFrame, exported: DataFrame) -> DataFrame:
    """Per exported title: ``change`` (added, changed or same) and the ``changed_columns``."""
    old = movies.dropDuplicates(["imdb_title_id"]).select("imdb_title_id", _compared("old"))
    both = exported.select("imdb_title_id", _compared("new")).join(old, "imdb_title_id", "left")
    differing = F.array_compact(F.array(*[
        F.when(F.col("old").isNotNull() & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c))
        for c in MOVIE_COLUMNS[1:]]))
    change = (F.when(F.col("old").isNull(), "added").when(F.size("changed_columns") > 0, "changed")
              .otherwise("same"))
    return (both.withColumn("changed_columns", differing)
            .select("imdb_title_id", change.alias("change"), "changed_columns"))


def refreshed_catalogue(movies: DataFrame, exported: DataFrame) -> DataFrame:
    """The exported titles with their new values, and all rows of other titles as they were."""
    others = movies.join(exported.select("imdb_title_id"), "imdb_title_id", "left_anti")
    return others.select(*MOVIE_COLUMNS).unionByName(exported)
