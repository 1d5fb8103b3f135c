"""The people of the catalogue's films and how they are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import strip_whitespace
from tablelens.operators.hops import hop_distances
from tablelens.session import materialize


def cast_rows(movies: DataFrame) -> DataFrame:
    """One row per film and actor: the parts of the actors text between commas, stripped."""
    parts = F.transform(F.split("actors", ","), strip_whitespace)
    return movies.select("imdb_title_id", F.explode(parts).alias("actor")).where("actor <> ''").distinct()


def costar_distance(movies: DataFrame, source: str | None = None) -> DataFrame:
    """Every actor with the least number of shared films that link them to ``source``, by default the
    actor with the most films (ties: the smallest name); NULL where no chain of films leads there."""
    cast = materialize(cast_rows(movies), "cast")
    if source is None:
        most = cast.groupBy("actor").count().orderBy(F.desc("count"), "actor").first()
        source = most and most["actor"]
    return cast.select("actor").distinct().join(hop_distances(cast, "imdb_title_id", "actor", source), "actor", "left")
