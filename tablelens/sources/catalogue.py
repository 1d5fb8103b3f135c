"""The film catalogue's stored tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns of the catalogue table, in stored order.
MOVIES_FIELDS = [
    ("imdb_title_id", "string"), ("title", "string"), ("original_title", "string"),
    ("year", "string"), ("date_published", "string"), ("genre", "string"),
    ("duration", "bigint"), ("country", "string"), ("language", "string"),
    ("director", "string"), ("writer", "string"), ("production_company", "string"),
    ("actors", "string"), ("description", "string"), ("avg_vote", "double"),
    ("votes", "bigint"), ("budget", "string"), ("usa_gross_income", "string"),
    ("worlwide_gross_income", "string"), ("metascore", "double"),
    ("reviews_from_users", "double"), ("reviews_from_critics", "double"),
]

# Columns of the ratings table (one row per scrape of a title's rating), in stored order.
RATINGS_FIELDS = [
    ("imdb_title_id", "string"), ("weighted_average_vote", "double"), ("total_votes", "bigint"),
    ("mean_vote", "double"), ("median_vote", "double"),
    *[(f"votes_{k}", "bigint") for k in range(10, 0, -1)],
    ("males_allages_avg_vote", "double"), ("females_allages_avg_vote", "double"),
    ("top_1000_voters_rating", "double"), ("us_voters_rating", "double"),
    ("non_us_voters_rating", "double"), ("retrieved_at", "timestamp"),
]

TITLE_FIXES_FIELDS = [("imdb_title_id", "string"), ("date_published", "string"),
                      ("year", "string"), ("note", "string")]

CSV_LINES_FIELDS = [("file_name", "string"), ("line_no", "bigint"), ("line", "string")]


def ddl(fields: list[tuple[str, str]]) -> str:
    """A DDL schema string from (name, type) pairs."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


MOVIES_SCHEMA = ddl(MOVIES_FIELDS)
RATINGS_SCHEMA = ddl(RATINGS_FIELDS)
TITLE_FIXES_SCHEMA = ddl(TITLE_FIXES_FIELDS)
CSV_LINES_SCHEMA = ddl(CSV_LINES_FIELDS)

MOVIE_COLUMNS = [name for name, _ in MOVIES_FIELDS]
RATING_COLUMNS = [name for name, _ in RATINGS_FIELDS]

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "title_fixes": TITLE_FIXES_SCHEMA,
    "movie_csv_lines": CSV_LINES_SCHEMA,
    "movie_export_lines": CSV_LINES_SCHEMA,
    "rating_csv_lines": CSV_LINES_SCHEMA,
    "rating_arrivals": "arrival_no bigint, imdb_title_id string, retrieved_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a stored table.

    The stream source needs a folder or a glob; a one-character class turns the stored
    table's path into a glob that matches exactly that table, whether it is one file or a
    folder of appended files.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Catalogue:
    """The stored inputs of the film analysis."""

    movies: DataFrame
    ratings: DataFrame
    title_fixes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        return cls(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings"),
                   read_table(spark, data_dir, "title_fixes"))


def join_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every pair of a catalogue row and a ratings row with the identical title id.

    Repeated rows on either side multiply and unmatched rows drop. Columns: the catalogue's,
    then the ratings' without the key. Both sides are hash-partitioned on the title id (no
    hot ids: a title has a handful of scrapes at most); storing both tables bucketed by
    imdb_title_id would remove this shuffle entirely.
    """
    r = ratings.select(*RATING_COLUMNS)
    joined = movies.join(r, "imdb_title_id", "inner")
    return joined.select(*MOVIE_COLUMNS, *RATING_COLUMNS[1:])
