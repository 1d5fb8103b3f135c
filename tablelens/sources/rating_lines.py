"""Parse raw lines of ratings exports, whose column order differs between files.

Fields are split and unquoted in the dialect of ``csv_lines``. Line 1 of each file is its header
and says which column each field of that file's other lines belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.sources.catalogue import RATINGS_FIELDS
from tablelens.sources.csv_lines import (
    DECIMAL_NUMBER,
    WHOLE_NUMBER,
    not_matching,
    split_with_headers,
)

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def _utc_time(text: Column) -> Column:
    """The time as UTC whatever the session's time zone; NULL for a day or hour that doesn't exist."""
    return F.when(text.rlike(_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Judge every data line: file_name, line_no, line, ``reason`` (NULL when accepted) and the typed
    ratings columns (NULL when rejected).

    A file whose line 1 is missing or doesn't name each ratings column once has all its other
    lines rejected. Blank lines are dropped.
    """
    names = [name for name, _ in RATINGS_FIELDS]
    split = split_with_headers(lines)
    header = F.when(F.sort_array("header") == F.lit(sorted(names)), F.col("header"))
    split = split.select("file_name", "line_no", "line", F.col("fields").alias("__fields"), header.alias("__header"))
    place = {n: F.array_position("__header", F.lit(n)).cast("int") - 1 for n in names}
    named = split.select("file_name", "line_no", "line", F.col("__header").isNull().alias("__unknown"),
                         F.size("__fields").alias("__n"), F.col("__fields").isNull().alias("__broken"),
                         *[F.get("__fields", place[n]).alias(n) for n in names])
    bad = {kind: [F.col(n) for n, k in RATINGS_FIELDS if k == kind] for kind in ("bigint", "double", "timestamp")}
    bad_whole = F.greatest(*[not_matching(c, WHOLE_NUMBER, "bigint") for c in bad["bigint"]])
    bad_decimal = F.greatest(*[not_matching(c, DECIMAL_NUMBER, "double") for c in bad["double"]])
    (time,) = bad["timestamp"]
    reason = (F.when(F.col("__unknown"), F.lit("the file's header doesn't name the ratings columns"))
              .when(F.col("__broken"), F.lit("misplaced or missing quote"))
              .when(F.col("__n") != len(names),
                    F.concat(F.lit(f"expected {len(names)} fields, found "), F.col("__n").cast("string")))
              .when(bad_whole, F.lit("a count of votes is not a whole number"))
              .when(bad_decimal, F.lit("a rating is not a decimal number"))
              .when(time.isNotNull() & _utc_time(time).isNull(), F.lit("retrieved_at is not a time")))
    judged = named.select("*", reason.alias("reason"))
    typed = [F.when(F.col("reason").isNull(), _utc_time(F.col(n)) if kind == "timestamp" else F.col(n).try_cast(kind)).alias(n)
             for n, kind in RATINGS_FIELDS]
    return judged.select("file_name", "line_no", "line", "reason", *typed)
