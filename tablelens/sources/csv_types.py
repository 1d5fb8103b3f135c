"""Load CSV exports whose columns aren't known beforehand.

Each column's type comes from all its values: tasks count whole numbers, decimal numbers, texts and
missing values, and Spark adds the counts up. Fields are split in the dialect of ``csv_lines``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize
from tablelens.sources.csv_lines import WHOLE_NUMBER, split_with_headers

_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
KINDS = ["missing", "whole", "decimal", "text"]
_KEYS = ["file_name", "line_no"]


@dataclass(frozen=True)
class TypedExport:
    """``rows``: file_name, line_no and the typed columns. ``types``: column_name, data_type and how
    many values are missing, whole, decimal or text. ``rejected``: records verbatim with a reason."""

    rows: DataFrame
    types: DataFrame
    rejected: DataFrame


def _kind(value: Column) -> Column:
    """The position in ``KINDS`` of a present field's kind."""
    whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
    return F.when(value.isNull(), 0).when(whole, 1).when(value.rlike(_DECIMAL), 2).otherwise(3)


def load_typed(records: DataFrame) -> TypedExport:
    """Find the types of all columns of an export and read its records with them.

    ``records`` holds ``file_name``, ``line_no`` and ``line``; the record at line 1 of a file names its
    fields, in an order that may differ between files. A header with a missing or repeated name is
    none. Records with a quoting fault, another number of fields than their header, or no header are
    rejected and count nowhere; blank ones are skipped.

    A column is 'string' if any value is text or all are missing, else 'double' if any is decimal or
    doesn't fit a bigint, else 'bigint'. A file without some column gives NULL there and doesn't count
    for it. Columns are sorted by name. Names that differ only in case need a case-sensitive session.
    An export without any header gives no columns.
    """
    header = F.col("header")
    proper = ~F.exists(header, lambda name: name.isNull()) & (F.size(F.array_distinct(header)) == F.size(header))
    split = split_with_headers(records).withColumn("header", F.when(proper, header))
    reason = (F.when(F.col("header").isNull(), F.lit("the file has no header"))
              .when(F.col("fields").isNull(), F.lit("misplaced or missing quote"))
              .when(F.size("fields") != F.size("header"), F.concat(
                  F.lit("expected "), F.size("header"), F.lit(" fields, found "), F.size("fields"))))
    judged = materialize(split.withColumn("reason", reason), "judged_records")
    accepted = judged.where(F.col("reason").isNull())
    # As many names as the export is wide, however many files and rows it has.
    names = sorted(r["name"] for r in accepted.select("header").distinct().select(
        F.explode("header").alias("name")).distinct().collect())
    place = [F.array_position("header", F.lit(n)).cast("int") for n in names]
    values = accepted.select(*_KEYS, *[F.when(p > 0, F.get("fields", p - 1)).alias(f"v{i}") for i, p in enumerate(place)],
                             *[(p > 0).alias(f"in{i}") for i, p in enumerate(place)])
    kinds = values.select(*[F.when(F.col(f"in{i}"), _kind(F.col(f"v{i}"))).alias(f"k{i}") for i in range(len(names))])
    spark = records.sparkSession
    counts = kinds.agg(*[F.count_if(F.col(f"k{i}") == k).alias(f"{i}_{k}")
                         for i in range(len(names)) for k in range(len(KINDS))]).first() if names else {}
    summary = []
    for i, name in enumerate(names):
        missing, whole, decimal, text = (counts[f"{i}_{k}"] for k in range(len(KINDS)))
        kind = "string" if text or not whole + decimal else "double" if decimal else "bigint"
        summary.append((name, kind, missing, whole, decimal, text))
    types = spark.createDataFrame(summary, "column_name string, data_type string, " + ", ".join(f"n_{k} bigint" for k in KINDS))
    typed = values.select(*_KEYS, *[F.col(f"v{i}").cast(kind).alias(name) for i, (name, kind, *_) in enumerate(summary)])
    return TypedExport(materialize(typed, "typed_export"), types,
                       judged.where(F.col("reason").isNotNull()).select(*_KEYS, "line", "reason"))
