"""Read CSV export files: a file, a folder or a glob.

``read_lines`` numbers the lines of any text files, for the ratings exports and for exports whose
columns aren't known beforehand. The catalogue's own exports can be read without numbers. Their files have a header line and follow the dialect of ``csv_lines``. Where every record is one line,
files are read as text and judged by the same rules as stored export lines; large files are split
across tasks. With ``multi_line`` quoted fields may hold line breaks. Spark's CSV reader then finds
the records, one task for each file; it is more lenient: it skips any white space after a comma,
not only spaces, and keeps stray quotes as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import DEFAULT_BROADCAST_LIMIT, attach_lookup
from tablelens.session import materialize
from tablelens.sources.catalogue import MOVIES_FIELDS, ddl
from tablelens.sources.csv_lines import (
    DECIMAL_FIELDS,
    NULL_TOKENS,
    WHOLE_FIELDS,
    DECIMAL_NUMBER,
    WHOLE_NUMBER,
    judge_lines,
    not_matching,
)
from tablelens.sources.csv_records import join_records
from tablelens.sources.csv_types import TypedExport, load_typed
from tablelens.sources.rating_lines import parse_rating_lines

CORRUPT = "_corrupt_record"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` (the full path), ``line_no`` from 1 and ``line`` of every line of text files.

    A large file is read by several tasks. Each numbers its own lines, and one row for each piece of
    a file gives the lines before it. The lines are written once, as a second reading could cut the
    files differently.
    """
    text = spark.read.text(path)
    lines = materialize(text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__row"), F.col("value").alias("line")), "lines")
    pieces = lines.groupBy("file_name", "__start").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__n").over(earlier), F.lit(0))
    offsets = materialize(pieces.select("file_name", "__start", (before - F.col("__first") + 1).alias("__offset")), "pieces")
    numbered = attach_lookup(lines, offsets, ["file_name", "__start"], broadcast_limit=DEFAULT_BROADCAST_LIMIT)
    return numbered.select("file_name", (F.col("__row") + F.col("__offset")).alias("line_no"), "line")


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings rows plus ``reason`` (NULL for accepted rows) and the raw ``line``, from files
    whose column order may differ."""
    return parse_rating_lines(read_lines(spark, path))


def read_typed_csv(spark: SparkSession, path: str, multi_line: bool = False) -> TypedExport:
    """Any CSV files with headers, each column with the type that all its values allow. With
    ``multi_line`` quoted fields may hold line breaks."""
    lines = read_lines(spark, path)
    return load_typed(join_records(lines) if multi_line else lines)


def read_catalogue_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Typed catalogue rows plus ``reason`` (NULL for accepted rows) and the raw ``record`` of
    rejected ones. Folder partitions such as ``file_name=...`` become columns."""
    if multi_line:
        return _read_records(spark, path)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    extra = [c for c in lines.columns if c != "line"]
    names = [name for name, _ in MOVIES_FIELDS]
    # A file's header is the line that names the columns, quoted or not.
    header = F.regexp_replace("line", '[" ]', "") == ",".join(names)
    judged = judge_lines(lines.where(~header), extra)
    return judged.select(*extra, "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("record"), *names)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    text_schema = ddl([(name, "string") for name, _ in MOVIES_FIELDS] + [(CORRUPT, "string")])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("nullValue", "").option("emptyValue", "")
           .option("enforceSchema", True).option("multiLine", True)
           # All columns are parsed whichever are read, so the same records count as malformed.
           .option("columnPruning", False)
           .csv(path))
    names = [name for name, _ in MOVIES_FIELDS]
    extra = [c for c in raw.columns if c not in names and c != CORRUPT]
    cleaned = raw.select(*extra, F.col(CORRUPT),
                         *[F.when(~F.col(n).isin(*NULL_TOKENS), F.col(n)).alias(n) for n in names])
    bad_whole = F.greatest(*[not_matching(F.col(c), WHOLE_NUMBER, "bigint") for c in WHOLE_FIELDS])
    bad_decimal = F.greatest(*[not_matching(F.col(c), DECIMAL_NUMBER, "double") for c in DECIMAL_FIELDS])
    reason = (F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record"))
              .when(bad_whole, F.lit("duration or votes is not a whole number"))
              .when(bad_decimal,
                    F.lit("avg_vote, metascore or a review count is not a decimal number")))
    judged = cleaned.select("*", reason.alias("reason"))
    typed = [F.when(F.col("reason").isNull(), F.col(n).try_cast(kind)).alias(n)
             for n, kind in MOVIES_FIELDS]
    return judged.select(*extra, "reason", F.col(CORRUPT).alias("record"), *typed)
