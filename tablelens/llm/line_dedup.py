"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_ASCII_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Stands for a missing document id: below every real one.
_NO_ID = -(2 ** 63)


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(_ASCII_SPACE))


def _line_key(line: Column) -> Column:
    # In ASCII text, lower() changes A-Z alone and is many times faster than translate().
    text = _trimmed(line)
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` cleaned of shared lines, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased.
    A key of at least ``min_chars`` code points that occurs in ``min_documents`` distinct
    documents or more stays only in the document with the largest ``doc_id``; every other
    document loses all lines with that key. The other lines keep their order and exact text.

    A null or empty text is one empty line and becomes an empty text. Rows that share a
    ``doc_id`` count as one document and are each cleaned; rows without an id count as one
    document below all others. Other columns pass through unchanged.

    Lines travel as two 64-bit hashes. Counting distinct documents combines on the map side,
    so a line that a third of all documents hold reaches its reducer as one row for each task.
    """
    source = docs.withColumns({
        "__id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)),
        "__lines": F.split(F.coalesce("text", F.lit("")), "\n", -1),
        "__text": F.xxhash64("text")})
    key = _line_key(F.col("line"))
    lines = (source.select("__id", "__text", F.posexplode("__lines").alias("at", "line"))
             .where(F.length(_trimmed(F.col("line"))) >= min_chars)
             .select("__id", "__text", "at", F.xxhash64(key).alias("h1"),
                     F.xxhash64(F.lit(1), key).alias("h2")))
    shared = (lines.groupBy("h1", "h2")
              .agg(F.count_distinct("__id").alias("n"), F.max("__id").alias("keeper"))
              .where(F.col("n") >= min_documents).drop("n"))
    # Read back from files, it joins without an aggregate in between, so Spark can split hot lines.
    shared = materialize(shared, "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).where(F.col("__id") != F.col("keeper"))
               .groupBy("__id", "__text").agg(F.collect_set("at").alias("__drop")))
    every = F.sequence(F.lit(0), F.size("__lines") - 1)
    kept = F.array_except(every, F.coalesce("__drop", F.array().cast("array<int>")))
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (source.join(dropped, ["__id", "__text"], "left").withColumn("__kept", kept)
            .select(*[F.col(f"`{c}`") for c in rest],
                    F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n").alias("text"),
                    F.size("__lines").cast("bigint").alias("n_lines"),
                    (F.size("__lines") - F.size("__kept")).cast("bigint").alias("n_dropped")))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of lines, how many shared lines it loses, and the SHA-256
    of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same report as one DuckDB statement.
SHARED_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(l, 1) AS line_no, unnest(l) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone
  FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
