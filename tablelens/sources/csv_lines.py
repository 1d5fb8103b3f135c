"""Parse raw CSV export lines into typed catalogue rows, quarantining malformed lines.

The dialect: fields split at commas; spaces right after a comma are skipped and nothing else
is trimmed. A field starting with a double quote is quoted: it ends at a quote followed by a
comma or the line end, and a doubled quote inside stands for one quote; any other quote in it,
or no closing quote, rejects the line. Quotes inside unquoted fields are ordinary characters.
After unquoting, the tokens in ``NULL_TOKENS`` are missing values. Line 1 of each file is the
header; empty or all-space lines are skipped.

Each line is judged by itself, so the parse is a pure per-row projection (regular expressions
evaluated in the JVM) with no shuffle, and the same function serves batch and stream ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.joins import DEFAULT_BROADCAST_LIMIT, attach_lookup
from tablelens.session import materialize
from tablelens.sources.catalogue import MOVIES_FIELDS

# Field texts read as missing values after unquoting.
NULL_TOKENS = ["", "NA", "N/A", "nan", "NaN", "null"]

EXPECTED_FIELDS = 22
WHOLE_FIELDS = ["duration", "votes"]
DECIMAL_FIELDS = ["avg_vote", "metascore", "reviews_from_users", "reviews_from_critics"]

# Possessive runs keep the matcher iterative on long quoted descriptions.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIRST_PLAIN = r'(?:[^",][^,]*)?'
_NEXT_PLAIN = r'(?:[^", ][^,]*)?'
# A well-formed line: fields separated by a comma and optional spaces.
_LINE = rf'^(?:{_QUOTED}|{_FIRST_PLAIN})(?:, *(?:{_QUOTED}|{_NEXT_PLAIN}))*+\z'
_FIRST_TOKEN = rf'^({_QUOTED}|[^,]*)'
# Each later field with the separator before it.
_NEXT_TOKEN = rf', *({_QUOTED}|[^,]*)'
WHOLE_NUMBER = r'^[+-]?[0-9]+\z'
DECIMAL_NUMBER = r'^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z'


def unquote(tok: Column) -> Column:
    inner = F.regexp_replace(F.substring(tok, 2, F.length(tok) - 2), '""', '"')
    text = F.when(tok.startswith('"'), inner).otherwise(tok)
    return F.when(~text.isin(*NULL_TOKENS), text)


def not_matching(c: Column, pattern: str, kind: str) -> Column:
    """True when a present field fails the pattern or does not fit the type."""
    return F.coalesce(c.isNotNull() & (~c.rlike(pattern) | c.try_cast(kind).isNull()),
                      F.lit(False))


def line_tokens(line: Column) -> Column:
    """The fields of a well-formed line, still quoted; NULL for any other line."""
    first = F.regexp_extract(line, _FIRST_TOKEN, 1)
    later = F.regexp_extract_all(F.substr(line, F.length(first) + 1), F.lit(_NEXT_TOKEN), 1)
    return F.when(line.rlike(_LINE), F.concat(F.array(first), later))


def is_blank(line: Column) -> Column:
    return line.rlike(r"^ *\z")


def split_with_headers(lines: DataFrame) -> DataFrame:
    """Every data line (``file_name``, ``line_no``, ``line``) with its unquoted ``fields`` and those of
    its file's line 1, the ``header``; NULL where quotes are misplaced or line 1 is missing.

    The headers, one row for each file, are written and measured first: small ones are broadcast, so
    that lines stay where they are and a large file isn't one key's worth of rows in one task.
    """
    fields = F.transform(line_tokens(F.col("line")), unquote)
    headers = materialize(lines.where(F.col("line_no") == 1).select("file_name", fields.alias("header"))
                          .dropDuplicates(["file_name"]), "headers")
    data = lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
    return attach_lookup(data.select("file_name", "line_no", "line", fields.alias("fields")), headers, ["file_name"],
                         broadcast_limit=DEFAULT_BROADCAST_LIMIT)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Judge every data line: columns file_name, line_no, line, reason (NULL when accepted)
    and the 22 typed catalogue fields (NULL when rejected). Header and blank lines are dropped."""
    return judge_lines(lines.where(F.col("line_no") != 1), ["file_name", "line_no"])


def judge_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``parse_lines`` for lines without their headers, identified by the columns ``keys``.

    The work is split into projections (tokens, unquoted fields, verdict, typed fields) so
    each stays small enough for whole-stage code generation.
    """
    data = lines.where(~is_blank(F.col("line")))
    staged = data.select(*keys, "line", F.col("line").rlike(_LINE).alias("__ok"),
                         line_tokens(F.col("line")).alias("__tok"))
    names = [name for name, _ in MOVIES_FIELDS]
    unquoted = staged.select(*keys, "line", "__ok",
                             F.size("__tok").alias("__n"),
                             *[unquote(F.get(F.col("__tok"), i)).alias(f"__f{i}")
                               for i in range(len(names))])
    field = {name: F.col(f"__f{i}") for i, name in enumerate(names)}
    bad_whole = F.greatest(*[not_matching(field[c], WHOLE_NUMBER, "bigint") for c in WHOLE_FIELDS])
    bad_decimal = F.greatest(*[not_matching(field[c], DECIMAL_NUMBER, "double") for c in DECIMAL_FIELDS])
    reason = (F.when(~F.col("__ok"), F.lit("misplaced or missing quote"))
              .when(F.col("__n") != EXPECTED_FIELDS,
                    F.concat(F.lit("expected 22 fields, found "), F.col("__n").cast("string")))
              .when(bad_whole, F.lit("duration or votes is not a whole number"))
              .when(bad_decimal,
                    F.lit("avg_vote, metascore or a review count is not a decimal number")))
    judged = unquoted.select("*", reason.alias("reason"))
    typed = [F.when(F.col("reason").isNull(), field[name].try_cast(kind)).alias(name)
             for name, kind in MOVIES_FIELDS]
    return judged.select(*keys, "line", "reason", *typed)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed catalogue rows of the accepted lines, keyed by (file_name, line_no)."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[name for name, _ in MOVIES_FIELDS])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines verbatim with the failed rule."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
