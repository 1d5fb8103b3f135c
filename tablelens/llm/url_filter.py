"""Judge URLs by host and path rules with an exact cascade of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize

# (host and path, verdict): a rule covers its host with all subdomains, from its path on.
RULES = (("net/", "block"), ("example.net/en/", "allow"),
         ("example.com/de/", "block"), ("org/fr/", "allow"))
BITS_PER_KEY = 10
HASHES = 4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ://, up to the path, with A-Z lower-cased; empty if null or without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a ? or #; empty if null or without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Every rule text that could cover the URL: host suffixes joined to path prefixes.

    Only suffixes of as many labels and prefixes as long as some rule has can match, so the number of
    keys for each URL depends on the rules alone, however long its host is.
    """
    dots = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit("")))
    suffixes = F.array_compact(F.array(*[F.when(dots >= n - 1, F.substring_index(host, ".", -n)) for n in label_counts]))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(
        lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + k), key), F.lit(size)) for k in range(HASHES)]


def _might_contain(words: list[int], key: Column, level: int, size: int) -> Column:
    # One foldable text literal instead of a literal for each word keeps large filters cheap to plan.
    filled = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    hit = F.lit(True)
    for bit in _bits(key, level, size):
        hit &= F.getbit(F.get(filled, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1
    return hit


def _bits_for(error_rate: float) -> float:
    return max(BITS_PER_KEY, -HASHES / math.log1p(-min(error_rate, 0.5) ** (1 / HASHES)))


class BloomCascade:
    """Exact membership of a list's keys within a known universe of keys.

    Level 0 encodes the listed keys, level 1 the unlisted keys of the universe that level 0 lets
    through, level 2 the listed keys that level 1 lets through, and so on until no error is left.
    A key belongs to the list if the first level that refuses it is an odd one.

    Level 0 is dense enough to let through about as many unlisted keys as there are listed ones, so
    all levels together grow with the list and only with the logarithm of the universe.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: float | None = None):
        """``listed`` and ``universe`` hold distinct ``key`` strings. The filters become literals of
        a plan, so the list itself has to be small enough for that: about a million keys.
        ``bits_per_key`` sets the size of every level; by default it follows from the counts."""
        self.levels: list[tuple[list[int], int]] = []
        inside = listed.join(universe, "key", "left_semi")
        outside = universe.join(listed, "key", "left_anti")
        while n := inside.count():
            level = len(self.levels)
            per_key = bits_per_key or (_bits_for(n / max(1, outside.count())) if level == 0 else BITS_PER_KEY)
            size = 64 * math.ceil(n * per_key / 64)
            rows = (inside.select(F.explode(F.array(*_bits(F.col("key"), level, size))).alias("bit"))
                    .groupBy((F.col("bit") / 64).cast("int").alias("word"))
                    .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect())
            words = [0] * (size // 64)
            for row in rows:
                words[row["word"]] = row["bits"]
            self.levels.append((words, size))
            passed = outside.where(_might_contain(words, F.col("key"), level, size))
            inside, outside = passed, inside

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            words, size = self.levels[level]
            answer = F.when(_might_contain(words, key, level, size), answer).otherwise(level % 2 == 1)
        return answer


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               bits_per_key: float | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    The longest rule that covers a URL decides; without one the rule is null and the URL, being on
    no list, is allowed. The universe is the distinct candidate keys of all URLs, so filtering the
    pages themselves needs no join and no shuffle, and the answer has no false positives.
    Columns of ``pages`` named like the added ones are replaced.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule, _ in rules})
    labels = sorted({rule[:rule.index("/")].count(".") + 1 for rule, _ in rules})
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    hosts = judged.select("host", F.substring("path", 1, max(lengths)).alias("path")).distinct()
    universe = hosts.select(F.explode(candidate_keys(F.col("host"), F.col("path"), labels, lengths)).alias("key")).distinct()
    universe = materialize(universe, "url-keys")
    keys = candidate_keys(F.col("host"), F.col("path"), labels, lengths)
    found = {}
    for verdict in ("block", "allow"):
        listed = spark.createDataFrame([(rule,) for rule, v in rules if v == verdict], "key string")
        cascade = BloomCascade(listed.distinct(), universe, bits_per_key)
        found[verdict] = F.filter(keys, cascade.contains)
    longest = lambda a: F.array_max(F.transform(a, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))
    block, allow = longest(found["block"]), longest(found["allow"])
    judged = judged.withColumns({"__block": block, "__allow": allow})
    blocked = F.col("__block").isNotNull() & (F.col("__allow").isNull() | (F.col("__block.n") > F.col("__allow.n")))
    return judged.withColumns({
        "rule": F.when(blocked, F.col("__block.rule")).otherwise(F.col("__allow.rule")),
        "verdict": F.when(blocked, "block").otherwise("allow")}).drop("__block", "__allow")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


# The same verdicts as one DuckDB statement.
URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
  FROM pages),
best AS (
  SELECT p.page_id, p.host, p.path,
         max(struct_pack(n := length(r.host || r.path), rule := r.host || r.path, v := r.verdict)) AS b
  FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY p.page_id, p.host, p.path)
SELECT page_id, host, path, b.rule AS rule, coalesce(b.v, 'allow') AS verdict FROM best
"""
