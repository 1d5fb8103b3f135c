"""Find benchmark items in documents, whole or with their passages reordered."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import windows

# A tile is a run of at least so many equal words.
TILE_WORDS = 5
# Share of an item's words that tiles have to cover.
MIN_COVERAGE = 0.5
# Benchmark text that is sent to all tasks at once; a larger benchmark goes in several passes.
BLOCK_CHARS = 16_000_000
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the text's lower-cased words; punctuation and white space don't count."""
    found = _WORD.findall((text or "").lower())
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in found), np.uint64, len(found))


def tile(item: np.ndarray, doc: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: matches (start in item, start in doc, words) that don't overlap.

    The longest match between unmarked words is marked first, then the next; what others leave of a
    match counts as a shorter one. For a search length, Karp-Rabin hashes of all unmarked runs find the
    equal ones. The length starts at the longest possible and halves until ``least``.
    """
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    tiles: list[tuple[int, int, int]] = []
    length = 2 * max(least, len(item))
    while length > least and free_item.any():
        length = max(least, length // 2)
        matches = [(-n, start, at) for start, at in _match_starts(item, doc, free_item, free_doc, length)
                   if (n := _equal_words(item, doc, free_item, free_doc, start, at)) >= length]
        heapq.heapify(matches)
        while matches:
            n, start, at = heapq.heappop(matches)
            free = free_item[start:start - n] & free_doc[at:at - n]
            if free.all():
                free_item[start:start - n] = free_doc[at:at - n] = False
                tiles.append((start, at, -n))
            elif free.any():
                borders = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]]))).tolist()
                for left, right in zip(borders[::2], borders[1::2], strict=True):
                    if right - left >= length:
                        heapq.heappush(matches, (left - right, start + left, at + left))
    return tiles


def _match_starts(item, doc, free_item, free_doc, length: int) -> Iterator[tuple[int, int]]:
    """Where in both texts equal unmarked runs of at least ``length`` words begin.

    Runs inside a longer one aren't listed, so texts that repeat a word give few.
    """
    open_item, open_doc = (_open_starts(free, length) for free in (free_item, free_doc))
    if not len(open_item) or not len(open_doc):
        return
    runs, hashed = windows(item, length)[open_item], windows(doc, length)[open_doc]
    order = np.argsort(runs, kind="stable")
    runs, open_item = runs[order], open_item[order]
    hits = np.flatnonzero(np.isin(hashed, runs))
    step = max(1, 1_000_000 // len(runs))  # bounds the pairs held at a time
    for k in range(0, len(hits), step):
        part = hits[k:k + step]
        first, last = (np.searchsorted(runs, hashed[part], side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(open_doc[part], n)
        start = open_item[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
        inner = (start > 0) & (at > 0) & (item[start - 1] == doc[at - 1]) & free_item[start - 1] & free_doc[at - 1]
        yield from zip(start[~inner].tolist(), at[~inner].tolist(), strict=True)


def _open_starts(free: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` unmarked words start."""
    if len(free) < length:
        return np.empty(0, np.int64)
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[:-length])


def _equal_words(item, doc, free_item, free_doc, start: int, at: int) -> int:
    n = min(len(item) - start, len(doc) - at)
    same = (item[start:start + n] == doc[at:at + n]) & free_item[start:start + n] & free_doc[at:at + n]
    return n if same.all() else int(np.argmin(same))


class Benchmark:
    """A block of benchmark items with the hashes of all their runs of ``TILE_WORDS`` words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, w) for i, w in ((i, words_of(text)) for i, text in items) if len(w)]
        seeds, owners = [], []
        for k, (_, words) in enumerate(self.items):
            runs = np.unique(windows(words, min(TILE_WORDS, len(words))))
            seeds.append(runs)
            owners.append(np.full(len(runs), k))
        seeds = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], np.concatenate([np.empty(0, np.int64), *owners])[order]
        self.lengths = sorted({min(TILE_WORDS, len(w)) for _, w in self.items})

    def found_in(self, text: str | None, min_coverage: float) -> Iterator[tuple[int, int, float]]:
        """Items that the text holds: id, number of tiles, covered share of the item's words."""
        doc = words_of(text)
        near: set[int] = set()
        for length in self.lengths:
            runs = windows(doc, length)
            if len(runs):
                runs = np.unique(runs)
                first, last = (np.searchsorted(self.seeds, runs, side) for side in ("left", "right"))
                for a, b in zip(first[last > first], last[last > first], strict=True):
                    near.update(self.owners[a:b].tolist())
        for k in sorted(near):
            item, words = self.items[k]
            tiles = tile(words, doc, min(TILE_WORDS, len(words)))
            covered = sum(n for _, _, n in tiles) / len(words)
            if covered >= min_coverage:
                yield item, len(tiles), covered


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each document and benchmark item whose words tiles cover by ``min_coverage``.

    Columns: ``doc_id``, ``item_id``, ``n_tiles``, ``coverage``. Lower case letters and digits are
    compared; an item shorter than a tile must occur whole. Null, empty or wordless texts and items
    match nothing; repeated rows are each compared and the equal results merged.

    Documents stay where they are. Items are dealt into blocks of about ``block_chars`` characters,
    and each block visits all documents, so memory is bounded for a benchmark of any size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null and item_id is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_chars) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(Benchmark([(r["item_id"], r["text"]) for r in rows]))

        def compare(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                        for hit in sent.value.found_in(text, min_coverage)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "n_tiles", "coverage"])

        part = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
            compare, "doc_id bigint, item_id bigint, n_tiles int, coverage double")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max_by("n_tiles", "coverage").alias("n_tiles"), F.max("coverage").alias("coverage"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item, number of tiles and coverage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
