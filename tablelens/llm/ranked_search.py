"""Rank all documents for each of a set of query texts.

Documents are reduced once to the query terms they hold. Inside each task, every document gets a
bitmap of the terms of an item that it holds. Documents with the same bitmap share one upper bound of
their score; groups are scored from the highest bound down, until no other group can reach the best
ones found. Each task hands on its best documents, and Spark merges them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.session import materialize

TOP = 20
# Text of query items that is sent to all tasks at once; more items go in several passes.
BLOCK_CHARS = 4_000_000
# Documents that are grouped together; their bitmaps are held in memory.
DOCS_TOGETHER = 8192
# Bits of a bitmap word that are used, so that it stays a positive number.
_BITS = 62
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    """Runs of letters, digits and all characters beyond ASCII, with only A-Z lower-cased."""
    # On bytes, lower() changes only A-Z.
    return _TERM.findall((text or "").encode().lower().decode())


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(n_terms: int, documents: int, all_terms: int) -> int:
    """100 for a document of average length, from 75 for a short one upwards."""
    return 100 - 25 + 25 * n_terms * documents // all_terms


def _held_terms(docs: DataFrame, terms: dict[str, int]) -> DataFrame:
    """Each document's length in terms, and the query terms it holds with their counts."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, held, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text)
                found = np.fromiter(map(sent.value.get, words, repeat(-1)), np.int32, len(words))
                own, n = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                held.append(own)
                counts.append(n)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "terms": held, "counts": counts})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        count, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>")


class _Block:
    """Some documents with the score that each query term adds to them."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, terms: list, counts: list, weights: np.ndarray):
        self.ids = ids
        doc = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, n = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (terms, counts))
        order = np.lexsort((doc, term))
        self.doc, self.term = doc[order], term[order]
        self.adds = (weights[term] * (1_000_000_000 * n // (1000 * n + 12 * factors[doc])))[order]
        self.starts = np.searchsorted(self.term, np.arange(len(weights) + 1))

    def best(self, item: list[tuple[int, int]], top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents among which are the ``top`` best ones with at least ``floor``."""
        held = [(self.starts[t], self.starts[t + 1], times) for t, times in item if self.starts[t] < self.starts[t + 1]]
        bounds = [int(self.adds[a:b].max()) * times for a, b, times in held]
        group, most = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for first in range(0, len(held), _BITS):
            # One bit for each term; longer items refine the groups of their first terms.
            bitmap = np.zeros(len(self.ids), np.int64)
            part = held[first:first + _BITS]
            for bit, (a, b, _) in enumerate(part):
                bitmap[self.doc[a:b]] |= 1 << bit
            masks, place = np.unique(bitmap, return_inverse=True)
            bits = (masks[:, None] >> np.arange(len(part))) & 1
            pairs, group = np.unique(group * len(masks) + place, return_inverse=True)
            most = most[pairs // len(masks)] + (bits @ np.array(bounds[first:first + _BITS], np.int64))[pairs % len(masks)]
        by_group = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(most)))
        scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []
        ranked = np.argsort(-most, kind="stable")
        for k, g in enumerate(ranked):
            if most[g] < max(floor, 1):
                break
            waiting.append(by_group[ends[g - 1] if g else 0:ends[g]])
            if sum(map(len, waiting)) < top and k + 1 < len(ranked):
                continue
            found = np.sort(np.concatenate(waiting))
            waiting = []
            scores, ids = np.append(scores, self._score(found, held)), np.append(ids, self.ids[found])
            if len(scores) >= top:
                floor = max(floor, int(np.partition(scores, -top)[-top]))
        if waiting:
            found = np.sort(np.concatenate(waiting))
            scores, ids = np.append(scores, self._score(found, held)), np.append(ids, self.ids[found])
        return scores, ids

    def _score(self, docs: np.ndarray, held: list[tuple[int, int, int]]) -> np.ndarray:
        scores = np.zeros(len(docs), np.int64)
        for a, b, times in held:
            at = np.minimum(a + np.searchsorted(self.doc[a:b], docs), b - 1)
            scores += np.where(self.doc[at] == docs, self.adds[at] * times, 0)
        return scores


def _keep_best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term adds more to a document's score the rarer it is, the more often the document holds it and
    the shorter the document is; terms that an item repeats count as often. Documents that share no
    term with an item aren't listed, equal scores rank by ``doc_id``. Rows of one ``item_id`` form one
    item with the terms of all their distinct texts. Null and empty texts hold no terms. Documents without
    an id count in the statistics but aren't listed; repeated rows are listed each.

    All documents are searched for every item. Items are dealt into blocks of about ``block_chars``
    characters, and each block visits the documents once, so memory is bounded for any number of items.
    """
    spark = docs.sparkSession
    texts = items.where("text is not null").groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_chars) or 1
    best = None
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(docs, [(r["item_id"], Counter(terms_of(r["text"]))) for r in rows], top)
        best = found if best is None else best.unionByName(found)
    kind = items.schema["item_id"].dataType.simpleString()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item_id").cast(kind), "rank", "doc_id", "score")


def _search_block(docs: DataFrame, items: list[tuple[object, Counter[str]]], top: int) -> DataFrame:
    spark = docs.sparkSession
    listed = sorted({term for _, terms in items for term in terms})
    numbers = dict(zip(listed, range(len(listed)), strict=True))
    held = materialize(_held_terms(docs, numbers), "held-terms")
    documents, all_terms = held.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    holding = {r["term"]: r["count"] for r in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([term_weight(documents, holding.get(k, 0)) for k in range(len(listed))], np.int64)
    sent = spark.sparkContext.broadcast((weights, [[(numbers[t], n) for t, n in terms.items()] for _, terms in items]))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, wanted = sent.value
        empty = np.empty(0, np.int64)
        best = [(empty, empty)] * len(wanted)
        for batch in batches:
            for first in range(0, len(batch), DOCS_TOGETHER):
                part = batch.iloc[first:first + DOCS_TOGETHER]
                factors = np.array([length_factor(n, documents, all_terms) for n in part["size"].tolist()], np.int64)
                docs = _Block(part["doc_id"].to_numpy(), factors, part["terms"].tolist(), part["counts"].tolist(), weights)
                for k, item in enumerate(wanted):
                    scores, ids = best[k]
                    found = docs.best(item, top, int(scores[-1]) if len(scores) == top else 1)
                    best[k] = _keep_best(np.append(scores, found[0]), np.append(ids, found[1]), top)
        for k, (scores, ids) in enumerate(best):
            if len(scores):
                yield pd.DataFrame({"item": k, "doc_id": ids, "score": scores})

    found = held.where("size > 0 and doc_id is not null").mapInPandas(rank, "item int, doc_id bigint, score bigint")
    names = spark.createDataFrame([(k, None if i is None else str(i)) for k, (i, _) in enumerate(items)], "item int, item_id string")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return search(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


# The same ranking as one DuckDB statement.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
  FROM documents),
wanted AS (
  SELECT item_id, term, count(*) AS times
  FROM (SELECT item_id, unnest(regexp_extract_all(
                 translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT DISTINCT item_id, text FROM benchmark))
  GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM sizes),
held AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM wanted) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM held, totals GROUP BY term),
scored AS (
  SELECT item_id, doc_id,
         sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))))::BIGINT AS score
  FROM wanted JOIN held USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""
