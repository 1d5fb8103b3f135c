"""Link documents whose word shingles overlap, through trees of count vectors."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.words import shingle_set
from tablelens.session import materialize

# Two documents link if 100 * shared shingles >= SIMILARITY * shingles of either.
SIMILARITY = 75
# Coordinates of a document's point: shingles are hashed into so many groups and counted.
GROUPS = 256
# Cells: least hashes, ROWS at a time, BANDS times. A linked pair shares none of them with
# probability (1 - 0.75 ** ROWS) ** BANDS, about 6e-9.
BANDS, ROWS = 50, 4
LEAF = 16
# Documents of a cell that one task compares with as many others; larger cells are cut.
CHUNK = 2000
# Documents that one tree holds when each looks for its nearest earlier one.
FAMILY = 500
# Ids that are sent to all tasks to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_FACTORS = (np.random.default_rng(1).integers(0, 2 ** 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))
SKETCH = "h1 bigint, h2 bigint, n int, counts array<int>, cells array<bigint>"


def _least_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """Cell numbers of each non-empty set, as rows."""
    out, k = np.empty((len(sets), BANDS * ROWS), np.uint32), 0
    while k < len(sets):
        end, total = k, 0
        while end < len(sets) and (end == k or total + len(sets[end]) <= 100_000):  # fits a core's cache
            total += len(sets[end])
            end += 1
        values = (np.concatenate(sets[k:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[k:end - 1])])
        for j, factor in enumerate(_FACTORS):
            out[k:end, j] = np.minimum.reduceat(values * factor, starts)
        k = end
    cells = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for row in range(ROWS):
        cells = (cells ^ out[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        cells ^= cells >> np.uint64(29)
    return cells.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, a digest of its shingle set (``h1``, ``h2``), the set's size ``n``, its
    ``counts`` by group and its ``cells``."""
    @F.pandas_udf(SKETCH)
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(x) for x in batch]
            full = [k for k, s in enumerate(sets) if len(s)]
            cells = [np.empty(0, np.int64)] * len(sets)
            for k, own in zip(full, _least_hashes([sets[k] for k in full]), strict=True):
                cells[k] = own
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pd.DataFrame({
                "h1": [int.from_bytes(d[:8], "little", signed=True) for d in digests],
                "h2": [int.from_bytes(d[8:], "little", signed=True) for d in digests],
                "n": [len(s) for s in sets],
                "counts": [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32) for s in sets],
                "cells": cells})

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


class CountTree:
    """R-tree over points of group counts. A node knows the largest count of each group below it.

    Two documents share at most the sum over groups of their smaller counts; with the node's largest
    counts that bounds the overlap with everything below the node.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray | None = None):
        self.rows = np.arange(len(points)) if rows is None else rows
        own = points[self.rows]
        self.top, self.least, self.children = own.max(0), sizes[self.rows].min(), []
        if len(self.rows) > LEAF:
            order = self.rows[np.argsort(own[:, np.argmax(own.std(0))], kind="stable")]
            self.children = [CountTree(points, sizes, half) for half in np.array_split(order, 2)]

    @staticmethod
    def may_link(overlap, size, other) -> np.ndarray:
        """Whether so many shared shingles are enough for two sets of these sizes."""
        return (100 + SIMILARITY) * overlap >= SIMILARITY * (size + other)

    def search(self, points: np.ndarray, sizes: np.ndarray, queries: np.ndarray,
               query_sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``queries`` and of ``points``, pair by pair, that may link, and the most they can share."""
        waiting = [(self, np.arange(len(queries)))]
        while waiting:
            node, near = waiting.pop()
            if len(queries) > LEAF:
                near = near[self.may_link(np.minimum(queries[near], node.top).sum(1), query_sizes[near], node.least)]
            if node.children:
                waiting += [(child, near) for child in node.children if len(near)]
                continue
            overlap = np.minimum(queries[near][:, None], points[node.rows]).sum(2)
            hits, rows = np.nonzero(self.may_link(overlap, query_sizes[near][:, None], sizes[node.rows]))
            yield near[hits], node.rows[rows], overlap[hits, rows]


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each key's rows, whole; rows come sorted by ``keys``."""
    rest: pd.DataFrame | None = None
    for batch in itertools.chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or rows.empty:
            continue
        values = rows[keys].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(1), [batch is None]]))
        if len(starts) > 1:  # the last group may go on in the next batch
            whole = rows.iloc[:starts[-1]]
            columns = {name: np.stack(whole[name]) if name == "counts" else whole[name].to_numpy() for name in whole}
            for start, end in itertools.pairwise(starts):
                yield {name: column[start:end] for name, column in columns.items()}
        rest = rows.iloc[starts[-1]:]


def _id_pairs(found: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Rows of two ids as pairs, the larger one first, in batches."""
    held, size = [], 0
    for pairs in itertools.chain(found, [None]):
        if pairs is not None:
            held.append(pairs)
            size += len(pairs)
        if size > 100_000 or size and pairs is None:
            both = np.concatenate(held)
            yield pd.DataFrame({"a": both.max(1), "b": both.min(1)}).drop_duplicates()
            held, size = [], 0


def _nearest_earlier(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each document of a family the one with a smaller id whose counts allow the most overlap."""
    def found() -> Iterator[np.ndarray]:
        for rows in _groups(batches, ["low", "chunk"]):
            counts, n, ids = rows["counts"], rows["n"].astype(np.int64), rows["doc_id"]
            near = [np.stack(x, 1) for x in CountTree(counts, n).search(counts, n, counts, n)]
            a, b, overlap = np.concatenate(near).T
            earlier = ids[b] < ids[a]
            a, b, overlap = a[earlier], b[earlier], overlap[earlier]
            order = np.lexsort((ids[b], -overlap / (n[a] + n[b] - overlap), a))
            best = order[np.unique(a[order], return_index=True)[1]]
            yield np.stack([ids[a[best]], ids[b[best]]], 1)

    return _id_pairs(found())


def _search_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of documents of one cell, in different components, whose counts allow a link.

    Rows come sorted by cell and by the two chunks (``i``, ``j``) that are to be compared.
    """
    def found() -> Iterator[np.ndarray]:
        for rows in _groups(batches, ["cell", "i", "j"]):
            left, right = (np.flatnonzero(rows["chunk"] == rows[x][0]) for x in ("i", "j"))
            if not len(left) or not len(right):
                continue
            counts, n, ids, components = rows["counts"], rows["n"].astype(np.int64), rows["doc_id"], rows["component"]
            for a, b, _ in CountTree(counts[left], n[left]).search(counts[left], n[left], counts[right], n[right]):
                a, b = right[a], left[b]
                yield np.stack([ids[a], ids[b]], 1)[components[a] != components[b]]

    return _id_pairs(found())


def nearest_pairs(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each document in ``cells`` and its nearest earlier ones, by ``points``.

    A family is a document and all for which it is the smallest id (``low``) of a cell. Each family's
    points form trees, with that document in every one of them, so near copies hang together in as many
    pairs as there are documents. Pairs whose counts rule out a link don't come up.
    """
    members = cells.where("doc_id > low").select("doc_id", "low").distinct()
    families = members.groupBy("low").agg(F.ceil(F.count(F.lit(1)) / FAMILY).cast("int").alias("chunks"))
    placed = members.join(families, "low").select("doc_id", "low", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int").alias("chunk"))
    heads = families.select(F.col("low").alias("doc_id"), "low", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    return (placed.unionByName(heads).join(points, "doc_id").repartition("low", "chunk").sortWithinPartitions("low", "chunk")
            .mapInPandas(_nearest_earlier, "a bigint, b bigint").distinct())


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of ids whose whole texts do link."""
    pairs = materialize(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, other = None, None  # joined rows come sorted by b
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for k, (x, y) in enumerate(zip(batch["text_a"], batch["text_b"], strict=True)):
                if y is not last and y != last:
                    last, other = y, shingle_set(y)
                own = shingle_set(x)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                linked[k] = shared and 100 * shared >= SIMILARITY * (len(own) + len(other) - shared)
            yield batch.loc[linked, ["a", "b"]]

    return both.mapInPandas(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Components of documents that share most of their word shingles.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of five words; a shorter text is one run) and
    ``component_id``, the smallest doc_id reachable through links, itself included. A null, empty or
    wordless text has no shingles and no links. Rows that share a doc_id are one document with several
    texts; rows without one are listed with what they link to, if anything.

    Equal shingle sets are one node from the start. Documents meet in cells of equal least hashes, so
    only likely pairs ever do. R-trees of count vectors find the pairs among them that may link, and whole
    texts decide. First each document looks for its nearest earlier one, which joins most of a group of
    near copies in as many comparisons as it has members. Then the trees find, in each cell that still
    holds several components, all pairs between them. Large cells are cut into chunks that are compared
    two by two.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = materialize(sketch(docs), "sketches")
    known = rows.where("n > 0 and doc_id is not null")
    nodes = known.groupBy("h1", "h2").agg(F.min("doc_id").alias("node"))
    first = known.join(nodes.select("h1", "h2", F.col("node").alias("doc_id")), ["h1", "h2", "doc_id"], "left_semi")
    cells = first.select("doc_id", F.explode("cells").alias("cell"))
    several = cells.groupBy("cell").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = materialize(cells.join(several.select("cell", "low"), "cell").distinct(), "cells")
    points = first.select("doc_id", "n", "counts")
    links = materialize(_verified(nearest_pairs(shared, points), docs), "links")
    components = materialize(connected_components(links), "components")

    placed = (shared.drop("low").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("cell").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), F.count(F.lit(1)).alias("size"))
             .where("c1 < c2").select("cell", F.ceil(F.col("size") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    spread = (placed.join(mixed, "cell").withColumn("chunk", chunk)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .join(points, "doc_id")
              .select("cell", "doc_id", "component", "n", "counts", "chunk",
                      F.least("chunk", "with").alias("i"), F.greatest("chunk", "with").alias("j")))
    late = (spread.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
            .mapInPandas(_search_cells, "a bigint, b bigint").distinct())
    more = _verified(late, docs)
    known_links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known_links.unionByName(more))

    groups = nodes.join(components, "node", "left").select("h1", "h2", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, ["h1", "h2"], "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its number of shingles and the group of similar documents it is in."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
