"""Find toxic words in texts with a linear-chain conditional random field."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most labelled documents that a model is fitted on.
SAMPLE_DOCUMENTS = 4000
# A feature marks words as toxic if toxic documents are MIN_TOXIC_SHARE of those that hold it, and if
# they are so many that chance would hardly pick only toxic ones. This takes few of them where toxic
# documents are rare, so that insults of a small language count; more than MIN_TOXIC_DOCUMENTS and
# MIN_TOXIC_PART of all toxic documents are never asked for.
CHANCE = 3e-5
MIN_TOXIC_DOCUMENTS = 8
MIN_TOXIC_PART = 0.015
MIN_TOXIC_SHARE = 0.9
# The fit sees pieces of so many words: all that hold a toxic one, and at most so many from clean documents.
WINDOW = 32
CLEAN_WINDOWS = 4000
STEPS = 60
REMEMBERED_WORDS = 200_000
# Texts of so many characters together are scored at once, however large a batch is.
SCORED_CHARACTERS = 1_000_000
LIMIT = 12.0
_WORD = re.compile(r"[^\W_]+")
SPANS = "array<struct<start: int, end: int>>"


def features(word: str) -> tuple[str, ...]:
    """What the model sees of a word: the whole word and its beginnings, all in lower case."""
    word = word.lower()
    return (f"{word}.", *(word[:n] for n in (4, 5, 6) if len(word) >= n))


def toxic_features(words: list[list[str]], toxic: list[int]) -> set[str]:
    """Features that occur in toxic documents nearly alone: with them, document labels become token labels."""
    held, bad = Counter(), Counter()
    for doc, label in zip(words, toxic, strict=True):
        own = {f for w in set(doc) for f in features(w)}
        held.update(own)
        if label:
            bad.update(own)
    least = max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_PART * sum(toxic))
    if 0 < sum(toxic) < len(toxic):
        least = min(least, np.log(CHANCE) / np.log(sum(toxic) / len(toxic)))
    marks = {f for f, n in bad.items() if n >= least and n >= MIN_TOXIC_SHARE * held[f]}
    # Copies of one toxic document repeat its other words too, but always after the same word.
    before: dict[str, set[str]] = {f: set() for f in marks}
    for doc, label in zip(words, toxic, strict=True):
        if label:
            for last, word in zip(["", *doc], doc, strict=False):
                for f in marks.intersection(features(word)):
                    before[f].add(last)
    return {f for f in marks if len(before[f]) >= least}


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences at once: log odds that each token is toxic.

    ``scores`` holds the sequences one after another, as log odds of the tokens by themselves, and
    ``moves[a, b]`` is the score of going from state a to state b. Only the difference of the two
    states is carried along, so nothing overflows however long a text is.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = scores.astype(np.float64), np.zeros(len(scores))
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        before = forward[at - 1]
        forward[at] += (np.logaddexp(before + moves[1, 1], moves[0, 1]) - np.logaddexp(before + moves[1, 0], moves[0, 0]))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        after = backward[at] + scores[at]
        backward[at - 1] = np.logaddexp(after + moves[1, 1], moves[1, 0]) - np.logaddexp(after + moves[0, 1], moves[0, 0])
    return forward + backward


@dataclass
class ToxicTagger:
    """A fitted model: weights of features and moves, and the line from token to document scores."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def token_score(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            score = self.known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        return score

    def strongest(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each text the log odds of its most toxic token, within ``LIMIT``, and the places of the likely ones."""
        top, places = np.full(len(texts), -LIMIT), [np.empty(0, np.int64)] * len(texts)
        # Texts of like length go together, as the work on a group takes a step for each word of its longest.
        order = sorted(range(len(texts)), key=lambda k: len(texts[k]))
        group = np.cumsum([len(texts[k]) for k in order]) // SCORED_CHARACTERS
        for part in np.split(np.array(order, np.int64), np.flatnonzero(np.diff(group)) + 1):
            top[part], own = self._strongest([texts[k] for k in part])
            for k, x in zip(part, own, strict=True):
                places[k] = x
        return top, places

    def _strongest(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        found = [[self.token_score(w) for w in _WORD.findall(x)] for x in texts]
        lengths = np.array([len(x) for x in found], dtype=np.int64)
        odds = marginals(np.concatenate([np.empty(0), *map(np.asarray, found)]), lengths, self.moves)
        each = np.split(odds, np.cumsum(lengths)[:-1]) if len(texts) else []
        top = np.array([x.max(initial=-LIMIT) for x in each])
        return np.clip(top, -LIMIT, LIMIT), [np.flatnonzero(x >= 0) for x in each]

    def judge(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Document scores from 0 to 1 and the character offsets of toxic spans."""
        top, places = self.strongest(texts)
        spans = []
        for text, own in zip(texts, places, strict=True):
            merged: list[tuple[int, int]] = []
            if len(own):
                words, last = [m.span() for m in _WORD.finditer(text)], -2
                for k in own:
                    if k == last + 1:
                        merged[-1] = (merged[-1][0], words[k][1])
                    else:
                        merged.append(words[k])
                    last = k
            spans.append(merged)
        return 1 / (1 + np.exp(-(self.slope * top + self.offset))), spans


def fit_tagger(texts: list[str], toxic: list[int]) -> ToxicTagger:
    """Fit on labelled documents. Without any toxic one the model finds nothing toxic.

    Of the clean documents at most ``CLEAN_WINDOWS`` pieces of ``WINDOW`` words are used for the token
    weights, drawn from all of them by a hash of their words.
    """
    same: dict[str, str] = {}  # one copy of each word keeps the sample small in memory
    words = [[same.setdefault(w, w) for w in _WORD.findall(x)] for x in texts]
    marks = toxic_features(words, toxic)
    labelled = []
    for doc, label in zip(words, toxic, strict=True):
        for k in range(0, len(doc) if label else 0, WINDOW):
            part = doc[k:k + WINDOW]
            tags = [not marks.isdisjoint(features(w)) for w in part]
            if any(tags):
                labelled.append((part, tags))
    if not labelled:
        return ToxicTagger({}, -20.0, np.zeros((2, 2)))
    clean = (doc[k:k + WINDOW] for doc, label in zip(words, toxic, strict=True) if not label for k in range(0, len(doc), WINDOW))
    plain = heapq.nsmallest(CLEAN_WINDOWS, clean, key=lambda part: xxhash.xxh64_intdigest(" ".join(part).encode("utf-8", "replace")))
    windows = labelled + [(part, [False] * len(part)) for part in plain]
    ids: dict[str, int] = {}
    rows, columns, n = [], [], 0
    for part, _ in windows:
        for w in part:
            for f in features(w):
                rows.append(n)
                columns.append(ids.setdefault(f, len(ids)))
            n += 1
    rows, columns = np.array(rows), np.array(columns)
    lengths = np.array([len(p) for p, _ in windows])
    tags = np.concatenate([t for _, t in windows]).astype(np.float64)
    inner = np.ones(n, bool)
    inner[np.cumsum(lengths) - lengths] = False  # tokens with one before them in their window
    later = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[later - 1].astype(int), tags[later].astype(int)), 1)
    # Transition scores relative to what independent tokens would show; token weights are fitted around them.
    share = np.array([1 - tags.mean(), tags.mean()])
    moves = np.log((seen + 1) / (seen.sum(1, keepdims=True) + 2)) - np.log(share)
    moves -= moves[0, 0]
    weights, momentum, spread = np.zeros(len(ids) + 1), np.zeros(len(ids) + 1), np.zeros(len(ids) + 1)
    weights[-1] = np.log(share[1] / share[0])
    for step in range(1, STEPS + 1):
        scores = weights[-1] + np.bincount(rows, weights[columns], n)
        # The likelihood's slope: expected minus labelled toxic tokens of each feature.
        excess = 1 / (1 + np.exp(-np.clip(marginals(scores, lengths, moves), -50, 50))) - tags
        slope = np.append(np.bincount(columns, excess[rows], len(ids)), excess.sum()) + 0.1 * weights
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.2 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    kept = {f: float(weights[k]) for f, k in ids.items() if abs(weights[k]) > 1e-3}
    tagger = ToxicTagger(kept, float(weights[-1]), moves)
    top, _ = tagger.strongest(texts)
    tagger.slope, tagger.offset = _fit_line(top, np.array(toxic, dtype=np.float64))
    return tagger


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, lightly held back."""
    design, line = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ line))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        line -= np.linalg.solve(curve, design.T @ (p - y) + 0.1 * line)
    return float(line[0]), float(line[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicTagger:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0); rows without either are left out. Only texts
    and this label are used. Token weights come from all pieces with toxic words and from at most
    ``CLEAN_WINDOWS`` pieces drawn over all clean documents.
    """
    chosen = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").limit(2 * sample)
    rows = sorted((r["doc_id"], r["text"], int(r["toxic"])) for r in rows.collect())
    return fit_tagger([r[1] for r in rows], [r[2] for r in rows])


def score_toxicity(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (character offsets) from the whole ``text``.

    A null or empty text has the lowest score and no spans. Columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(f"score double, spans {SPANS}")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, spans = model.value.judge([x or "" for x in batch])
            yield pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b} for a, b in x] for x in spans]})

    return (docs.withColumn("__judged", judged(F.col("text")))
            .withColumns({"toxicity": F.col("__judged.score"), "toxic_spans": F.col("__judged.spans")}).drop("__judged"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
