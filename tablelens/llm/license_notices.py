"""Find license notices in texts: an exact set-similarity join of notices with blocks of text.

A notice is found where a block holds at least ``MIN_CONTAINMENT`` of its distinct words. Words are
ordered by their frequency in the whole corpus, rarest first, so that few blocks share one of the
first words of a notice; only these are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_CONTAINMENT = 0.9
# Short phrases count only where their words follow each other.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Wordings of common licenses. The texts are the licenses' own.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the Software), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                 "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = "array<struct<label: string, phrase: boolean, first_word: int, words: int, containment: double>>"


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and all characters beyond ASCII, with only A-Z lower-cased."""
    # On bytes, lower() changes only A-Z.
    return _WORD.findall((text or "").encode().lower().decode())


class Notices:
    """Notices as sets of word ranks, and for each rank the notices that have it in their prefix."""

    def __init__(self, ranks: dict[str, int], phrases: Sequence[tuple[str, str]],
                 notices: Sequence[tuple[str, str]], containment: float):
        self.ranks = ranks
        self.entries = []
        self.by_prefix: dict[int, list[int]] = {}
        for label, text, phrase in [(*p, True) for p in phrases] + [(*n, False) for n in notices]:
            order = np.array([ranks[w] for w in words_of(text)])
            own = np.unique(order)
            # The least overlap; rounding mustn't ask for a word more.
            need = len(own) if phrase else math.ceil(containment * len(own) - 1e-9)
            # A block with enough of the words has at least one of the first (size - need + 1).
            for rank in own[:len(own) - need + 1].tolist():
                self.by_prefix.setdefault(rank, []).append(len(self.entries))
            self.entries.append((label, phrase, order, own, need))
        self.in_prefix = np.isin(np.arange(len(ranks)), list(self.by_prefix))

    def place(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the text has words of any notice, and their ranks."""
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int32, len(words))
        at = np.flatnonzero(ranks >= 0)
        return at, ranks[at]

    def find(self, words: list[str]) -> list[dict]:
        """All notices in a text, by their first word.

        The blocks of a notice are twice as long as it and overlap by half, so each passage of its
        length lies in one. Of neighbouring blocks that hold it, the better one counts.
        """
        at, ranks = self.place(words)
        hits = np.flatnonzero(self.in_prefix[ranks])
        blocks = {(k, at[hit] // len(self.entries[k][2]) - back)
                  for hit in hits.tolist() for k in self.by_prefix[ranks[hit]] for back in (0, 1)}
        found: dict[tuple[int, int], dict] = {}
        last: tuple[int, int] | None = None
        for k, block in sorted(blocks):
            label, phrase, order, own, need = self.entries[k]
            first, end = np.searchsorted(at, [block * len(order), (block + 2) * len(order)])
            if end - first < need:
                continue
            held = np.unique(ranks[first:end])
            common, in_notice, in_block = np.intersect1d(own, held, assume_unique=True, return_indices=True)
            # Words left behind the first common one, itself included, bound the overlap.
            if not len(common) or min(len(own) - in_notice[0], len(held) - in_block[0]) < need or len(common) < need:
                continue
            if phrase:
                for start in _runs(at[first:end], ranks[first:end], order):
                    found[k, start] = _match(label, True, start, len(order), 1.0)
                continue
            inside = at[first:end][np.isin(ranks[first:end], own)]
            match = _match(label, False, int(inside[0]), int(inside[-1] - inside[0]) + 1, len(common) / len(own))
            if last and last[0] == k and last[1] == block - 1:
                earlier = found.pop((k, last[1]))
                match = max(earlier, match, key=lambda m: m["containment"])
            found[k, int(block)] = match
            last = k, int(block)
        return sorted(found.values(), key=lambda m: (m["first_word"], m["label"], m["words"]))


def _match(label: str, phrase: bool, first: int, words: int, containment: float) -> dict:
    return {"label": label, "phrase": phrase, "first_word": first, "words": words, "containment": containment}


def _runs(at: np.ndarray, ranks: np.ndarray, order: np.ndarray) -> list[int]:
    """Starts of the places where the words of ``order`` stand one after the other."""
    n = len(at) - len(order) + 1
    same = at[len(order) - 1:] - at[:n] == len(order) - 1
    for k, rank in enumerate(order):
        same &= ranks[k:k + n] == rank
    return at[:n][same].tolist()


def find_notices(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                 notices: Sequence[tuple[str, str]] = NOTICES,
                 containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, an array of what was found in the whole text.

    Each entry has the ``label``, whether it is one of the ``phrases``, the number of its ``first_word``
    from 0, how many ``words`` it spans, and its ``containment``, the share of distinct words found.
    ``phrases`` and ``notices`` are (label, text) lists that all tasks hold: some thousand notices are
    fine. Each phrase is listed at every place, a notice once for each block that holds it.

    Null and empty texts have no words and no notices. Repeated rows are each judged; all columns but
    former ``n_words`` and ``notices`` stay. Texts stay where they are: the only shuffle adds up how
    often the corpus has each word of a notice.
    """
    spark = docs.sparkSession
    listed = sorted({w for _, text in [*phrases, *notices] for w in words_of(text)})
    plain = Notices(dict(zip(listed, range(len(listed)), strict=True)), phrases, notices, containment)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(listed), np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(plain.place(words_of(text))[1], minlength=len(listed))
        yield pd.DataFrame({"word": listed, "n": counts})

    counted = docs.select("text").mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r["word"]: r["n"] for r in counted.collect()}
    rarest = sorted(listed, key=lambda w: (frequency.get(w, 0), w))
    sent = spark.sparkContext.broadcast(
        Notices(dict(zip(rarest, range(len(rarest)), strict=True)), phrases, notices, containment))

    @F.pandas_udf(f"n_words bigint, notices {FOUND}")
    def find(texts: pd.Series) -> pd.DataFrame:
        split = [words_of(text) for text in texts]
        return pd.DataFrame({"n_words": [len(words) for words in split],
                             "notices": [sent.value.find(words) for words in split]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "notices")]
    return docs.select(*kept, find("text").alias("__found")).select(*kept, "__found.n_words", "__found.notices")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of words, the number and the first and last start of license
    phrases, their labels, the labels of all notices, and the best containment found (0: none)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_notices(docs).withColumn("phrases", F.filter("notices", lambda m: m["phrase"]))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")
    start = F.col("phrases.first_word")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(start).cast("bigint").alias("first_word"), F.array_max(start).cast("bigint").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"))
