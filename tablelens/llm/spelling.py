"""Group spelling variants: words that are one edit apart, each led to a more frequent form.

Edits of every word are generated inside Spark's tasks and looked up in Bloom filters of the
vocabulary, one for each word length. Only edits that a filter lets pass are shuffled and joined with
the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablelens.session import materialize

MIN_CHARS = 5
MIN_COUNT = 3
# A form must be at least so many times as frequent as its variant.
FORM_RATIO = 2
# Words whose filters are sent to all tasks at once, 4 bytes each; a larger vocabulary takes several passes.
WORDS_PER_PASS = 8_000_000
# Words whose edits one task generates.
WORDS_PER_TASK = 20_000
# Distinct words that a task counts before it hands them on.
COUNTED_TOGETHER = 100_000
# Edits that are tested in one NumPy call.
_CELLS = 250_000
_RUN = re.compile("[a-zÀ-ÿ]+")
_LETTER, _PLACE, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_SHIFT, _SIX, _LOW = np.uint64(32), np.uint64(6), np.uint64(63)


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough.

    Words are runs of the letters a-z and U+00C0 to U+00FF, with only A-Z lower-cased. Null and empty
    texts have none; repeated rows count each time.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # On bytes, lower() changes only A-Z.
                seen.update(_RUN.findall(text.encode().lower().decode()))
                if len(seen) > COUNTED_TOGETHER:
                    yield _counted(seen, min_chars)
                    seen.clear()
        yield _counted(seen, min_chars)

    found = docs.where("text is not null").select("text").mapInPandas(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(seen: Counter[str], min_chars: int) -> pd.DataFrame:
    return pd.DataFrame([x for x in seen.items() if len(x[0]) >= min_chars], columns=["word", "n"])


def _letter_codes(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A random-looking number for each letter at its place."""
    code = letters.astype(np.uint64) * _LETTER + places.astype(np.uint64) * _PLACE
    code ^= code >> _SHIFT
    code *= _MIX
    return code ^ (code >> _SHIFT)


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each word length: the length, the positions of its words, and their letters as a matrix.

    A word's code is the sum of its letters' codes, so an edit changes it by a few additions.
    """
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.iloc[at]).encode("utf-32-le"), np.uint32).reshape(len(at), -1)
        yield int(length), at, letters


def _with_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lengths, codes = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
        for length, at, letters in _by_length(batch["word"]):
            lengths[at] = length
            codes[at] = _letter_codes(letters, np.arange(length)).sum(1, dtype=np.uint64).view(np.int64)
        yield batch.assign(length=lengths, code=codes)


def _block_and_bits(codes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter that a code belongs to, and the four bits it sets there."""
    one = np.uint64(1)
    bits = one << (codes & _LOW)
    for k in range(1, 4):
        bits |= one << ((codes >> (_SIX * np.uint64(k))) & _LOW)
    return ((codes >> _SHIFT) * np.uint64(blocks)) >> _SHIFT, bits


def _filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length. Spark sets the bits; the driver gets whole blocks."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                block, bits = _block_and_bits(part["code"].to_numpy().view(np.uint64), blocks[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "bits": bits.view(np.int64)})

    placed = words.select("length", "code").mapInPandas(place, "length int, block bigint, bits bigint")
    rows = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for length, part in rows.groupby("length"):
        filters[length][part["block"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Edits of words of one length, in pieces: their length, the row of each edit's word, its code.

    Insertions are left out, and of two letters only the greater replaces the other: the word at the
    other end of such an edit generates it.
    """
    n, length = letters.shape
    places = np.arange(length)
    own = _letter_codes(letters, places)
    whole = own.sum(1, dtype=np.uint64)
    # Behind a deleted letter, all letters move up by one place.
    moved = np.zeros((n, length + 1), np.uint64)
    moved[:, 1:-1] = np.cumsum(_letter_codes(letters[:, 1:], places[:-1])[:, ::-1], 1, dtype=np.uint64)
    before = np.cumsum(own, 1, dtype=np.uint64) - own
    # Deleting any letter of a run of equal ones gives the same word.
    last = np.ones((n, length), bool)
    last[:, :-1] = letters[:, 1:] != letters[:, :-1]
    yield length - 1, np.nonzero(last)[0], (before + moved[:, length - 1::-1])[last]
    together = max(1, _CELLS // (n * len(alphabet)))
    for first in range(0, length, together):
        some = slice(first, first + together)
        new = _letter_codes(alphabet[None, :], places[some, None])
        codes = (whole[:, None] - own[:, some])[:, :, None] + new
        greater = alphabet > letters[:, some, None]
        yield length, np.nonzero(greater)[0], codes[greater]


@F.pandas_udf(BooleanType())
def _one_edit_apart(one: pd.Series, other: pd.Series) -> pd.Series:
    """Compare word by word; unlike an edit distance, in time proportional to a word's length."""

    def near(a: str, b: str) -> bool:
        same = len(commonprefix([a, b]))
        return a != b and a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    return pd.Series([near(a, b) for a, b in zip(one, other, strict=True)], dtype=bool)


def near_words(vocabulary: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """Pairs of words (``word``, ``n``) of the vocabulary that are exactly one inserted, deleted or
    replaced code point apart: ``word``, ``near`` and ``near_n``, in both directions.

    ``vocabulary`` holds each word once. Filters of at most ``words_per_pass`` words are broadcast at
    a time; each pass tests the edits whose codes belong to it, so no pair is lost at any size. A word
    of a million letters is worked through in pieces.
    """
    spark = vocabulary.sparkSession
    coded = materialize(vocabulary.select("word", "n").mapInPandas(
        _with_codes, "word string, n bigint, length int, code bigint"), "vocabulary")
    counts = {r["length"]: r["count"] for r in coded.groupBy("length").count().collect()}
    # One row for each distinct letter, which Unicode bounds.
    letters = coded.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters), np.uint32)
    total = sum(counts.values())
    passes = max(1, math.ceil(total / words_per_pass))
    words = coded.select("word").repartition(max(1, math.ceil(total / WORDS_PER_TASK)), "word")
    passed = None
    for turn in range(passes):
        blocks = {length: n // (2 * passes) + 16 for length, n in counts.items()}
        listed = coded.where(F.pmod("code", F.lit(passes)) == turn)
        sent = spark.sparkContext.broadcast((_filters(listed, blocks), alphabet))

        def probe(batches: Iterator[pd.DataFrame], sent=sent, turn=turn) -> Iterator[pd.DataFrame]:
            filters, alphabet = sent.value
            for batch in batches:
                for length, _, matrix in _by_length(batch["word"]):
                    codes = _letter_codes(matrix, np.arange(length)).sum(1, dtype=np.uint64).view(np.int64)
                    for edited, row, code in _edits(matrix, alphabet):
                        if edited not in filters:
                            continue
                        if passes > 1:
                            mine = code.view(np.int64) % passes == turn
                            row, code = row[mine], code[mine]
                        block, bits = _block_and_bits(code, len(filters[edited]))
                        hit = (filters[edited][block] & bits) == bits
                        yield pd.DataFrame({"length": length, "code": codes[row[hit]],
                                            "near_length": edited, "near_code": code[hit].view(np.int64)})

        found = materialize(words.mapInPandas(
            probe, "length int, code bigint, near_length int, near_code bigint"), "edits")
        passed = found if passed is None else passed.unionByName(found)
    near = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                        F.col("length").alias("near_length"), F.col("code").alias("near_code"))
    # Words with equal codes are told apart by comparing the words themselves.
    pairs = (passed.join(near, ["near_length", "near_code"]).join(coded, ["length", "code"])
             .where(_one_edit_apart("word", "near")).select("word", "n", "near", "near_n").distinct())
    ends = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ends))


def spelling_variants(vocabulary: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For each word (``word``, ``n``): ``n_near``, its number of near words; ``form``, the most
    frequent of them (ties: the smallest in code-point order), if at least ``ratio`` times as frequent
    as the word, with its count ``form_n``, else null; ``root``, where following forms ends.

    ``ratio`` must exceed 1, so that forms can't lead back. A word without a form is its own root. An
    empty vocabulary gives no rows. Following doubles its reach in each round, so a few rounds suffice.
    """
    vocabulary = materialize(vocabulary.select("word", "n"), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = F.col("best.near_n") >= ratio * F.col("n")
    forms = materialize(vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, F.col("best.near_n")).alias("form_n")), "forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(further, "root", "left"), "roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """``spelling_variants`` of all frequent words in the documents' texts."""
    return spelling_variants(word_counts(docs))
