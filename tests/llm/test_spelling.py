"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random

from tablelens.llm.spelling import document_spellings, near_words, spelling_variants, word_counts


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return rows


def _words(n: int) -> dict[str, int]:
    rng = random.Random(5)
    drawn = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.choice([3, 4, 7, 20, 50, 400]) for _ in range(n)}
    # Runs of one letter, letters beyond the first 65,536 code points, and a very long word.
    return drawn | {"aaaaa": 3, "aaaaaa": 9, "aaaaaaa": 30, "zz\U0001F600zz": 3, "zz\U0001F601zz": 6,
                    "ab" * 40_000: 3, "ab" * 40_000 + "c": 8}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = _words(600)
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = spelling_variants(table).collect()
    assert {tuple(r) for r in got} == _expected(counts)
    assert len(got) == len(counts)


def test_small_filters_in_several_passes_lose_no_pair(spark):
    counts = _words(300)
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {(r.word, r.near) for r in near_words(table, words_per_pass=70).collect()}
    assert got == {(a, b) for a in counts for b in counts if _one_edit(a, b)}


def test_words_of_texts(spark):
    rows = [(1, "Größe größe GRÖße grösse, naïve-naïve"), (1, "größe abcd naïve"), (None, None), (2, ""), (3, "1größe2")]
    docs = spark.createDataFrame(rows, "n bigint, text string")
    # Only A-Z are lower-cased, so a capital letter with an accent is another letter.
    assert {tuple(r) for r in word_counts(docs).collect()} == {("größe", 4), ("naïve", 3)}
    assert document_spellings(docs.where("false")).collect() == []
