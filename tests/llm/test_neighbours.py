"""The next document by id against a sorted list. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tablelens.llm.neighbours import add_next

RNG = random.Random(8)
IDS = {
    "dense": list(range(1000)),
    "one far id": [*range(1500), 10 ** 15],
    "hashes": [RNG.randrange(-(2 ** 63) + 1, 2 ** 63) for _ in range(1200)],
    "gaps": [k * k * (-1) ** k for k in range(900)],
    "one": [7],
    "none": [],
}


@pytest.mark.parametrize("kind", IDS)
def test_next_by_descending_id(spark, kind):
    ids = sorted(set(IDS[kind]))
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in ids], "doc_id bigint, text string, part string")
    want = {(i, f"text {i}", "x", f"text {ids[k - 1]}") for k, i in enumerate(ids)}
    assert {tuple(r) for r in add_next(docs, ["text"]).collect()} == want


def test_repeated_and_missing_ids_keep_every_row(spark):
    rows = [(i, t) for i in range(500) for t in ("a", "b", "b")] + [(None, "n"), (None, None)]
    got = add_next(spark.createDataFrame(rows, "doc_id bigint, text string"), ["doc_id", "text"]).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    # In each id's rows, one follows the id below and the others follow each other.
    for i in range(1, 500):
        assert sorted(r.next_doc_id for r in got if r.doc_id == i) == [i - 1, i, i]
