"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pytest

from tablelens.llm import ranked_search
from tablelens.llm.ranked_search import length_factor, search, term_weight, terms_of

ITEMS = "item_id bigint, text string"
DOCS = "doc_id bigint, text string"


def _expected(docs: list[tuple], items: dict[int, str], top: int) -> set[tuple]:
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    rows = set()
    for item, text in items.items():
        scores = [(-sum(term_weight(n_docs, holding[t]) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length_factor(c.total(), n_docs, n_terms)))
                        for t in terms_of(text) if t in c), i) for i, c in held if i is not None]
        rows |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])}
    return rows


@pytest.mark.parametrize("block_chars", [10 ** 6, 900])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranked_search, "DOCS_TOGETHER", 37)
    rng = random.Random(4)
    words = [f"w{k}" for k in range(150)]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), 149)] for _ in range(n))
    docs = [(k * 7 % 401 - 9, draw(rng.choice([1, 3, 20, 200]))) for k in range(400)]
    # Equal texts tie; the same row twice, an unknown id, texts without terms.
    docs += [(1000 + k, "W1 w2, w3") for k in range(30)] + [docs[0], (None, "w1"), (2000, None), (2001, "?!")]
    # Items of more terms than a bitmap word has bits, with repeated terms, and without any.
    items = {1: "w1 w2 w3", 2: draw(300), 3: draw(12) + " w149 w149", 4: "unknown", 5: "", 6: " ".join(words)}
    rows = [*items.items(), (1, "w1 w2 w3"), (7, None)]
    got = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, ITEMS), 20, block_chars).collect()
    assert {tuple(r) for r in got} == _expected(docs, items, 20)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a")], DOCS), spark.createDataFrame([(1, "a")], ITEMS)
    assert search(docs.where("false"), items).collect() == []
    assert search(docs, items.where("false")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_rows_as_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    want = con.execute(ranked_search.RANKED_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, ranked_search.ranked_documents(spark, path).collect())) == sorted(want)
