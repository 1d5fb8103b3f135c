"""License notices against a plain search of every block. All texts are made up for the tests."""

from __future__ import annotations

import random

from tablelens.llm.license_notices import NOTICES, PHRASES, find_notices, license_report, words_of

DOCS = "doc_id bigint, text string, notices string"


def _phrase_places(text: str | None) -> list[tuple[int, str]]:
    words = words_of(text)
    return sorted((k, label) for label, phrase in PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split())


def _held(text: str | None, notice: str, containment: float = 0.9) -> bool:
    """Whether any block of the notice's double length, on its grid, holds enough of its words."""
    words, own = words_of(text), set(words_of(notice))
    n = len(words_of(notice))
    return any(len(own & set(words[k:k + 2 * n])) >= containment * len(own) - 1e-9 for k in range(-n, len(words), n) if k >= 0)


def _texts() -> list[str | None]:
    rng = random.Random(3)
    filler = "the of license under software to and use version cc by public without".split()
    texts = [None, "", "!?", "Under the\nMIT license. under the mit license", "cc by nc cc by nc", "CC BY-NC 4.0",
             "under the mit-license under the other license", "Apache License, Version 2.0", "ÜBER under the mit license"]
    for _ in range(150):
        words = rng.choices(filler, k=rng.randint(0, 60))
        for _, notice in rng.sample([*NOTICES, *PHRASES], 2):
            part = notice.split()
            if rng.random() < 0.5:
                part = [w for w in part if rng.random() > 0.08]
            at = rng.randint(0, len(words))
            words[at:at] = part
        texts.append(" ".join(words))
    return texts


def test_notices_equal_a_search_of_every_block(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)] + [(0, None, "old")], DOCS)
    rows = find_notices(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.n_words == len(words_of(row.text))
        assert sorted((m.first_word, m.label) for m in row.notices if m.phrase) == _phrase_places(row.text)
        assert {m.label for m in row.notices if not m.phrase} == {label for label, text in NOTICES if _held(row.text, text)}
        assert all(0.9 <= m.containment <= 1 for m in row.notices)


def test_report_of_stored_documents(spark, sf001):
    rows = license_report(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        places = _phrase_places(texts[row.doc_id])
        assert (row.n_base, row.base_labels) == (len(places), ",".join(sorted({label for _, label in places})))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)
    assert any(row.n_base for row in rows)


def test_no_documents(spark):
    assert find_notices(spark.createDataFrame([], DOCS)).collect() == []
