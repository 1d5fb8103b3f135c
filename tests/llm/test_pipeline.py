"""The corpus pipeline's stages on odd rows. All texts and labels here are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FILTERS = [name for name, _ in corpus_pipeline.STAGES if name != "mixing"]
STAGES = dict(corpus_pipeline.STAGES)


def _text(seed: int, lines: int = 3) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(lines))


def _docs(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items for the stages that read them."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, _text(900)), (2, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_three_copies_leave_one_whole_document(spark, folder):
    rows = [(1, _text(1)), (2, _text(1)), (3, _text(1)), (4, _text(4)), (5, "")]
    docs = _docs(spark, rows)
    for name in ("line dedup", "near copies"):
        docs = STAGES[name](spark, docs, folder)
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(3, _text(1)), (4, _text(4)), (5, "")}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_odd_rows(spark, folder, name):
    clean = [(i, _text(i)) for i in range(40, 46)]
    odd = [(None, _text(50)), (51, None), (52, ""), (53, _text(53)), (53, _text(53))]
    docs = _docs(spark, clean + odd)
    kept = STAGES[name](spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text or "") for r in kept.collect()), key=str) == sorted(((i, t or "") for i, t in clean + odd), key=str)


@pytest.mark.parametrize("name", STAGES)
def test_an_empty_table_passes_through(spark, folder, name):
    assert STAGES[name](spark, _docs(spark, []), folder).collect() == []


def test_benchmark_items_go(spark, folder):
    docs = _docs(spark, [(1, _text(1) + "\n" + _text(900)), (2, _text(2))])
    assert [r.doc_id for r in STAGES["benchmark decontamination"](spark, docs, folder).collect()] == [2]
