"""Text-corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import io
import itertools
import os
import random
import re
import time
import zipfile

import duckdb
import numpy as np
import pytest

from tablelens.llm import (decontamination, line_dedup, mixing, order_minhash, page_text, shingle_join,
                           token_counts, toxicity, url_filter, web_archives)

DOCS = "doc_id bigint, text string"


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(line_dedup.shared_line_report, line_dedup.SHARED_LINE_REPORT_SQL),
                                      (url_filter.url_verdicts, url_filter.URL_VERDICTS_SQL)])
def test_same_rows_as_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for table in ("documents", "pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    assert sorted(map(tuple, job(spark, path).collect()), key=str) == sorted(con.execute(sql).fetchall(), key=str)


def test_shared_lines_stay_in_the_largest_document(spark):
    line = "This line is shared by many."
    rows = [(1, f"a\n{line}\nb"), (2, f"  {line.upper()}\t"), (3, f"{line}\n{line}"), (4, None), (4, ""), (None, line)]
    out = {(r.doc_id, r.text) for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert out == {(1, "a\nb"), (2, ""), (3, f"{line}\n{line}"), (4, ""), (None, "")}


def test_line_keys_fold_only_ascii_letters(spark):
    # The first two lines are the same but for A-Z; each of the others differs from them in one letter.
    same = ["\u00c9T\u00c9 is a line with accents", "\u00c9t\u00c9 IS A LINE WITH ACCENTS"]
    others = ["\u00e9t\u00c9 is a line with accents", "\u00c9t\u00c9 is a \u0130ine with accents", "\u00c9t\u00c9 is a line with accent\u017f"]
    short = "\u00c9" * 19
    rows = [(i, f"{text}\n{short}\nend {i}") for i, text in enumerate([*same, same[0], *others])]
    cleaned = line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.n_dropped for r in cleaned.collect()} == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    # A line's length is taken before its letters are folded, which costs far more.
    filters = [x for x in cleaned._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x and "length(" in x]
    assert filters and not [x for x in filters if "translate(" in x]


def test_bloom_cascade_is_exact_with_tiny_filters(spark):
    universe = spark.range(3000).selectExpr("concat('k', id) as key").cache()
    listed = universe.where("substr(key, -1) = '7'")
    cascade = url_filter.BloomCascade(listed, universe, bits_per_key=3)
    assert len(cascade.levels) > 2
    found = universe.where(cascade.contains(universe.key)).collect()
    assert {r.key for r in found} == {r.key for r in listed.collect()}


def test_fingerprints_follow_edits(spark):
    long = _text(1, 300)
    words = long.split()
    rows = [(1, long), (2, long), (3, " ".join(words[:290])), (4, _text(2, 300)), (5, None), (6, ""), (7, "one"),
            (8, "same " * 50), (9, " ".join(words[150:] + words[:150]))]
    prints = {r.doc_id: r.fingerprint for r in order_minhash.add_fingerprint(spark.createDataFrame(rows, DOCS)).collect()}
    equal = lambda a, b: sum(x == y for x, y in zip(prints[a], prints[b], strict=True))
    assert prints[1] == prints[2] and prints[5] == prints[6] == [0] * order_minhash.SIGNATURES
    assert equal(1, 3) > 40 and equal(1, 4) == 0
    assert equal(1, 9) < equal(1, 3)  # a moved half changes signatures although the words stay


def _brute_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_shingle_join_equals_brute_force(spark):
    rng, base = random.Random(3), [_text(s, 60).split() for s in range(4)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, "A  B"), (4, "a c")]
    for i in range(5, 60):
        words = list(base[i % 4])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = "new"
        rows.append((i, " ".join(words)))
    out = shingle_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == _brute_components(rows)
    assert shingle_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_count_tree_misses_no_pair():
    rng = np.random.default_rng(5)
    points = rng.poisson(2, (80, 16)).astype(np.int32)
    sizes = points.sum(1).astype(np.int64)
    found = {(a, b) for x, y, _ in shingle_join.CountTree(points, sizes).search(points, sizes, points, sizes)
             for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    assert found == {(a, b) for a in range(80) for b in range(80)
                     if 175 * np.minimum(points[a], points[b]).sum() >= 75 * (sizes[a] + sizes[b])}


def test_trees_link_near_copies_and_refuse_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "FAMILY", 20)  # several trees for the family of copies
    passage = _text(90, 100)
    copies = [(k, f"{_text(1, 200)} {_text(100 + k, 8)}") for k in range(50)]
    others = [(k, f"{passage} {_text(100 + k, 100)}") for k in range(50, 100)]
    points = shingle_join.sketch(spark.createDataFrame(copies + others, DOCS))
    cells = points.selectExpr("doc_id", "1L as low").where("doc_id > 0").unionByName(points.selectExpr("doc_id", "0L as low"))
    found = {(r.a, r.b) for r in shingle_join.nearest_pairs(cells, points.select("doc_id", "n", "counts")).collect()}
    assert {a for a, _ in found} == set(range(1, 50)) and all(b < a for a, b in found)


def test_tiles_cover_reordered_passages(spark):
    item = _text(9, 40)
    words = item.split()
    moved = " ".join([*words[20:], "and, then:", *words[:20]]).upper()
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, moved), (3, " ".join(words[:10])), (4, _text(8, 500)), (5, None)], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    for block in (decontamination.BLOCK_CHARS, 50):
        out = {(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in
               decontamination.benchmark_matches(docs, items, block_chars=block).collect()}
        assert out == {(1, 7, 1, 1.0), (2, 7, 2, 1.0)}


def _covered_words(item, doc, least):
    """Words that greedy tiling marks, by trying every pair of starts for each tile."""
    item, doc, covered = list(item), list(doc), 0
    while True:
        best = (0, 0, 0)
        for a, b in itertools.product(range(len(item)), range(len(doc))):
            n = 0
            while a + n < len(item) and b + n < len(doc) and item[a + n] == doc[b + n] is not None:
                n += 1
            best = max(best, (n, -a, -b))
        n, a, b = best
        if n < least:
            return covered
        item[-a:n - a] = doc[-b:n - b] = [None] * n
        covered += n


def test_tiles_equal_brute_force():
    rng = np.random.default_rng(4)
    for words in (2, 3, 6) * 20:
        item, doc = (rng.integers(0, words, n).astype(np.uint64) for n in rng.integers(1, 30, 2))
        assert sum(n for *_, n in decontamination.tile(item, doc, 3)) == _covered_words(item.tolist(), doc.tolist(), 3)


def test_tiling_a_long_text_of_one_word_takes_seconds():
    start = time.monotonic()
    assert decontamination.tile(np.ones(155, np.uint64), np.ones(200_000, np.uint64)) == [(0, 0, 155)]
    assert time.monotonic() - start < 30


def test_article_without_site_template(spark):
    page = "<body><div><p>Our shop sells lamps.</div>{}<form>Search</form></body>"
    rows = [(k, f"http://a.org/{k}", page.format(f"<section><p>Text &amp; more {_text(k, 20)}<p>two<br>lines {k}</section>")) for k in range(5)]
    rows += [(9, None, None), (10, "http://b.org", "<article><h1>Head</h1><p>Body <b>bold</b></p><div class=comments>Nice!</div></article>")]
    out = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert out[3] == f"Text & more {_text(3, 20)}\ntwo lines 3"
    assert out[9] == "" and out[10] == "Head\nBody bold"


def test_copied_articles_in_a_wrapper_stay():
    page = "<body><script>{}</script><div id=content><article><p>Copied news.</p></article></div><p>Other words of this page {}</p></body>"
    roots = [page_text.parse(page.format("x" * 500, k)) for k in range(3)]
    shared = frozenset(set.intersection(*map(page_text.subtrees, roots)))
    assert [page_text.main_text(x, shared) for x in roots] == ["Copied news."] * 3


def test_template_of_a_few_pages_of_a_large_site(spark):
    rows = [(k, f"http://a.org/{k}", f"<body>{'<div><p>Section notice.</div>' if k < 4 else ''}<section><p>{_text(k, 20)}</section></body>") for k in range(100)]
    out = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert out == {k: _text(k, 20) for k in range(100)}


def test_site_boxes_inside_articles_go_and_copied_articles_stay(spark):
    box = "<div><p>Read more in our app.</div><ul><li><a href=/a>Lamps</a><li>Chairs</ul>"
    page = "<body><p>Top {}</p><article><h1>Head {}</h1>{}<div><p>{}</div><p>{}</p></article></body>"
    rows = [(k, f"http://a.org/{k}", page.format(k, k, box, _text(k, 20), _text(k + 50, 30))) for k in range(4)]
    copied = "".join(f"<div>{_text(k, 10)}</div>" for k in range(200, 205))
    rows += [(k, f"http://a.org/{k}", page.format(k, k, copied, _text(8, 9), _text(9, 30))) for k in range(10, 14)]
    rows += [(k, f"http://b.org/{k}", f"<body><div>{_text(1, 9)}</div><div>{_text(2, 9)}</div><div>{_text(3, 9)}</div>") for k in range(20, 24)]

    def texts(min_pages):
        pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
        return {r.page_id: r.text for r in page_text.extract_main_text(pages, min_pages).collect()}

    found, untouched = texts(3), texts(1000)
    assert {k: found[k] for k in range(4)} == {k: f"Head {k}\n{_text(k, 20)}\n{_text(k + 50, 30)}" for k in range(4)}
    assert "Read more in our app.\nLamps\nChairs" in untouched[0]
    assert all(found[k] == untouched[k] for k in range(10, 24) if k in found)


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a", "same"), (2, "http://b c", "same"), (3, None, None), (4, "x", "é" * 1000), (None, "y", "same"), (2, "z", "same")]
    written = web_archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch)
    out = sorted(((r.page_id, r.record_type, r.payload_bytes, r.refers_to, None if r.payload is None else bytes(r.payload).decode())
                  for r in web_archives.read_archives(written).collect()), key=str)
    assert out == sorted([(1, "revisit", 4, 2, None), (2, "response", 4, None, "same"), (2, "response", 4, None, "same"),
                          (3, "response", 0, None, ""), (4, "response", 2000, None, "é" * 1000),
                          (None, "revisit", 4, 2, None)], key=str)
    for row in written.collect():
        assert zipfile.ZipFile(row.archive).testzip() is None


def test_directory_of_a_common_zip_file():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("a.txt", b"hello")
        archive.comment = b"PK\5\6 is no end here"
    start, size = web_archives.stored_members(data, len(data.getvalue()))["a.txt"]
    assert data.getvalue()[start:start + size] == b"hello"


def test_counts_equal_greedy_longest_match():
    vocabulary = {bytes([b]) for b in range(256)} | {b" ab", b"abc", b"abcde", b"cd", b"bcdx", b"dea"}
    counter = token_counts.LongestMatchCounter(sorted(vocabulary))

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in vocabulary):]
            n += 1
        return n

    for word in map(bytes, itertools.product(b"abcdex", repeat=5)):
        assert counter.count(word) == greedy(b" " + word)
    assert counter(None) == counter(" \n") == 0
    with pytest.raises(ValueError, match="single bytes"):
        token_counts.LongestMatchCounter([b"a"])


def test_marginals_equal_enumeration():
    scores, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.0, -0.4], [-0.3, 0.9]])
    odds = toxicity.marginals(scores, np.array([3, 0, 1]), moves)
    total = np.zeros((3, 2))
    for path in itertools.product((0, 1), repeat=3):
        weight = np.exp(sum(scores[k] for k in range(3) if path[k]) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
        for k, state in enumerate(path):
            total[k, state] += weight
    assert np.allclose(odds, [*np.log(total[:, 1] / total[:, 0]), 0.3])


def test_large_batches_are_scored_in_groups(monkeypatch):
    # "vilewort" is a made-up insult.
    tagger = toxicity.ToxicTagger({"vilewort.": 9.0}, -4.0, np.array([[0.0, -1.0], [0.5, 1.0]]))
    texts = ["", *(f"{_text(k, 1 + k % 37)} {'vilewort' * (k % 3 == 0)}" for k in range(300)), "vilewort"]
    whole, sizes, plain = tagger.judge(texts), [], toxicity.marginals
    monkeypatch.setattr(toxicity, "SCORED_CHARACTERS", 2000)
    monkeypatch.setattr(toxicity, "marginals", lambda scores, *more: sizes.append(len(scores)) or plain(scores, *more))
    scores, spans = tagger.judge(texts)
    assert scores.tolist() == whole[0].tolist() and spans == whole[1]
    assert max(sizes) <= 2000 and sum(sizes) == sum(len(toxicity._WORD.findall(x)) for x in texts)


def test_tagger_finds_held_out_toxic_documents():
    insult = lambda k: f"{_text(k, 30)} vilewort{'abcdef'[k % 6]} {_text(k + 500, 10)}"
    texts, labels = zip(*[(insult(k), 1) if k % 3 == 0 else (_text(k, 40), 0) for k in range(300)], strict=True)
    tagger = toxicity.fit_tagger(list(texts[:200]), list(labels[:200]))
    scores, spans = tagger.judge([*texts[200:], ""])
    assert [int(s >= 0.5) for s in scores] == [*labels[200:], 0]
    (start, end), = spans[1]
    assert texts[201][start:end].startswith("vilewort") and spans[-1] == []


def test_tagger_learns_each_language():
    # Made-up insults; the second language has 6 toxic documents among 106.
    toxic = {"en": lambda k: f"{_text(k, 30)} vilewort {_text(k + 9000, 5)}", "es": lambda k: f"{_text(k, 30)} malapalabra {_text(k + 9000, 5)}"}
    train = [(toxic["en"](k), 1) for k in range(100)] + [(toxic["es"](k), 1) for k in range(100, 106)] + [(_text(k, 36), 0) for k in range(1000, 1900)]
    tagger = toxicity.fit_tagger(*map(list, zip(*train, strict=True)))
    for language, text in toxic.items():
        scores, _ = tagger.judge([text(k) for k in range(2000, 2020)])
        assert (scores >= 0.5).mean() > 0.9, language


def test_clean_pieces_come_from_all_documents(monkeypatch):
    monkeypatch.setattr(toxicity, "CLEAN_WINDOWS", 20)
    clean = [" ".join(f"{'abcdefghijklmnopqrst'[k]}x{n}" for n in range(320)) for k in range(20)]
    tagger = toxicity.fit_tagger([*clean, *(f"{_text(k, 5)} vilewort" for k in range(50))], [0] * 20 + [1] * 50)
    assert len({f[0] for f in tagger.weights if f[1] == "x"}) > 5


def test_mix_meets_all_targets(spark):
    rows = [(k, "word " * (1 + k % 5), "big" if k % 3 else None, "en" if k % 4 else "de") for k in range(4000)] + [(-1, None, "big", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    targets = {"source": spark.createDataFrame([("big", 0.5), (None, 0.5)], "source string, target double"),
               "lang": spark.createDataFrame([("en", 0.6), ("de", 0.4)], "lang string, target double")}
    out = mixing.mix(docs, targets).toPandas()
    share = lambda rows: out[rows].n_tokens.sum() / out.n_tokens.sum()
    assert abs(share(out.source.isna()) - 0.5) < 0.04 and abs(share(out.lang == "de") - 0.4) < 0.04
    assert -1 in set(out.doc_id) and out.probability.max() == 1
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_rare_value_stays_whole_and_thins_no_others(spark):
    rows = [(k, "word " * 20, f"s{k % 5}", "en" if k % 4 else "de") for k in range(3000)]
    docs = spark.createDataFrame([*rows, (-1, "word " * 3, "rare", "en"), (-2, "word", "own", "xx")],
                                 "doc_id bigint, text string, source string, lang string")
    out = mixing.mix(docs).toPandas()
    assert {-1, -2} <= set(out.doc_id) and out.n_tokens.sum() > 0.75 * 60004
    # Evened out by the power 0.9, a quarter of the text becomes 27.1% of the sample.
    assert abs(out[out.lang == "de"].n_tokens.sum() / out.n_tokens.sum() - 0.271) < 0.03


@pytest.mark.parametrize("html", ["<div>" * 200_000 + "end", "<p>" + "<b>" * 150_000 + "end", "<div>" * 60_000 + "</span>" * 60_000 + "end"])
def test_a_page_of_open_tags_takes_seconds(html):
    started = time.monotonic()
    page_text.parse(html)
    assert time.monotonic() - started < 20


def test_a_host_of_very_many_labels(spark):
    host = "a." * 300_000 + "example.net"
    pages = spark.createDataFrame([(1, f"http://{host}/en/x"), (2, f"http://{host}/de/x")], "page_id int, url string")
    assert {(r.page_id, r.rule) for r in url_filter.judge_urls(pages).collect()} == {(1, "example.net/en/"), (2, "net/")}
