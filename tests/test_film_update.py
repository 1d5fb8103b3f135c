"""The film table kept current against building it anew. The exports here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablelens.plans.film_update import changed_titles, create_film_store, update_films
from tablelens.plans.films import AUDIT_COLUMNS, FILM_COLUMNS, build_film_stage, build_films, imputation_modes
from tablelens.plans.ingest import catalogue_refresh, film_table_update
from tablelens.plans.refresh import refreshed_catalogue
from tablelens.session import materialize
from tablelens.sources.catalogue import RATING_COLUMNS, Catalogue
from tablelens.sources.title_store import TitleStore


def _same(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Catalogue.read(spark, os.path.join(data_root, "sf0.001"))


def test_equals_a_rebuild_after_each_batch(spark, small, scratch):
    ratings, fixes = small.ratings, small.title_fixes
    # Three films of a made-up company take their country from its five others.
    ids = [r[0] for r in small.movies.join(ratings, "imdb_title_id", "left_semi").select("imdb_title_id").distinct().orderBy("imdb_title_id").limit(8).collect()]
    company, title = "Test Company", F.col("imdb_title_id")
    movies = materialize(small.movies.withColumns({
        "production_company": F.when(title.isin(ids), company).otherwise(F.col("production_company")),
        "country": F.when(title.isin(ids[:3]), None).when(title.isin(ids), "Oldland").otherwise(F.col("country"))}), "movies")
    start = Catalogue(movies, ratings, fixes)
    store = TitleStore(spark, scratch)
    create_film_store(store, start, build_film_stage(start, imputation_modes(start)))
    one_each = movies.dropDuplicates(["imdb_title_id"])
    batches = [
        # The company's films move to another country, so films without one follow.
        one_each.where((F.col("production_company") == company) & F.col("country").isNotNull())
        .withColumns({"country": F.lit(" Testland"), "language": F.lit("Testish")}),
        # New titles, and titles that lose their company and country.
        one_each.limit(30).withColumn("imdb_title_id", F.concat(F.lit("new"), "imdb_title_id"))
        .unionByName(one_each.orderBy("imdb_title_id").limit(20).withColumns(
            {"production_company": F.lit(None).cast("string"), "country": F.lit(None).cast("string")})),
        # Nothing but ratings.
        one_each.where("false"),
    ]
    for k, batch in enumerate(batches):
        exported = materialize(batch, "batch")
        rated = materialize((ratings.dropDuplicates(["imdb_title_id"]).limit(40) if k == 2 else exported.limit(25).select("imdb_title_id").join(
            ratings.drop("imdb_title_id").limit(1))).select(*RATING_COLUMNS).withColumn("total_votes", F.lit(k).cast("bigint")), "rated")
        before = materialize(store.read("films").select(*FILM_COLUMNS), "before")
        touched = materialize(update_films(store, exported, rated, fixes), "touched")
        movies = materialize(refreshed_catalogue(movies, exported), "movies")
        ratings = materialize(ratings.join(rated, "imdb_title_id", "left_anti").select(*RATING_COLUMNS).unionByName(rated), "ratings")
        rebuilt = materialize(build_films(Catalogue(movies, ratings, fixes)), "rebuilt")
        assert _same(store.read("films").select(*FILM_COLUMNS), rebuilt)
        differing = {r[0] for r in rebuilt.exceptAll(before).union(before.exceptAll(rebuilt)).select("imdb_title_id").collect()}
        assert {r.imdb_title_id for r in touched.select("imdb_title_id").collect()} == differing
        assert _same(touched, rebuilt.where(F.col("imdb_title_id").isin(list(differing))))
        assert _same(store.read("films", k).select(*FILM_COLUMNS), before)
        if k == 0:
            # Films outside the export change with their company's mode.
            assert differing - {r.imdb_title_id for r in exported.select("imdb_title_id").collect()}
    assert update_films(store, exported, rated, fixes).isEmpty()
    assert store.version == len(batches) + 1


def test_reads_each_stored_table_at_most_twice(spark, small, scratch, monkeypatch):
    store = TitleStore(spark, scratch)
    create_film_store(store, small, build_film_stage(small, imputation_modes(small)))
    tables = ("movies", "ratings", "films")
    stored = {t: store.read(t).count() for t in tables}
    reads = {t: spark.sparkContext.accumulator(0) for t in tables}
    read = TitleStore.read

    def counted(self, table, version=None):
        rows = read(self, table, version)
        if table not in reads:
            return rows

        def seen(_):
            reads[table].add(1)
            return True

        return rows.where(F.udf(seen, "boolean").asNondeterministic()("imdb_title_id"))

    monkeypatch.setattr(TitleStore, "read", counted)
    exported = materialize(small.movies.dropDuplicates(["imdb_title_id"]).limit(20).withColumn("country", F.lit("Testland")), "exported")
    assert not update_films(store, exported, small.ratings.where("false"), small.title_fixes).isEmpty()
    assert {t: reads[t].value <= 2 * stored[t] for t in tables} == dict.fromkeys(tables, True)


def test_changed_titles(spark):
    schema = spark.createDataFrame([], ", ".join(f"{c} string" for c in FILM_COLUMNS + AUDIT_COLUMNS)).schema

    def films(*rows):
        return spark.createDataFrame([[dict(zip(("imdb_title_id", "title", "country_before"), r)).get(c) for c in schema.names] for r in rows], schema)

    stored = films(("same", None, "x"), ("text", "a", "x"), ("null", "a", "x"), ("repeat", "a", "x"), ("audit", "a", "x"), ("audit", "a", None),
                   ("swap", "a", "x"), ("swap", "b", None), ("gone", "a", "x"), (None, "a", "x"))
    rebuilt = films(("same", None, "x"), ("text", "b", "x"), ("null", None, "x"), ("repeat", "a", "x"), ("repeat", "a", "x"), ("audit", "a", "x"),
                    ("audit", "a", "x"), ("swap", "a", None), ("swap", "b", "x"), ("new", "a", "x"), (None, "b", "x"))
    assert {tuple(r) for r in changed_titles(stored, rebuilt).collect()} == {
        ("text", True), ("null", True), ("repeat", True), ("audit", False), ("swap", False), ("gone", True), ("new", True), (None, True)}
    assert changed_titles(stored, stored).isEmpty() and changed_titles(films(), films()).isEmpty()


def test_stored_exports_touch_nothing_twice(spark, sf001, scratch):
    path = os.path.join(scratch, "films")
    assert film_table_update(spark, sf001, path).count() > 0
    assert film_table_update(spark, sf001, path).isEmpty()
    path = os.path.join(scratch, "catalogue")
    assert {r.change for r in catalogue_refresh(spark, sf001, path).collect()} == {"added", "changed", "same"}
    assert {r.change for r in catalogue_refresh(spark, sf001, path).collect()} == {"same"}
