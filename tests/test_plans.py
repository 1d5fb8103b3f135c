"""Plan shapes that the library relies on at scale, and the staged film build's results."""

from __future__ import annotations

import os
import re

import pytest

from tablelens.plans import jobs
from tablelens.plans.films import LONG_TEXTS, build_film_stage, film_stage, films_table, imputation_modes, report_films, summary_films
from tablelens.sources.catalogue import Catalogue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staged_build_equals_lazy_build(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cat = Catalogue.read(spark, data_dir)
    lazy = build_film_stage(cat)
    staged = build_film_stage(cat, imputation_modes(cat))
    assert lazy.exceptAll(staged).count() == 0 and staged.exceptAll(lazy).count() == 0


def test_staged_film_plan_shuffles_by_title_only(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cat = Catalogue.read(spark, sf001)
        plan = _plan(build_film_stage(cat, imputation_modes(cat)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # The title id of the catalogue, of its fixes and of the ratings, each table shuffled once.
    assert sorted(keys) == ["__pk", "__r_id", "imdb_title_id"]
    assert plan.count("BroadcastHashJoin") == 2


def test_country_lookup_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.country_lookup(spark, sf001))
    assert "EqualTo(first_country,Brazil)" in plan
    assert "ReadSchema: struct<first_country:string>" in plan


def test_report_table_is_written_without_long_texts(spark, sf001):
    data_dir = os.path.join(sf001, ".")  # a path of its own, for which no film table is written yet
    films = report_films(spark, data_dir)
    written = spark.read.parquet(films.inputFiles()[0]).columns
    assert "avg_vote" in written and not set(LONG_TEXTS) & set(written)
    whole = films_table(spark, sf001).drop(*LONG_TEXTS)
    assert films.columns == whole.columns
    assert films.exceptAll(whole).count() == 0 and whole.exceptAll(films).count() == 0
    assert set(LONG_TEXTS) <= set(film_stage(spark, data_dir).columns)


def test_summaries_neither_sort_nor_store_rating_columns(spark, sf001):
    data_dir = os.path.join(sf001, "..", "sf0.01")  # a path of its own, for which no film table is written yet
    films = summary_films(spark, data_dir)
    assert not {"title", "weighted_average_vote", "votes_10"} & set(spark.read.parquet(films.inputFiles()[0]).columns)
    whole = films_table(spark, sf001).select([c for c in films.columns if not c.endswith("_before")])
    assert films.select(whole.columns).exceptAll(whole).count() == 0 and films.count() == whole.count()
    cat = Catalogue.read(spark, sf001)
    assert "SortMergeJoin" not in _plan(build_film_stage(cat, imputation_modes(cat)))
