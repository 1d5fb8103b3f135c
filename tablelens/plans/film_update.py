"""Keep the stored film table current: take in new exports and touch only the films they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import strip_whitespace
from tablelens.operators.joins import DEFAULT_BROADCAST_LIMIT, attach_lookup
from tablelens.plans.films import (
    AUDIT_COLUMNS,
    FILM_COLUMNS,
    VOTE_COLUMNS,
    build_film_stage,
    imputation_votes,
    modes_of_votes,
)
from tablelens.session import materialize
from tablelens.sources.catalogue import MOVIE_COLUMNS, RATING_COLUMNS, Catalogue
from tablelens.sources.title_store import KEY, TitleStore


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that differ between two tables with the same columns, in any value (NULL equals NULL) or in how
    often a row repeats; ``__n`` is how many more of them ``after`` holds."""
    signed = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    return signed.groupBy(*after.columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")


def differing_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two tables with the same columns."""
    return differing_rows(before, after).select(key).distinct()


def changed_titles(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Titles whose rows differ in any column; ``touched`` says whether they do in ``FILM_COLUMNS`` alone."""
    visible = differing_rows(stored, rebuilt).groupBy(*FILM_COLUMNS).agg(F.sum("__n").alias("__n"))
    return visible.groupBy(KEY).agg(F.max(F.col("__n") != 0).alias("touched"))


def create_film_store(store: TitleStore, catalogue: Catalogue, film_stage: DataFrame) -> None:
    """Fill an empty store: both source tables, the votes for imputation, and the film table built
    from them (with its audit columns)."""
    votes = imputation_votes(catalogue.movies, catalogue.ratings)
    store.commit({"movies": (catalogue.movies.select(*MOVIE_COLUMNS), None), "ratings": (catalogue.ratings.select(*RATING_COLUMNS), None),
                  "votes": (votes, None), "films": (film_stage, None)})


def _of_titles(table: DataFrame, titles: DataFrame, stripped: bool = False) -> DataFrame:
    """The table's rows of these titles; ``stripped`` titles have lost the white space around their ids."""
    listed = titles.select(F.col(KEY).alias("__id"))
    key = strip_whitespace(F.col(KEY)) if stripped else F.col(KEY)
    return table.join(listed, key == F.col("__id"), "left_semi")


def _replaced(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """The stored rows, with the exported titles' new rows in place of their old ones."""
    return stored.join(exported.select(KEY), KEY, "left_anti").unionByName(exported.select(*stored.columns))


def _imputed_anew(films: DataFrame, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Titles whose country or language was missing and whose group has another mode now."""
    found = films.where("country_before is null or language_before is null").select(
        KEY, "production_company", "country", *AUDIT_COLUMNS)
    for value, by, old, new in zip(("country", "language"), ("production_company", "country"), before, after, strict=True):
        changed = materialize(differing_keys(old.select(by, "mode"), new.select(by, "mode"), by), "changed_modes")
        found = attach_lookup(found, changed.withColumn(f"__new_{value}", F.lit(True)), [by], broadcast_limit=DEFAULT_BROADCAST_LIMIT)
    return found.where("(country_before is null and __new_country) or (language_before is null and __new_language)").select(KEY)


def update_films(store: TitleStore, exported: DataFrame, ratings: DataFrame, title_fixes: DataFrame) -> DataFrame:
    """Take in the latest catalogue row and the latest ratings row of some titles; return the new film
    rows of all titles that changed.

    ``exported`` and ``ratings`` hold one row per title, which replaces all its stored ones. The votes
    for imputation change by those of the exported titles. Where a company's country or a country's
    language has another mode than before, the films that had it imputed are built anew as well. All
    other films are only read, in the few columns that tell whether they depend on a changed mode.
    """
    exported, ratings = materialize(exported, "exported"), materialize(ratings, "exported_ratings")
    old_movies, old_ratings, films = (store.read(t) for t in ("movies", "ratings", "films"))
    named = materialize(exported.select(KEY).union(ratings.select(KEY)).distinct(), "exported_titles")
    # The exported titles' old votes and their new ones need the same few stored rows.
    voters = materialize(_of_titles(old_movies, named).select(KEY, *VOTE_COLUMNS), "exported_voters")
    rated = materialize(_of_titles(old_ratings, named).select(KEY), "exported_rated")
    old_votes = imputation_votes(voters, rated).withColumn("n_films", -F.col("n_films"))
    new_votes = imputation_votes(_replaced(voters, exported), _replaced(rated, ratings))
    added = materialize(old_votes.unionByName(new_votes), "vote_changes")
    total = lambda votes: votes.groupBy(*VOTE_COLUMNS).agg(F.sum("n_films").alias("n_films")).where("n_films > 0")
    votes = store.read("votes")
    before = modes_of_votes(total(votes))
    after = modes_of_votes(total(votes.unionByName(added)))
    affected = named.select(strip_whitespace(F.col(KEY)).alias(KEY)).union(_imputed_anew(films, before, after))
    affected = materialize(affected.distinct(), "affected_titles")
    rebuilt = materialize(build_film_stage(
        Catalogue(_of_titles(_replaced(old_movies, exported), affected, True),
                  _of_titles(_replaced(old_ratings, ratings), affected, True), title_fixes), after), "rebuilt_films")
    changed = materialize(changed_titles(_of_titles(films, affected), rebuilt), "changed_films")
    store.commit({"movies": (exported, exported), "ratings": (ratings, ratings), "votes": (added, None),
                  "films": (_of_titles(rebuilt, changed), changed)})
    # A film may differ only in what it had before imputation; it is stored anew but not reported.
    return _of_titles(rebuilt, changed.where("touched")).select(*FILM_COLUMNS)
