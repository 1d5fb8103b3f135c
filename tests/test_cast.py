"""Distances between actors against a plain search. All names here are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

from tablelens.functions.text import STRIP_CHARACTERS
from tablelens.operators.hops import hop_distances
from tablelens.plans.cast import costar_distance
from tablelens.sources.catalogue import read_table


def _search(films: dict[str, set[str]], source: str) -> dict[str, int]:
    of_actor = defaultdict(set)
    for film, actors in films.items():
        for actor in actors:
            of_actor[actor].add(film)
    found, newest = {source: 0}, [source]
    while newest:
        near = {a for b in newest for film in of_actor[b] for a in films[film]} - set(found)
        found |= dict.fromkeys(near, found[newest[0]] + 1)
        newest = list(near)
    return found


def test_distances_equal_a_plain_search(spark, sf001):
    movies = read_table(spark, sf001, "movies")
    films = {r.imdb_title_id: {a.strip(STRIP_CHARACTERS) for a in (r.actors or "").split(",")} - {""}
             for r in movies.select("imdb_title_id", "actors").collect()}
    counts = Counter(a for actors in films.values() for a in actors)
    source = min(counts, key=lambda a: (-counts[a], a))
    want = _search(films, source)
    got = costar_distance(movies).collect()
    assert {r.actor: r.distance for r in got} == {a: want.get(a) for a in counts}
    assert len(got) == len(counts)


def test_odd_casts(spark):
    rows = [("t1", " A, B ,, A"), ("t1", " A, B ,, A"), ("t2", "B,C"), ("t3", None), ("t4", ""), ("t5", "X, Y"), ("t6", "a, C"), ("t7", "A")]
    movies = spark.createDataFrame(rows, "imdb_title_id string, actors string")
    assert dict(map(tuple, costar_distance(movies).collect())) == {"A": 0, "B": 1, "C": 2, "a": 3, "X": None, "Y": None}
    assert dict(map(tuple, costar_distance(movies, "Y").collect()))["X"] == 1
    assert costar_distance(movies.where("false")).collect() == []


def test_a_chain_of_fifty_films(spark):
    rows = [(k, k + d) for k in range(50) for d in (0, 1)]
    found = hop_distances(spark.createDataFrame(rows, "film int, actor int").coalesce(1), "film", "actor", 0)
    assert dict(map(tuple, found.collect())) == {k: k for k in range(51)}
