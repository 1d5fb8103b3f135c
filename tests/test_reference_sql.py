"""Each job with a reference statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from tablelens.plans import ingest, jobs
from tablelens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows

# Outputs whose row order is part of the result.
ORDERED = {"top_countries_by_rating", "top_major_countries", "top_countries_by_volume",
           "country_ranking", "top_directors", "top_established_directors", "rating_by_genre",
           "duration_by_genre"}


def _job(name):
    for module in (jobs, ingest):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = _job(name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    if name in ("rating_by_genre", "duration_by_genre"):
        # Ordered by the rounded mean, then the key.
        expected = sorted(expected, key=lambda r: (-r[2], r[0]))
    assert_same_rows(got, expected, ordered=name in ORDERED)
