"""Statistics of many columns against exact ones of plain lists. The numbers are made up for the tests."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from tablelens.operators import column_summary
from tablelens.operators.column_summary import column_sums, describe_columns, values_at_ranks

NAMES = ["few", "many", "one", "none", "large"]


@pytest.mark.parametrize("n, accuracy", [(1, 10_000), (2, 10_000), (7, 10_000), (4000, 10_000), (4000, 50)])
def test_equals_plain_statistics(spark, monkeypatch, n, accuracy):
    monkeypatch.setattr(column_summary, "ACCURACY", accuracy)
    rng = random.Random(n)
    rows = [(rng.randint(10, 99) / 10, rng.randrange(10 ** 6), 5 if k == 0 else None, None, 2 ** 52 + rng.randrange(1000))
            for k in range(n)]
    table = spark.createDataFrame(rows, "few double, many bigint, one bigint, none double, large bigint").repartition(3)
    got = {r.column_name: r for r in describe_columns(table, NAMES, 3, 1).collect()}
    assert list(got) == NAMES
    for k, name in enumerate(NAMES):
        values = sorted(r[k] for r in rows if r[k] is not None)
        row = got[name]
        assert row.n == len(values)
        if not values:
            assert row[2:] == (None,) * 7
            continue
        assert (row.min, row.max) == (values[0], values[-1])
        assert row.mean == pytest.approx(statistics.mean(values), abs=0.0501)
        if len(values) > 1:
            assert row.std == pytest.approx(statistics.stdev(values), abs=0.0501)
        else:
            assert row.std is None
        for p, quartile in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            at = p * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            assert quartile == pytest.approx(low + (at - math.floor(at)) * (high - low), abs=0.0501)


def test_sums_and_ranks_of_any_whole_numbers(spark):
    values = [-2 ** 63, 2 ** 63 - 1, -1, 0, 7, 7]
    table = spark.createDataFrame([(v, v % 10 / 10) for v in values], "x bigint, y double").repartition(2)
    small = table.where("x between -1 and 7")
    s = column_sums(small, ["x", "y"], [1, 10])
    assert [tuple(map(int, s[i][1:])) for i in (0, 1)] == [(4, 13, 99, -1, 7), (4, 23, 179, 0, 9)]
    s = column_sums(table.where("x < -1"), ["x"], [1])[0]
    assert (int(s.total), int(s.squares)) == (-2 ** 63, 2 ** 126)
    found = values_at_ranks(table, {"x": (min(values), max(values))}, {"x": 1}, {"x": set(range(6))})
    assert found == {("x", k): v for k, v in enumerate(sorted(values))}
