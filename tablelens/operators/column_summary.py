"""Exact statistics of many numeric columns at once, without turning each row into one row per column.

Each task adds up its rows' count, sums and bounds of every column in whole numbers. An aggregate with a few
expressions for each column would be too long a function for the JVM to compile, and so slow. The values at the
quartiles are then narrowed down: each pass cuts the interval in which a value lies into equal parts, counts the rows in each part, and
goes on with the part that holds the value. Two passes suffice for most columns, five for any. Each task keeps
and sends only these counts, so memory and shuffled rows don't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

QUARTILES = [0.25, 0.5, 0.75]
# A pass cuts an interval into at most so many parts.
ACCURACY = 10_000
# Products of two such digits of a number, summed over a batch of up to 8 million rows, fit into 64 bits.
DIGIT_BITS = 20


def _rounded(value: Fraction, places: int) -> float:
    """Halves go to even, decided on the exact value."""
    return float(Fraction(round(value * 10 ** places), 10 ** places))


def _rounded_root(square: Fraction, places: int) -> float:
    scaled = square * 100 ** places
    below = isqrt(scaled.numerator // scaled.denominator)
    middle = Fraction(2 * below + 1, 2) ** 2
    return (below + (scaled > middle or scaled == middle and below % 2)) / 10 ** places


def _reader():
    """A function that gives a column's present values, counted in 1 / ``unit``."""

    def whole_numbers(column: pa.Array, unit: int) -> np.ndarray:
        x = column.drop_null().to_numpy(zero_copy_only=False)
        if x.dtype == np.int64:
            return x
        x = np.rint(x * unit)
        if not (np.abs(x) < 1e18).all():
            raise ValueError("a value isn't a number of at most 18 digits")
        return x.astype(np.int64)

    return whole_numbers


def column_sums(table: DataFrame, columns: Sequence[str], units: Sequence[int]) -> dict[int, Row]:
    """``n``, ``total``, ``squares``, ``least`` and ``most`` of each column that has values, by its position."""
    whole_numbers = _reader()

    def sum_and_squares(x: np.ndarray) -> tuple[int, int]:
        """The exact sum of ``x`` and of its squares."""
        # The last digit has the sign.
        digits = [x >> shift & (1 << DIGIT_BITS) - 1 for shift in range(0, 60, DIGIT_BITS)] + [x >> 60]
        total = sum(int(d.sum()) << DIGIT_BITS * k for k, d in enumerate(digits))
        return total, sum(int(d @ e) << DIGIT_BITS * (k + m) for k, d in enumerate(digits) for m, e in enumerate(digits))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple] = {}
        for batch in batches:
            for i, unit in enumerate(units):
                x = whole_numbers(batch.column(i), unit)
                if len(x):
                    n, total, squares, least, most = sums.get(i, (0, 0, 0, x[0], x[0]))
                    more, more_squares = sum_and_squares(x)
                    sums[i] = (n + len(x), total + more, squares + more_squares, min(least, x.min()), max(most, x.max()))
        if sums:
            n, total, squares, least, most = zip(*sums.values())
            exact = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int64()), pa.array(n, pa.int64()), pa.array(map(Decimal, total), exact),
                 pa.array(map(Decimal, squares), exact), pa.array(least, pa.int64()), pa.array(most, pa.int64())],
                names=["i", "n", "total", "squares", "least", "most"])

    parts = table.select(*columns).mapInArrow(
        add_up, "i bigint, n bigint, total decimal(38,0), squares decimal(38,0), least bigint, most bigint")
    found = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")],
                                   F.min("least").alias("least"), F.max("most").alias("most"))
    return {r["i"]: r for r in found.collect()}


def _part_counts(intervals: Sequence[tuple[str, int, int]], widths: Sequence[int], columns: Sequence[str],
                 bounds: Mapping[str, tuple[int, int]], units: Mapping[str, int]):
    """A function that counts a task's rows in each part, of the given width, of each (column, low, high)."""
    whole_numbers = _reader()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((high - low) // width + 1, np.int64) for (_, low, high), width in zip(intervals, widths)]
        for batch in batches:
            values = {c: whole_numbers(batch.column(i), units[c]) for i, c in enumerate(columns)}
            for (c, low, high), width, n in zip(intervals, widths, counts):
                x = values[c]
                if (low, high) != bounds[c]:
                    x = x[(x >= low) & (x <= high)]
                # Unsigned, as an interval may be wider than the greatest signed number.
                part = (x.astype(np.uint64) - np.array(low).astype(np.uint64)) // np.uint64(width)
                n += np.bincount(part.astype(np.int64), minlength=len(n))
        for k, n in enumerate(counts):
            part = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), k)), pa.array(part), pa.array(n[part])],
                                             names=["interval", "part", "n"])

    return count


def values_at_ranks(table: DataFrame, bounds: Mapping[str, tuple[int, int]], units: Mapping[str, int],
                    ranks: Mapping[str, set[int]]) -> dict[tuple[str, int], int]:
    """The value at each of the ``ranks`` (from 0) of each column's sorted values. Values are counted in
    1 / ``units``, and ``bounds`` are the column's least and greatest."""
    # The interval in which each value lies, and its rank among the values there.
    found = {(c, r): (*bounds[c], r) for c in ranks for r in ranks[c]}
    while searched := {k: v for k, v in found.items() if v[0] < v[1]}:
        intervals = sorted({(c, low, high) for (c, _), (low, high, _) in searched.items()})
        widths = [(high - low) // ACCURACY + 1 for _, low, high in intervals]
        columns = sorted({c for c, _, _ in intervals})
        counted = table.select(*columns).mapInArrow(_part_counts(intervals, widths, columns, bounds, units),
                                                    "interval bigint, part bigint, n bigint")
        wanted = table.sparkSession.createDataFrame(
            [(intervals.index((c, low, high)), c, r, rank) for (c, r), (low, high, rank) in searched.items()],
            "interval bigint, name string, at bigint, rank bigint")
        running = Window.partitionBy("interval").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = counted.groupBy("interval", "part").agg(F.sum("n").alias("n")).withColumn("until", F.sum("n").over(running))
        hits = placed.join(F.broadcast(wanted), "interval").where("rank < until and rank >= until - n")
        for k, c, r, part, rank in hits.selectExpr("interval", "name", "at", "part", "rank - until + n").collect():
            low = intervals[k][1] + part * widths[k]
            found[c, r] = (low, min(intervals[k][2], low + widths[k] - 1), rank)
    return {k: low for k, (low, _, _) in found.items()}


def describe_columns(table: DataFrame, columns: Sequence[str], scale: int, places: int) -> DataFrame:
    """``column_name``, n, mean, sample std, min, quartiles and max of each column, rounded to ``places``.

    Columns are bigint or double; doubles carry at most ``scale`` decimals. NULLs are left out; a column
    without values has n = 0 and NULL elsewhere, and one value has no std. A sum of squares of more than
    38 digits stops the query. ``table`` is read a few times, so a costly one should be written first. Only sums
    and quartiles, a few numbers for each column, reach the driver, where whole numbers of any size make the last steps exact.
    """
    whole = [isinstance(table.schema[c].dataType, LongType) for c in columns]
    units = [1 if w else 10 ** scale for w in whole]
    sums = column_sums(table, columns, units)
    # A quartile lies between the values at two neighbouring ranks.
    position = {(i, q): Fraction(p) * (s["n"] - 1) for i, s in sums.items() for q, p in enumerate(QUARTILES)}
    at_rank = values_at_ranks(
        table, {columns[i]: (s["least"], s["most"]) for i, s in sums.items()}, dict(zip(columns, units)),
        {columns[i]: {r for q in range(len(QUARTILES)) for r in (position[i, q].__floor__(), position[i, q].__ceil__())} for i in sums})
    spark = table.sparkSession

    def row(i: int) -> tuple:
        if i not in sums:
            return (columns[i], 0, *[None] * 7)
        s, unit = sums[i], units[i]
        n, total, squares = s["n"], Fraction(s["total"]) / unit, Fraction(s["squares"]) / unit ** 2
        quartiles = []
        for q in range(len(QUARTILES)):
            at = position[i, q]
            low, high = at_rank[columns[i], at.__floor__()], at_rank[columns[i], at.__ceil__()]
            quartiles.append(_rounded((low + (at - at.__floor__()) * (high - low)) / unit, places))
        std = _rounded_root((n * squares - total ** 2) / (n * (n - 1)), places) if n > 1 else None
        return (columns[i], n, _rounded(total / n, places), std, _rounded(Fraction(s["least"], unit), places), *quartiles,
                _rounded(Fraction(s["most"], unit), places))

    statistics = ", ".join(f"{c} double" for c in ("mean", "std", "min", "q25", "median", "q75", "max"))
    return spark.createDataFrame([row(i) for i in range(len(columns))], f"column_name string, n bigint, {statistics}")
