"""Give every document the columns of the next one in the order of their ids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import materialize

# Ids are cut into so many intervals with equal numbers of rows, and these into parts of equal width.
INTERVALS = 256
# Rows of neighbouring ids that are sorted together, where ids are spread evenly.
ROWS_TOGETHER = 200
# Ids of copied rows that are sent to all tasks; beyond that, documents are shuffled to meet them.
MOST_BROADCAST = 1_000_000
# Stands for a missing document id: below every real one.
_NO_ID = -(2 ** 63)


def add_next(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document with the next smaller ``doc_id``; the smallest
    gets the largest one's, a single document its own.

    Rows that share an id follow each other in a fixed order of their ``text``. Rows without an id come
    last. Ids may be dense, have wide gaps or be 64-bit hashes: the intervals follow their distribution,
    so a few far ids don't push all others into one task. Documents are shuffled once, with one copied
    row for each part.
    """
    own = docs.columns
    docs = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)))
    shares = [k / INTERVALS for k in range(1, INTERVALS)]
    n, low, high, cuts = docs.agg(F.count("*"), F.min("__id"), F.max("__id"), F.percentile_approx("__id", shares)).first()
    cuts = sorted(set(cuts or []))
    edges = F.array(*[F.lit(float(x)) for x in (low or 0, *cuts, high or 0)])
    parts = math.ceil(n / INTERVALS / ROWS_TOGETHER)
    interval = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda cut: cut <= F.col("__id")))
    # As doubles, differences of ids can't overflow; close ids may then fall into one part.
    start, end = F.get(edges, F.col("__interval")), F.get(edges, F.col("__interval") + 1)
    place = F.coalesce((F.col("__id").cast("double") - start) / F.nullif(end - start, F.lit(0.0)), F.lit(0.0))
    docs = docs.withColumn("__interval", interval).withColumn(
        "__part", F.col("__interval") * F.lit(parts + 1).cast("bigint") + F.floor(place * parts))
    # The largest document of a part is also sent to the next part above, whose smallest one needs it.
    tops = materialize(docs.groupBy("__interval", "__part").agg(F.max("__id").alias("top")), "part-tops")
    below = Window.orderBy("__interval").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.groupBy("__interval").agg(F.max("top").alias("top")).select(
        "__interval", F.coalesce(F.max("top").over(below), F.lit(high)).alias("carried"))
    before = F.lag("top").over(Window.partitionBy("__interval").orderBy("__part"))
    sent = materialize(tops.join(F.broadcast(carried), "__interval").select(
        F.coalesce(before, "carried").alias("__id"), F.col("__part").alias("__also")), "sent-copies")
    if sent.count() <= MOST_BROADCAST:
        sent = F.broadcast(sent)
    to = F.array_compact(F.array(
        F.struct(F.col("__part").alias("part"), F.lit(1).alias("own")),
        F.when(F.col("__also").isNotNull(), F.struct(F.col("__also").alias("part"), F.lit(0).alias("own")))))
    order = Window.partitionBy("__to.part").orderBy("__to.own", "__id", F.xxhash64("text"))
    rows = docs.join(sent, "__id", "left").withColumn("__to", F.explode(to))
    added = {f"next_{c}": F.lag(c).over(order) for c in columns}
    return rows.withColumns(added).where(F.col("__to.own") == 1).select(*own, *added)
