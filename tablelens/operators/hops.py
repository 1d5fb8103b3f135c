"""How many steps separate one member from all others, where sharing a group is one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize, work_path


def hop_distances(rows: DataFrame, group: str, member: str, source: str | None) -> DataFrame:
    """``member`` and ``distance`` from ``source`` for every member that a chain of groups leads to.

    A breadth-first search over the rows of (``group``, ``member``), one round for each step: the
    newest members lead to their groups, and these to all their members. Pairs of members are never
    listed, so a large group costs its rows, not their square. A member next to the newest ones is at
    most one step nearer to the source, so only the last two rounds have to be left out.

    Each round's groups and members are written, so Spark knows their sizes: small ones are broadcast
    and ``rows`` stays where it is. NULLs belong to nothing; a source that has no row reaches nobody.
    """
    spark = rows.sparkSession
    rows = materialize(rows.select(group, member).dropna().distinct(), "memberships")
    path = work_path(spark, "distances")
    found = rows.where(F.col(member) == F.lit(source)).select(member).distinct()
    known, distance = None, 0
    while True:
        at = f"{path}/distance={distance}"
        found.write.parquet(at)
        newest = spark.read.parquet(at)
        if newest.isEmpty():
            return spark.read.parquet(path).select(member, F.col("distance").cast("bigint").alias("distance"))
        groups = materialize(rows.join(newest, member, "left_semi").select(group).distinct(), "groups")
        near = rows.join(groups, group, "left_semi").select(member).distinct()
        found = near.join(newest if known is None else newest.unionByName(known), member, "left_anti")
        known, distance = newest, distance + 1
