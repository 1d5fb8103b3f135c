"""Stored tables of rows by title that are updated without being rewritten.

Each version adds, for every table, the new rows of some titles and the list of these titles, whose
older rows no longer count. A version exists once its line in the store's list of versions is written,
so an update that breaks off leaves the store as it was. Nothing is ever deleted, and earlier versions
stay readable. One update may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.joins import DEFAULT_BROADCAST_LIMIT, attach_lookup

KEY = "imdb_title_id"


class TitleStore:
    """The tables under ``path``, which all executors must reach. A new folder is an empty store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list:
        try:
            listed = self.spark.read.schema("version int, table string, folder string").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(listed.collect())

    @property
    def version(self) -> int:
        """The number of the latest version, -1 for an empty store."""
        return max((v for v, *_ in self._versions()), default=-1)

    def commit(self, tables: Mapping[str, tuple[DataFrame, DataFrame | None]]) -> int:
        """Add a version: for each table its new rows and the titles that they replace (None: add rows only)."""
        version = self.version + 1
        lines = []
        for table, (rows, titles) in tables.items():
            folder = f"{table}-{version}-{uuid.uuid4().hex[:8]}"
            rows.write.parquet(f"{self.path}/{folder}/rows")
            if titles is not None:
                titles.select(KEY).distinct().write.parquet(f"{self.path}/{folder}/titles")
            lines.append((version, table, folder if titles is None else f"{folder}/"))
        self.spark.createDataFrame(lines, "version int, table string, folder string").coalesce(1).write.mode(
            "append").parquet(f"{self.path}/versions")
        return version

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The rows of ``table`` as of ``version``, by default the latest.

        Only the lists of replaced titles are joined, and broadcast while they are small.
        """
        parts = [(v, folder) for v, name, folder in self._versions() if name == table and (version is None or v <= version)]
        if not parts:
            raise ValueError(f"{self.path} has no table {table}")
        rows = replaced = None
        for v, folder in parts:
            part = self.spark.read.parquet(f"{self.path}/{folder.rstrip('/')}/rows").withColumn("__version", F.lit(v))
            rows = part if rows is None else rows.unionByName(part)
            if folder.endswith("/"):
                titles = self.spark.read.parquet(f"{self.path}/{folder}titles").withColumn("__since", F.lit(v))
                replaced = titles if replaced is None else replaced.unionByName(titles)
        if replaced is None:
            return rows.drop("__version")
        latest = replaced.groupBy(KEY).agg(F.max("__since").alias("__since"))
        current = attach_lookup(rows, latest, [KEY], null_safe=False, broadcast_limit=DEFAULT_BROADCAST_LIMIT)
        return current.where("__since is null or __version >= __since").drop("__version", "__since")
