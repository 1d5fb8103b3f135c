"""Result sinks: save named result tables under one folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_results(spark: SparkSession, tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
                  output_dir: str, fmt: str = "parquet", parallel: int = 4) -> DataFrame:
    """Write each table to ``output_dir``/<name> and return an index (name, path, n_rows).

    A table may be given as a function building it, so that building (which can run jobs)
    also happens in parallel. Up to ``parallel`` tables are written at once: each write is
    its own Spark job and the scheduler runs them side by side. The row counts in the index
    are read back from the written files.
    """
    root = output_dir.rstrip("/")

    def write(item: tuple[str, DataFrame | Callable[[], DataFrame]]) -> str:
        name, table = item
        df = table() if callable(table) else table
        df.write.mode("errorifexists").format(fmt).save(f"{root}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, tables.items()))
    index = None
    for name in written:
        path = f"{root}/{name}"
        counted = spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("name"), F.lit(path).alias("path"), "n_rows")
        index = counted if index is None else index.unionByName(counted)
    if index is None:
        return spark.createDataFrame([], "name string, path string, n_rows bigint")
    return index
