"""Put together CSV records whose quoted fields hold line breaks, from the single lines of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Neighbouring lines of a file that one task walks through.
LINES_TOGETHER = 100_000


def join_records(lines: DataFrame, lines_together: int = LINES_TOGETHER) -> DataFrame:
    """One row per record: file_name, line_no of its first line, and its lines joined by line feeds.

    A record goes on until its double quotes are even in number or the file ends, so a line starts
    a record if the quotes before it in the file are even in number. Files are cut into blocks of
    lines; each block finds its possible starts for an even and for an odd number of quotes before
    it, and one row per block settles which of the two holds. So a large file is spread over tasks.
    """
    block = ["file_name", "__block"]
    inside = Window.partitionBy(*block).orderBy("line_no")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = lines.select("file_name", "line_no", "line",
                          F.floor(F.col("line_no") / lines_together).alias("__block"),
                          (F.regexp_count("line", F.lit('"')) % 2).alias("__odd"))
    placed = marked.withColumn("__open", F.coalesce(F.sum("__odd").over(before), F.lit(0)) % 2).withColumns({
        "__even_start": F.max(F.when(F.col("__open") == 0, F.col("line_no"))).over(so_far),
        "__odd_start": F.max(F.when(F.col("__open") == 1, F.col("line_no"))).over(so_far)})

    def start(odd_before: str) -> F.Column:
        return F.when(F.col(odd_before) == 0, F.col("__even_start")).otherwise(F.col("__odd_start"))

    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy(*block).agg(F.sum("__odd").alias("__odd"), F.max("__even_start").alias("__even_start"),
                                         F.max("__odd_start").alias("__odd_start"))
              .withColumn("__odd_before", F.coalesce(F.sum("__odd").over(earlier), F.lit(0)) % 2)
              .withColumn("__last", start("__odd_before"))
              .select(*block, "__odd_before", F.max("__last").over(earlier).alias("__carried")))
    first = F.coalesce(start("__odd_before"), F.col("__carried"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (placed.join(blocks, block).withColumn("__first", first).groupBy("file_name", "__first")
            .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"))
            .select("file_name", F.col("__first").alias("line_no"), "line"))
