"""Stream the catalogue's CSV export lines into the typed catalogue table and the quarantine.

Lines arrive as appended rows in any batches. Each line is judged by itself with the batch
parser, so a micro-batch is a pure projection with no state. Each micro-batch is written
under ``batch_id=<n>`` of both outputs with that folder overwritten: when a restart replays
the last unfinished batch (same id, same offsets from the checkpoint), it rewrites the same
folders, so no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablelens.session import work_path
from tablelens.sources.catalogue import CSV_LINES_SCHEMA, stream_path
from tablelens.sources.csv_lines import accepted_rows, parse_lines, rejected_lines


def start_csv_ingest(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                     available_now: bool = True):
    """Start the ingest stream from a streaming DataFrame of (file_name, line_no, line)."""
    root = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            accepted_rows(parsed).write.mode("overwrite").parquet(
                f"{root}/accepted/batch_id={batch_id}")
            rejected_lines(parsed).write.mode("overwrite").parquet(
                f"{root}/rejected/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingested(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The accepted rows and the quarantine written so far (batch folders merged); empty
    tables when no batch has run yet."""
    root = output_dir.rstrip("/")
    empty = parse_lines(spark.createDataFrame([], CSV_LINES_SCHEMA))
    out = []
    for name, shape in (("accepted", accepted_rows(empty)), ("rejected", rejected_lines(empty))):
        try:
            out.append(spark.read.schema(shape.schema).parquet(f"{root}/{name}")
                       .select(*shape.columns))
        except AnalysisException:
            out.append(shape)
    return out[0], out[1]


def catalogue_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the stored export lines until all are processed; return the
    accepted rows. Called again with the same ``output_dir`` it takes in only new lines; without
    one it starts afresh under the checkpoint folder."""
    out = output_dir or work_path(spark, "csv_stream")
    query = start_csv_ingest(read_lines_stream(spark, stream_path(data_dir, "movie_csv_lines")),
                             out, f"{out}/_progress")
    query.awaitTermination()
    return ingested(spark, out)[0]
