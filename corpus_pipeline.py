"""Clean a corpus in stages, each over all that the one before it kept.

``run(spark, data_dir)`` reads ``documents`` and returns the final sample. Between stages the
documents are written as Parquet under the session's checkpoint folder.

Rows that share a ``doc_id`` are one document and stay or go together. Missing and empty texts are kept
by the stages that look for something in a text. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.decontamination import benchmark_matches
from tablelens.llm.line_dedup import drop_shared_lines
from tablelens.llm.mixing import mix
from tablelens.llm.shingle_join import similar_documents
from tablelens.llm.toxicity import learn_toxicity, score_toxicity
from tablelens.session import materialize

# A document goes if its toxicity reaches this score.
TOXIC = 0.5


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labels doesn't find toxic."""
    tagger = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, tagger).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines that others hold too; ``n_chars`` follows the text.

    A document that held nothing but such lines goes: each of them stays in another document.
    """
    cleaned = drop_shared_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest doc_id."""
    copies = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose tokens meet the target shares of sources, languages and topics."""
    return mix(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing", mixed_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
