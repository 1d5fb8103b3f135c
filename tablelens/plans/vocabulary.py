"""Lasting numbers for directors and production companies.

The rating model's features are positions in a vocabulary. New exports bring new names; these get the
next free numbers, so features and models that are stored already stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.indexing import dense_positions
from tablelens.plans.ingest import catalogue_csv_ingest, multiline_csv_ingest
from tablelens.plans.films import category_films, credit_fill, strip_text_columns
from tablelens.plans.model import company_text, vocabularies
from tablelens.session import materialize, work_path
from tablelens.sources.title_store import TitleStore

FIELDS = ["director", "production_company"]
TABLE = "vocabulary"


def export_names(rows: DataFrame) -> DataFrame:
    """``field`` and ``name`` of every catalogue row, cleaned as the film table is."""
    clean = credit_fill(strip_text_columns(rows)).withColumn("production_company", company_text(F.col("production_company")))
    return clean.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in FIELDS])))


def new_names(known: DataFrame, names: DataFrame, version: int) -> DataFrame:
    """Numbers for the names that ``known`` (``field``, ``name``, ``idx``) lacks: ``field``, ``name``,
    ``idx`` and ``version``.

    In each field they go on from the last number, by falling number of rows in ``names``, ties by
    name. Known names aren't touched, so taking in the same names again adds nothing.
    """
    counts = names.groupBy("field", "name").agg(F.count("*").alias("n"))
    fresh = materialize(counts.join(known.select("field", "name"), ["field", "name"], "left_anti"), "new_names")
    free = {r["field"]: r["last"] + 1 for r in known.groupBy("field").agg(F.max("idx").alias("last")).collect()}
    numbered = None
    for field in FIELDS:
        part = dense_positions(fresh.where(F.col("field") == field), [F.desc("n"), F.asc("name")])
        part = part.select("field", "name", (F.col("idx") + free.get(field, 0)).alias("idx"), F.lit(version).cast("bigint").alias("version"))
        numbered = part if numbered is None else numbered.unionByName(part)
    return numbered


def grow_vocabulary(store: TitleStore, names: DataFrame) -> None:
    """Add a version with the names that the stored vocabulary lacks; earlier versions stay readable."""
    store.commit({TABLE: (new_names(store.read(TABLE), names, store.version + 1), None)})


def vocabulary_update(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The vocabulary of directors and companies after two exports: each name with its number and the
    version that first held it.

    Version 0 is the rating model's vocabulary. ``store_path`` names the stored vocabulary to go on
    from; without it a new one is written to the checkpoint folder.
    """
    store = TitleStore(spark, store_path or work_path(spark, TABLE))
    if store.version < 0:
        vocab = vocabularies(spark, data_dir, category_films)
        parts = [v.select(F.lit(f).alias("field"), F.col(f).alias("name"), "idx", F.lit(0).cast("bigint").alias("version"))
                 for f, v in zip(FIELDS, (vocab.director, vocab.company), strict=True)]
        store.commit({TABLE: (parts[0].unionByName(parts[1]), None)})
    for export in (catalogue_csv_ingest, multiline_csv_ingest):
        grow_vocabulary(store, export_names(export(spark, data_dir)))
    return store.read(TABLE)
