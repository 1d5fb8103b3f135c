"""Follow how scraped ratings shift over time, from stored daily summaries.

A summary holds a day's count, exact total and a quantile sketch. Summaries merge, so a window of any
length needs no ratings row again, and new rows only add summaries of their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import work_path
from tablelens.sources.catalogue import read_table
from tablelens.sources.title_store import TitleStore

MEASURES = ["weighted_average_vote", "total_votes"]
DAYS = 30
# Keeps the rank error of a merged sketch near 0.3%.
SKETCH_SIZE = 1000
_MICROS_A_DAY = 86_400_000_000


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """``measure``, ``day`` (UTC), ``n``, ``total`` and ``sketch`` of each measure's values.

    Measures have up to four decimals, so totals are exact. Rows without a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("retrieved_at") / F.lit(_MICROS_A_DAY)).cast("int"))
    by_day = ratings.where("retrieved_at is not null").groupBy(day.alias("day")).agg(*[F.struct(
        F.lit(m).alias("measure"), F.count(m).alias("n"), F.sum(F.col(m).cast("decimal(24,4)")).alias("total"),
        F.kll_sketch_agg_double(F.col(m).cast("double"), F.lit(SKETCH_SIZE)).alias("sketch")).alias(m) for m in MEASURES])
    return by_day.select("day", F.inline(F.array(*MEASURES))).select("measure", "day", "n", "total", "sketch")


def trailing_windows(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """For each measure and day with ratings: count, mean and quartiles of the last ``days`` days.

    A day may have several summaries. The mean is exact; each quartile is a value of the window, off by
    at most 1% of its ranks. Each summary is copied to the days whose windows hold it.
    """
    present = summaries.select(F.col("day").alias("until")).distinct()
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    merged = (summaries.where("n > 0").withColumn("until", reach).join(present, "until", "left_semi").groupBy("measure", "until")
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.kll_merge_agg_double("sketch").alias("sketch")))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.withColumn("q", quartiles).select(
        "measure", F.col("until").alias("day"), "n", (F.col("total").cast("double") / F.col("n")).alias("mean"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"))


def add_summaries(store: TitleStore, ratings: DataFrame) -> None:
    """Store the summaries of new ratings rows beside those of earlier ones."""
    store.commit({"daily_summaries": (daily_summaries(ratings), None)})


def rating_drift(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Count, mean and quartiles of ratings and vote totals over trailing windows, for each day."""
    store = TitleStore(spark, work_path(spark, "rating_summaries"))
    add_summaries(store, read_table(spark, data_dir, "ratings"))
    return trailing_windows(store.read("daily_summaries"), days)
