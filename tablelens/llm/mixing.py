"""Sample a corpus to target token weights by source, language and topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize

MARGINS = ("source", "lang", "topic")
# Default targets are the present shares raised to these powers: below 1 evens them out.
POWERS = {"source": 0.7, "lang": 0.9, "topic": 1.0}
# With default targets at least this share of the tokens stays.
LEAST_KEPT = 0.8
TOLERANCE = 1e-6
SEED = 7

# The first topic whose words occur in a text names it; other texts are "general".
TOPIC_WORDS = (("legal", ("licensed", "license", "copyright", "rights reserved")),
               ("technical", ("token =", "key =", "password", "http://", "https://")),
               ("contact", ("@", "phone", "tel.")))


def topic_of(text: Column, topics: Sequence[tuple[str, Sequence[str]]] = TOPIC_WORDS) -> Column:
    """The first topic with a word in the lower-cased text, else ``general``, also for a null text."""
    lowered = F.lower(text)
    found = F.lit("general")
    for topic, words in reversed(topics):
        has = F.lit(False)
        for word in words:
            has |= F.contains(lowered, F.lit(word))
        found = F.when(has, topic).otherwise(found)
    return found


def token_weight(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("double")


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target share of each value of ``column``: its present share of tokens raised to ``power``."""
    shares = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("__w"))
    total = shares.agg(F.sum("__w").alias("__total"))
    return shares.join(F.broadcast(total)).select(column, (F.col("__w") / F.col("__total")).alias("target"))


def reachable_targets(cells: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Targets of ``column`` where no value gets more than all its text, the sum of its cells' ``most``.

    What such values fall short of goes to the others in proportion to their targets.
    """
    values = materialize(cells.groupBy(column).agg(F.sum("most").alias("__all")).join(targets, column), "mix-targets")
    factor, last = 1.0, 0.0
    while factor > last * (1 + 1e-12):
        short = F.col("__all") <= F.col("target") * factor
        whole, shared = values.agg(F.sum(F.when(short, F.col("__all"))), F.sum(F.when(~short, F.col("target")))).first()
        last, factor = factor, (1 - (whole or 0.0)) / shared if shared else factor
    return values.select(column, F.least("__all", F.col("target") * last).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE,
         kept: float | None = None) -> DataFrame:
    """Iterative proportional fitting: add ``share`` to ``cells`` so that its sums meet all targets.

    ``cells`` has one row for each combination of values with its ``tokens`` (above 0). Each step
    scales the shares to one margin's targets in turn, until no sum is off by more than
    ``tolerance``. Values that a target table lacks get no share. Targets that no weights can meet
    raise an error once three rounds bring no more progress.

    With ``kept``, no share is larger than the cell's part of a sample with that share of all tokens.
    Values with too little text for their target are then used whole and the others make up for
    them; where the sums still can't all be met, the last round's shares are the result.
    """
    for column, target in targets.items():
        cells = cells.join(target.select(column), column, "left_semi")
    if kept is None:
        cells = cells.withColumn("most", F.lit(float("inf")))
    else:
        total = cells.agg(F.sum("tokens")).first()[0] or 0.0
        cells = cells.withColumn("most", F.col("tokens") / F.lit(kept * total))
        targets = {column: reachable_targets(cells, column, target) for column, target in targets.items()}
    for column, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"__{column}"), column)
    cells = materialize(cells.withColumn("share", F.least("tokens", "most")), "mix-cells")
    best, stalled = float("inf"), 0
    while True:
        off = 0.0
        for column in targets:
            target, now, free = F.col(f"__{column}"), F.col("__sum"), F.col("__free")
            sums = cells.groupBy(column).agg(
                F.sum("share").alias("__sum"), F.sum(F.when(F.col("share") < F.col("most"), F.col("share"))).alias("__free"))
            # Only cells that have text left can make up for a sum that is too small.
            factor = F.when(now > target, target / now).otherwise(F.coalesce(1 + (target - now) / free, F.lit(1.0)))
            cells = materialize(
                cells.drop("__off").join(sums, column).withColumns({
                    "__off": F.abs(now - target), "share": F.least(F.col("share") * factor, F.col("most")),
                }).drop("__sum", "__free"), "mix-cells")
            off = max(off, cells.agg(F.max("__off")).first()[0] or 0.0)
        stalled = stalled + 1 if off > 0.999 * best else 0
        if off <= tolerance or kept is not None and stalled == 3:
            return cells.drop("__off", "most", *[f"__{column}" for column in targets])
        if stalled == 3:
            raise ValueError(f"these target shares can't be met together: a sum stays off by {off:.3g}")
        best = min(best, off)


def mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, seed: int = SEED,
        tolerance: float = TOLERANCE, kept: float | None = None) -> DataFrame:
    """A sample of ``docs`` whose expected token shares meet the targets of every margin at once.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to tables of a value and its ``target``
    share; by default large shares are evened out by ``POWERS``. Each row stays with the
    probability that its combination of values was given, the largest one being 1, so the sample is
    as large as the targets allow.

    At least the share ``kept`` of the tokens is expected to stay: values too rare to fill their
    target in a sample of that size stay whole, and the others share out the rest, so a rare value
    never thins them. It is ``LEAST_KEPT`` with default targets; given targets are met exactly,
    however small the sample gets, unless ``kept`` is given too. The draw hashes ``doc_id`` and
    text, so a retried task and repeated rows decide alike.

    Missing values form a group of their own. Texts without words carry no weight and stay.
    Columns ``topic``, ``n_tokens`` and ``probability`` are added or replaced.
    """
    known = docs.withColumns({"topic": topic_of(F.col("text")), "n_tokens": token_weight(F.col("text"))})
    # A prefix keeps a missing value apart from every text and lets it join.
    group = {c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in MARGINS}
    cells = (known.groupBy(*[group[c].alias(c) for c in MARGINS])
             .agg(F.sum("n_tokens").alias("tokens")).where(F.col("tokens") > 0))
    cells = materialize(cells, "mix-counts")
    if targets is None:
        wanted = {c: tempered_targets(cells, c, POWERS[c]) for c in MARGINS}
        kept = LEAST_KEPT if kept is None else kept
    else:
        wanted = {c: t.select(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c), "target")
                  for c, t in targets.items()}
    raked = rake(cells, wanted, tolerance, kept).withColumn("__ratio", F.col("share") / F.col("tokens"))
    largest = raked.agg(F.max("__ratio").alias("__largest"))
    chances = raked.join(F.broadcast(largest)).select(
        *[F.col(c).alias(f"__{c}") for c in MARGINS], (F.col("__ratio") / F.col("__largest")).alias("__chance"))
    matches = F.lit(True)
    for c in MARGINS:
        matches &= group[c] == F.col(f"__{c}")
    absent = F.when(F.col("n_tokens") == 0, 1.0).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2 ** 53)) / float(2 ** 53)
    return (known.join(chances, matches, "left")
            .withColumn("probability", F.coalesce("__chance", absent))
            .where(draw < F.col("probability")).drop("__chance", *[f"__{c}" for c in MARGINS]))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled to evened-out shares of source, language and topic, with the number of
    words and the probability of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    return mix(docs).select("doc_id", "source", "lang", "topic", F.col("n_tokens").cast("bigint").alias("n_tokens"),
                            "probability")
