"""Mix sources to target weights by thresholds on a hash.

Every document has a fixed hash. For each source, sizes are summed by hash
bucket; the running sum shows the bucket in which the budget is reached, and
only that bucket is summed again in finer steps. What remains is a threshold
per source, so documents are chosen by a filter and never sorted.

Targets follow the weights but stop at ``max_repeats`` times a source's size;
what that leaves over is shared again by weight. A source whose target exceeds
its size is taken whole as often as it fits, plus a chosen part.

Defined results: a null text has size 0; a null source is a source of its own
and comes last. Only ``doc_id`` decides the hash, so reruns agree and rows that
repeat a ``doc_id`` are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 4


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    With sources ordered by size per weight, those that reach their limit come
    first. Taking more of them as limited raises the rate per weight that is left
    for the others until the first source that is not, and lowers it afterwards,
    so the largest rate is the right one. The table has one row per source, which
    keeps the windows small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (totals.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
                .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward))
    return (weighted.withColumn("rate", rate)
            .withColumn("common", F.max("rate").over(everything))
            .select("source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target")))


def _digit(level: int) -> Column:
    """Bits of the hash that tell buckets of one level apart."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def _prefix(level: int) -> Column:
    """All bits of the hash down to and including a level."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the exclusive threshold on the hash prefix under which sizes sum nearly to ``budget``."""
    frontier = budgets.select(F.col("source").alias("of"), F.col("budget").cast("double").alias("left"),
                              F.lit(0).cast("long").alias("inside"))
    for level in range(LEVELS):
        matches = F.col("source").eqNullSafe(F.col("of"))
        if level:
            matches &= _prefix(level - 1) == F.col("inside")
        histogram = (sized.join(frontier, matches).groupBy("of", "left", "inside", _digit(level).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        running = Window.partitionBy("of").orderBy("bucket")
        # The bucket in which the budget is reached, or the last one.
        reached = F.struct((F.col("upto") < F.col("left")).alias("short"),
                           F.when(F.col("upto") < F.col("left"), -F.col("bucket")).otherwise(F.col("bucket")).alias("o"),
                           "bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("rest"), "words")
        found = (histogram.withColumn("upto", F.sum("words").over(running))
                 .groupBy("of", "inside").agg(F.min(reached).alias("at")))
        frontier = written(found.select(
            "of", F.col("at.rest").alias("left"), (F.col("inside") * (1 << LEVEL_BITS) + F.col("at.bucket")).alias("inside"),
            F.col("at.words").alias("words")), "mixture-frontier")
    # The last bucket is taken when that comes closer to the budget than leaving it.
    return frontier.select("of", (F.col("inside") + (F.col("left") * 2 >= F.col("words")).cast("long")).alias("threshold"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2) -> DataFrame:
    """Per document its size in words, its source's size and target, and how often it is taken (``copies``)."""
    sized = written(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("hash")), "document-sizes")
    totals = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(source_targets(totals, weights, share, max_repeats).withColumn("whole", whole), "source-targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(sized, budgets.where("budget > 0"))
    plan = (targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "whole",
                    F.coalesce("threshold", F.lit(0)).alias("threshold")))
    chosen = (_prefix(LEVELS - 1) < F.col("threshold")).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("whole") + chosen).alias("copies")))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_repeats: int = 2) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    taken = (mix_sources(documents, weights, share, max_repeats).where("copies > 0")
             .groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies")))
    names = documents.columns
    packed = documents.select(F.struct(*[documents[c] for c in names]).alias("document"))
    return (packed.join(taken, F.col("document.doc_id").eqNullSafe(F.col("taken_id")))
            .select("document", F.explode(F.sequence(F.lit(1), F.col("taken_copies"))).alias("copy"))
            .select("document.*"))
