"""Mixing sources to target weights over a training run whose mix changes with time.

Each source gets a target number of words.  Its weight is a straight line over
training time; the integral of that line says how many of the source's words
are wanted by any moment.  Inverting it gives every document, and every repeat
of it, its position between 0 (start of training) and 1 (end).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.llm.common import saved, word_count

# Weights of the sources in code-point order, repeating, and how each one's
# weight changes: -1 falls to zero by the end, 0 is steady, 1 starts from zero.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (-0.5, 0.0, 0.5)
# A document is used at most this often.
MOST_REPEATS = 3
# Running totals are summed in blocks of about this many documents, so that no source is summed in one task.
BLOCK_ROWS = 10_000


def cycled(values: Sequence[float], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (index % len(values)).cast("int") + 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], most: int) -> DataFrame:
    """One row for each source: source, source_size, target, ramp.

    The targets share the size of all documents by weight, but none exceeds
    ``most`` times its source's size; what a full source leaves over goes to
    the others by weight.  Sources fill up in order of limit over weight, so
    the common level of the rest is found where that order crosses it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fills_at", "index")
    everything = Window.partitionBy()
    limit, rest = most * F.col("source_size"), F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - full) / rest
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("index", F.row_number().over(by_name) - 1)
        .withColumn("weight", cycled(weights, F.col("index")))
        .withColumn("fills_at", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "index", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"), cycled(ramps, F.col("index")).alias("ramp"))
    )


def position(wanted: Column, target: Column, ramp: Column) -> Column:
    """The moment by which ``wanted`` of a source's ``target`` words are due.

    The weight 1 + ramp * (2t - 1) integrates to (1 - ramp) * t + ramp * t^2.
    """
    share = wanted / target
    return 2 * share / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share))


def schedule(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS, most: int = MOST_REPEATS, seed: int = 17
) -> DataFrame:
    """When, and how often, each document is trained on.

    Returns one row for each row of ``docs`` (doc_id, text, source), ordered by
    first position: doc_id, source, size (words), source_size, target, taken
    (words used, repeats counted) and positions, one for each use.  Documents
    are used whole, in an order drawn from their ids, so a source's taken
    words miss its target by half a document at most.  Null or empty texts
    have size 0; a null source is a source of its own, the last in order.
    Reruns agree.  Further columns are ignored.
    """
    slim = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    blocks = 1 + docs.count() // BLOCK_ROWS
    slim = saved(slim.withColumn("block", F.floor((F.col("draw") / 2.0**64 + 0.5) * blocks).cast("long")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = slim.groupBy("source", "block").agg(F.sum("size").alias("block_size")).withColumn("ahead", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    targets = source_targets(slim, weights, ramps, most).withColumnRenamed("source", "name")
    starts = sums.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), F.col("block").alias("part"), "ahead", "source_size", "target", "ramp"
    )
    inside = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("ahead") + F.coalesce(F.col("inside"), F.lit(0)) + F.col("size") / 2
    uses = F.when(F.col("source_size") > 0, F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))).otherwise(0)
    times = F.sequence(F.lit(0), F.col("uses") - 1)
    return (
        slim.withColumn("inside", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("part")))
        .withColumn("middle", middle)
        .withColumn("uses", F.greatest(F.lit(0), F.least(F.lit(most), uses)).cast("int"))
        .withColumn("positions", F.when(F.col("uses") > 0, F.transform(times, lambda i: position(F.col("middle") + i * F.col("source_size"), F.col("target"), F.col("ramp")))).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"), "positions")
        .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
    )


def mix(docs: DataFrame, **options: object) -> DataFrame:
    """The documents in training order, all columns kept, each as often as the mix uses it.

    Rows that repeat a doc_id are used as often as that id; documents that the
    mix has no room for are left out.
    """
    plan = schedule(docs, **options).dropDuplicates(["doc_id"]).select(F.struct("doc_id", "positions").alias("plan"))
    rows = docs.select(F.struct("*").alias("row"))
    used = rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("plan.doc_id")))
    return used.select("row", F.explode("plan.positions").alias("position")).orderBy("position").select("row.*")
