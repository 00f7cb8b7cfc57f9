"""Ranks over a whole table without funnelling it through one task.

``rank().over(Window.orderBy(c))`` has no partition key, so Spark moves every
row into a single partition to rank it.  That is fine for a few hundred
aggregated groups but not for every statement of a day.  Here the rank of a
value is computed from counts instead:

1. count rows per distinct value (a partial aggregate, so only distinct
   values shuffle);
2. cut the distinct values into ranges at approximate quantiles, which are
   fetched once and become literals, and take a running sum inside each range;
3. offset each range by the totals of the ranges before it (one row per
   range, broadcast back);
4. join the ranks back to the rows on the value.

The standard (competition) rank of v is 1 + the number of rows ranked ahead
of it; the dense rank is 1 + the number of distinct values ahead of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, col: str, out: str, *, descending: bool = True, dense: bool = False, partitions: int | None = None
) -> DataFrame:
    """``df`` with an ``out`` column ranking ``col`` of numbers (ties share a rank; nulls rank last)."""
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    if dense:
        values = values.withColumn("_n", F.lit(1).cast("long"))
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col(col).cast("double")
    cuts = values.agg(F.percentile_approx(number, [i / n for i in range(1, n)] or [0.5])).first()[0] or []
    below = sum((F.when(number > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    ranged = values.withColumn("_pid", F.when(number.isNull(), n + 1).otherwise(n - below if descending else below))
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    ranks = ranged.join(F.broadcast(offsets), "_pid").select(
        F.col(col).alias("_v"), (F.col("_offset") + F.col("_before") + F.lit(1)).cast("int").alias(out)
    )
    return df.join(ranks, df[col].eqNullSafe(ranks["_v"]), "left").drop("_v")
