"""Scores by rank over a whole table, without putting the table in order in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.session import stored


def score_bounds(df: DataFrame, value: str, scores: int = 5) -> list:
    """The smallest value that earns each score from 2 to ``scores``; None where none does.

    A value's score is 1 plus the whole part of ``scores`` * L / N, where N is the number of
    rows and L that of rows with a lower value. ``value`` must not be NULL.

    Equal values are counted first, and the counts dealt to tasks by ranges of values.
    The size of the ranges before it then tells each range where it begins."""
    counts = stored(df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                    .repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-counts")
    sizes = dict(counts.groupBy("range").agg(F.sum("n")).collect())
    total, before = 0, []
    for name in sorted(sizes):
        before.append((name, total))
        total += sizes[name]
    if not total:
        return [None] * (scores - 1)
    starts = df.sparkSession.createDataFrame(before, "_range int, _start long")
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("_start") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = (counts.join(F.broadcast(starts), F.col("range") == F.col("_range"))
              .select("value", lower.alias("lower")))
    return list(ranked.agg(*[F.min(F.when(F.col("lower") * scores >= (score - 1) * total, F.col("value")))
                             for score in range(2, scores + 1)]).first())


def score(value: str, bounds: list) -> F.Column:
    """The score of ``value`` by the bounds of ``score_bounds``."""
    out = F.lit(1)
    for bound in bounds:
        if bound is not None:
            out = out + (F.col(value) >= F.lit(bound)).cast("int")
    return out
