"""Pick and rank record versions per key without gathering a key's versions in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Versions whose ids fall in the same run of this many consecutive ids are ranked
# together; with unique version ids no ranking group exceeds this size.
DEFAULT_BUCKET_WIDTH = 1 << 16


def latest_record(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the largest ``version`` (compared in the
    column's own type, so numeric ids compare as numbers). Ties pick any one.

    Written as a ``max_by`` aggregate rather than ``row_number() = 1``: the
    aggregate is combined map-side, so a key with millions of versions costs no
    more shuffle than any other and never lands whole in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    values = [c for c in others if c != version]
    if len(values) <= 1:
        # A single value column needs no struct, which keeps the aggregate a
        # plain hash aggregate.
        aggs = [F.max(version).alias(version)] + [F.max_by(c, F.col(version)).alias(c)
                                                 for c in values]
        return df.groupBy(*keys).agg(*aggs).select(*keys, *others)
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), F.col(version)).alias("_latest")))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])


def version_rank(df: DataFrame, keys: Sequence[str], version: str,
                 rank_col: str = "version_rank",
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``rank_col``: 1 for the highest ``version`` of each key, 2 for the next...

    A plain window partitioned by the key would sort a hot key's versions in a
    single task. Instead, versions are cut into runs of ``bucket_width``
    consecutive ids; each run is ranked on its own (partitioned by key and run),
    and offset by the number of the key's versions in later runs, which comes
    from a small per-(key, run) count. The result equals
    ``row_number() over (partition by keys order by version desc)``.
    """
    keys = list(keys)
    bucket = F.expr(f"`{version}` div {int(bucket_width)}")
    with_bucket = df.withColumn("_vr_bucket", bucket)
    part = keys + ["_vr_bucket"]
    within = with_bucket.withColumn(
        "_vr_within",
        F.row_number().over(Window.partitionBy(*part).orderBy(F.col(version).desc())))
    counts = with_bucket.groupBy(*part).agg(F.count(F.lit(1)).alias("_vr_n"))
    later = (Window.partitionBy(*keys).orderBy(F.col("_vr_bucket").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*part, F.coalesce(F.sum("_vr_n").over(later), F.lit(0))
                            .alias("_vr_offset"))
    offsets = offsets.select(*[F.col(c).alias(f"_vr_{i}") for i, c in enumerate(part)],
                             "_vr_offset")
    cond = None
    for i, c in enumerate(part):
        piece = F.col(c).eqNullSafe(F.col(f"_vr_{i}"))
        cond = piece if cond is None else cond & piece
    ranked = within.join(offsets, cond, "left")
    return ranked.select(*df.columns,
                         (F.col("_vr_offset") + F.col("_vr_within")).cast("int").alias(rank_col))
