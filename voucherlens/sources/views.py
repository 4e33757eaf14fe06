"""Publishing the staged models and the fact as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.plans.staging import Staged
from voucherlens.sources.load import overwrite_load

FACT_VIEW = "fct_voucher_sales_performance"


def publish_views(spark: SparkSession, staged: Staged, fact: DataFrame) -> list[str]:
    """Create or replace the eight staged views and the fact view."""
    names = []
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    fact.createOrReplaceTempView(FACT_VIEW)
    names.append(FACT_VIEW)
    return names


def publish_stored_view(spark: SparkSession, name: str, df: DataFrame, location_root: str,
                        database: str | None = None) -> DataFrame:
    """Store ``df`` and publish it as a catalog view, which later sessions can read.
    Returns the rows as stored."""
    return overwrite_load(spark, df, f"{database}.{name}" if database else name, location_root)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, row_count) from a full select of each view, in one job."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
