"""Streaming jobs over a raw-table folder: the table, a file or a folder of part files, is the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.session import scratch_path
from voucherlens.sources.tables import raw_table_path
from voucherlens.streaming import jobs


def _source(folder: str, table: str) -> str:
    """The table as a file pattern: a stream takes a plain path for a folder, but a
    pattern may match a single file too."""
    return raw_table_path(folder, table).removesuffix("t") + "[t]"


def streaming_store_daily_uses(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-store-daily")
    return jobs.run_store_daily_uses(spark, _source(folder, "voucher_sales"),
                                     f"{run}/checkpoint", f"{run}/sink")


def streaming_redemption_dedup(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-redemption-dedup")
    return jobs.run_redemption_dedup(spark, _source(folder, "voucher_redemption"),
                                     f"{run}/checkpoint", f"{run}/sink")
