"""Streaming jobs.

* store daily uses: running per-store, per-day voucher uses and discount as sale
  rows arrive; no watermark, so late rows for an old day still count.
* redemption dedup: drop exact repeated redemption rows across batches, then keep
  daily counts and points of the distinct rows.

Both keep their state in the checkpoint folder (RocksDB state store when the
session sets it), so a stopped query resumes where it left off without counting
any row twice. Both emit complete results to a snapshot sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType)

from voucherlens.functions.columns import ISO, MONTH_DAY_YEAR, safe_date
from voucherlens.schemas import VOUCHER_REDEMPTION, VOUCHER_SALES
from voucherlens.streaming.snapshots import latest_snapshot, snapshot_writer

STORE_DAILY_SCHEMA = StructType([
    StructField("store_code", StringType(), True),
    StructField("sale_date", DateType(), True),
    StructField("uses", LongType(), False),
    StructField("voucher_discount", DecimalType(18, 4), True),
])

DAILY_DISTINCT_SCHEMA = StructType([
    StructField("payment_date", DateType(), True),
    StructField("redemptions", LongType(), False),
    StructField("points", LongType(), True),
])


def _file_stream(spark: SparkSession, source: str, schema: StructType,
                 file_glob: str | None, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def store_daily_uses_plan(sales: DataFrame) -> DataFrame:
    """Per (store_code, sale_date): uses and voucher discount. Sale dates accept
    ISO and M/d/yyyy; anything else is a NULL date, its own group."""
    parsed = sales.select("store_code",
                          safe_date("transaction_date", (ISO, MONTH_DAY_YEAR)).alias("sale_date"),
                          "voucher_discount")
    return parsed.groupBy("store_code", "sale_date").agg(
        F.count(F.lit(1)).alias("uses"),
        F.coalesce(F.sum("voucher_discount"), F.lit(0)).cast("decimal(18,4)")
        .alias("voucher_discount"))


def distinct_daily_redemptions_plan(redemptions: DataFrame) -> DataFrame:
    """Drop rows equal in all columns (NULL equal to NULL) to any earlier row,
    then count distinct rows and sum their points per parsed payment date."""
    distinct = redemptions.dropDuplicates(list(redemptions.columns))
    return distinct.groupBy(safe_date("payment_date").alias("payment_date")).agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.coalesce(F.sum("point_cost"), F.lit(0)).cast("long").alias("points"))


def start_store_daily_uses(spark: SparkSession, source: str, checkpoint: str, sink: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    plan = store_daily_uses_plan(
        _file_stream(spark, source, VOUCHER_SALES, file_glob, max_files_per_trigger))
    writer = (plan.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(snapshot_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_redemption_dedup(spark: SparkSession, source: str, checkpoint: str, sink: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    plan = distinct_daily_redemptions_plan(
        _file_stream(spark, source, VOUCHER_REDEMPTION, file_glob, max_files_per_trigger))
    writer = (plan.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(snapshot_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_store_daily_uses(spark: SparkSession, source: str, checkpoint: str, sink: str,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source``, then return the current result."""
    start_store_daily_uses(spark, source, checkpoint, sink, file_glob,
                           max_files_per_trigger).awaitTermination()
    return latest_snapshot(spark, sink, STORE_DAILY_SCHEMA)


def run_redemption_dedup(spark: SparkSession, source: str, checkpoint: str, sink: str,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    start_redemption_dedup(spark, source, checkpoint, sink, file_glob,
                           max_files_per_trigger).awaitTermination()
    return latest_snapshot(spark, sink, DAILY_DISTINCT_SCHEMA)
