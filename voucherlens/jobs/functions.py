"""Jobs that show one column function over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.functions import cells, columns
from voucherlens.jobs.common import raw, staged
from voucherlens.jobs.mart import voucher_performance
from voucherlens.plans import staging as stg


def safe_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sale date text with its strict ISO parse."""
    texts = raw(spark, folder).voucher_sales.select(
        F.col("transaction_date").alias("raw_text")).distinct()
    return texts.select("raw_text", columns.safe_date("raw_text").alias("parsed"))


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    days = stg.stg_voucher_redemption(raw(spark, folder).voucher_redemption).select(
        "payment_date").distinct()
    return days.select("payment_date",
                       columns.format_date("payment_date", "yyyy-MM").alias("month_label"),
                       columns.format_date("payment_date", "yyyy-MM-dd").alias("day_label"))


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    texts = raw(spark, folder).voucher_redemption.select(
        F.col("payment_date").alias("raw_text")).distinct()
    return texts.select("raw_text",
                        columns.format_time(columns.safe_date("raw_text")).alias("redeem_time"))


def trim_key(spark: SparkSession, folder: str) -> DataFrame:
    ids = raw(spark, folder).bucket_sales.select("transaction_id").distinct()
    return ids.select("transaction_id", columns.trim_key("transaction_id").alias("trimmed"))


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    b = staged(spark, folder).stg_bucket_sales
    return b.select("transaction_id",
                    columns.zero_fill("sales_before_discount", b.schema["sales_before_discount"].dataType)
                    .alias("sales_before_discount"),
                    columns.zero_fill("product_cogs", b.schema["product_cogs"].dataType)
                    .alias("product_cogs"))


def blank_nulls(spark: SparkSession, folder: str) -> DataFrame:
    fact = voucher_performance(spark, folder).select(
        "redeem_order_id", "used_transaction_id", "used_store_name", "allocated_product_cogs")
    return cells.blank_nulls(fact, ["used_transaction_id", "used_store_name",
                                    "allocated_product_cogs"])


def stringify_cells(spark: SparkSession, folder: str) -> DataFrame:
    fact = voucher_performance(spark, folder).select(
        "redeem_order_id", "voucher_use_date", "redeem_point", "qty", "sales_after_discount")
    return cells.stringify_cells(fact, ["voucher_use_date", "redeem_point", "qty",
                                        "sales_after_discount"])
