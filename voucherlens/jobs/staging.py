"""Staging jobs: each staged model of a raw-table folder, and the full staging run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.jobs.common import raw, staged
from voucherlens.plans import staging as stg
from voucherlens.sources.tables import source_scan as scan_by_name
from voucherlens.sources.tables import register_raw_tables


def stg_branch(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_branch(raw(spark, folder).branch)


def stg_bucket_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_bucket_sales(raw(spark, folder).bucket_sales)


def stg_customer(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_customer(raw(spark, folder).customer_history)


def stg_promocode_discount(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_promocode_discount(raw(spark, folder).promocode_discount)


def stg_voucher(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_voucher(raw(spark, folder).voucher_code)


def stg_voucher_history(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_voucher_history(raw(spark, folder).voucher_history)


def stg_voucher_redemption(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_voucher_redemption(raw(spark, folder).voucher_redemption)


def stg_voucher_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stg.stg_voucher_sales(raw(spark, folder).voucher_sales)


def staging_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the eight staged models; return each one's row count."""
    st = staged(spark, folder)
    stg.publish_staged(st)
    published = stg.Staged(**{name: spark.table(name) for name, _ in st.items()})
    return stg.staged_row_counts(published)


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw tables under their names and read voucher_redemption by name."""
    register_raw_tables(spark, raw(spark, folder))
    return scan_by_name(spark, "voucher_redemption")
