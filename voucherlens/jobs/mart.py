"""Fact jobs: the voucher sales performance fact, its steps and its delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.jobs.common import staged
from voucherlens.plans import mart


def voucher_performance(spark: SparkSession, folder: str) -> DataFrame:
    return mart.build_fact(staged(spark, folder))


def report_projection(spark: SparkSession, folder: str) -> DataFrame:
    return voucher_performance(spark, folder).select(*mart.FACT_COLUMNS)


def sort_by_redeem_date(spark: SparkSession, folder: str) -> DataFrame:
    fact = voucher_performance(spark, folder).select(
        "redeem_date", "redeem_order_id", "redeem_voucher_code", "voucher_status")
    return mart.sort_for_delivery(fact)


def voucher_basket_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return mart.basket_revenue(staged(spark, folder))


def promo_totals(spark: SparkSession, folder: str) -> DataFrame:
    return mart.promo_totals(staged(spark, folder).stg_promocode_discount)


def basket_totals(spark: SparkSession, folder: str) -> DataFrame:
    return mart.basket_totals(staged(spark, folder).stg_bucket_sales)


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    return mart.latest_profiles(staged(spark, folder).stg_customer).select(
        "customer_id", "customer_history_id", "account_status", "consent", "consent_date")


def star_projection(spark: SparkSession, folder: str) -> DataFrame:
    return mart.ranked_profiles(staged(spark, folder).stg_customer)


def equality_filter(spark: SparkSession, folder: str) -> DataFrame:
    return mart.current_profiles(staged(spark, folder).stg_customer)


def join_sales_promo(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_sales_promo(staged(spark, folder))


def join_voucher_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_voucher_catalog(staged(spark, folder))


def join_issued_code(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_issued_code(staged(spark, folder))


def join_code_usage(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_code_usage(staged(spark, folder))


def join_branch(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_branch(staged(spark, folder))


def join_latest_customer(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_latest_customer(staged(spark, folder))


def join_basket_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return mart.join_basket_trimmed(staged(spark, folder))


def usage_status(spark: SparkSession, folder: str) -> DataFrame:
    return mart.usage_labels(staged(spark, folder))


def total_discount(spark: SparkSession, folder: str) -> DataFrame:
    return mart.weights(staged(spark, folder))


def partition_total(spark: SparkSession, folder: str) -> DataFrame:
    return mart.purchase_totals(staged(spark, folder))


def safe_divide(spark: SparkSession, folder: str) -> DataFrame:
    return mart.shares(staged(spark, folder))


def allocate_gross_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mart.allocation(staged(spark, folder), "gross")


def allocate_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mart.allocation(staged(spark, folder), "net")


def allocate_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return mart.allocation(staged(spark, folder), "cogs")


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Summed basket cost of goods rounded to cents from the exact decimal sum."""
    totals = mart.basket_totals(staged(spark, folder).stg_bucket_sales)
    return totals.select("transaction_id",
                         F.round("bucket_product_cogs", 2).cast("double").alias("bucket_product_cogs"))
