"""Audit jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.jobs.common import raw, staged
from voucherlens.plans import audits, causes


def raw_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.raw_date_audit(raw(spark, folder))


def duplicate_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_row_audit(raw(spark, folder))


def orphan_sale_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_sale_codes(raw(spark, folder))


def unmatched_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_baskets(raw(spark, folder))


def unknown_store_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_store_codes(raw(spark, folder))


def unknown_voucher_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_voucher_ids(raw(spark, folder))


def codes_spent_twice(spark: SparkSession, folder: str) -> DataFrame:
    return audits.codes_spent_twice(raw(spark, folder))


def basket_id_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.basket_id_spelling_conflicts(raw(spark, folder))


def profile_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.profile_version_counts(raw(spark, folder))


def multi_voucher_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return audits.multi_voucher_purchases(raw(spark, folder))


def late_redemption_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_redemption_audit(raw(spark, folder))


def repeated_redemption_causes(spark: SparkSession, folder: str) -> DataFrame:
    return causes.repeated_redemption_causes(staged(spark, folder))
