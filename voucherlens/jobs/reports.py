"""Report jobs over the fact and the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.jobs.common import raw, staged
from voucherlens.plans import affinity, baskets, campaigns, reconciliation, reports, retention
from voucherlens.plans.mart import build_fact, fact_rows, project_fact


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact(staged(spark, folder))


def monthly_voucher_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_voucher_kpis(_fact(spark, folder))


def store_voucher_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_voucher_performance(_fact(spark, folder))


def brand_month_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_month_performance(_fact(spark, folder))


def redemption_use_latency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redemption_use_latency(_fact(spark, folder))


def outstanding_voucher_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.outstanding_voucher_points(_fact(spark, folder))


def member_voucher_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_voucher_summary(_fact(spark, folder))


def gifted_voucher_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gifted_voucher_usage(_fact(spark, folder))


def allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    rows = project_fact(fact_rows(staged(spark, folder)), keep_sale_id=True)
    return reports.allocation_reconciliation(rows)


def top_vouchers_by_allocated_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_vouchers_by_allocated_sales(_fact(spark, folder))


def redemption_cohort_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redemption_cohort_usage(_fact(spark, folder))


def consent_profile_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.consent_profile_snapshot(staged(spark, folder).stg_customer)


def daily_redemption_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_redemption_trend(staged(spark, folder).stg_voucher_redemption)


def promo_vs_voucher_discount(spark: SparkSession, folder: str) -> DataFrame:
    st = staged(spark, folder)
    return reports.promo_vs_voucher_discount(st.stg_voucher_sales, st.stg_promocode_discount)


def approx_distinct_redeemers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_redeemers(staged(spark, folder).stg_voucher_redemption)


def approx_receipt_net_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_receipt_net_quantiles(staged(spark, folder).stg_voucher_sales)


def store_daily_voucher_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_daily_voucher_sales(_fact(spark, folder))


def voucher_points_return(spark: SparkSession, folder: str) -> DataFrame:
    return reports.voucher_points_return(_fact(spark, folder))


def basket_value_by_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_value_by_vouchers(raw(spark, folder))


def member_campaign_scores(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.member_campaign_scores(staged(spark, folder))


def store_daily_allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.store_daily_allocation_reconciliation(raw(spark, folder))


def member_return_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return retention.member_return_cohorts(_fact(spark, folder))


def unused_voucher_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return retention.unused_voucher_outlook(_fact(spark, folder))


def voucher_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.voucher_combinations(_fact(spark, folder))


def next_voucher_offers(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.next_voucher_offers(staged(spark, folder))
