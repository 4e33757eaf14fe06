"""Approximate reports against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from voucherlens.jobs import reports
from voucherlens.jobs.common import staged
from voucherlens.functions.columns import format_date


def test_distinct_redeemers_within_five_percent(spark, sf_mid):
    approx = {r.redeem_month: r.members_estimate
              for r in reports.approx_distinct_redeemers(spark, sf_mid).collect()}
    red = staged(spark, sf_mid).stg_voucher_redemption
    exact = {r.m: r.n for r in red.groupBy(format_date("payment_date", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n + 1e-9


def test_receipt_quantiles_within_one_rank_percent(spark, sf_mid):
    got = {r.store_code: r for r in reports.approx_receipt_net_quantiles(spark, sf_mid).collect()}
    sales = staged(spark, sf_mid).stg_voucher_sales
    receipts = (sales.where(F.col("sales_after_discount").isNotNull())
                .groupBy("store_code", "ref_no")
                .agg(F.max("sales_after_discount").cast("double").alias("net")))
    by_store = {}
    for r in receipts.collect():
        by_store.setdefault(r.store_code, []).append(r.net)
    assert set(got) == set(by_store)
    for store, nets in by_store.items():
        nets.sort()
        n = len(nets)
        assert got[store].receipts == n
        for q, est in ((0.5, got[store].p50), (0.9, got[store].p90)):
            lo = nets[max(0, int((q - 0.01) * n) - 1)]
            hi = nets[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= est <= hi
