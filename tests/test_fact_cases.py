"""Worked cases of the fact: weights, allocation, usage, lookups and padding."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import code, raw_tables, redemption, sale
from voucherlens.plans.mart import build_fact_from_raw, enriched_sales, fact_rows, project_fact
from voucherlens.plans.staging import stage


def _by_cart(df):
    return {r.redeem_order_id: r for r in df.collect()}


def test_unequal_weights_split_basket(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1), redemption(2)],
                     voucher_code=[code(1, "A"), code(2, "B")],
                     voucher_sales=[sale("T1", "A", discount=100), sale("T1", "B", discount=300)],
                     bucket_sales=[("T1", 1000, 400)])
    f = _by_cart(build_fact_from_raw(raw))
    assert f[1].allocated_sales_before_discount == 250.0
    assert f[2].allocated_sales_before_discount == 750.0
    assert f[1].allocated_product_cogs == 100.0 and f[2].allocated_product_cogs == 300.0
    assert f[1].voucher_status == "voucher_used"


def test_promo_total_evens_out_weights(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1), redemption(2)],
                     voucher_code=[code(1, "A"), code(2, "B")],
                     voucher_sales=[sale("T1", "A", discount=100), sale("T1", "B", discount=300)],
                     promocode_discount=[("S1", 1, 60), ("S1", 1, 40), ("S2", 1, 999)],
                     bucket_sales=[("T1", 1000, 0)])
    f = _by_cart(build_fact_from_raw(raw))
    assert f[1].promotion_code_discount == 100.0 and f[1].total_discount == 200.0
    assert f[1].allocated_sales_before_discount == 333.33
    assert f[2].allocated_sales_before_discount == 666.67


def test_unused_voucher_and_zero_weight(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1), redemption(2)],
                     voucher_code=[code(1, "A", None), code(2, "B")],
                     voucher_sales=[sale("T2", "B", discount=0)],
                     bucket_sales=[("T2", 500, 100)])
    f = _by_cart(build_fact_from_raw(raw))
    unused, zero = f[1], f[2]
    assert unused.voucher_status == "voucher_unused"
    assert unused.sales_before_discount == 0.0 and unused.qty == 0 and unused.total_discount == 0.0
    assert unused.allocated_sales_before_discount is None  # the NULL-id group sums to 0
    assert zero.voucher_status == "voucher_used"
    assert zero.allocated_sales_before_discount is None and zero.allocated_product_cogs is None
    assert zero.sales_before_discount == 500.0


def test_one_zero_weight_and_missing_basket(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1), redemption(2), redemption(3)],
                     voucher_code=[code(1, "A"), code(2, "B"), code(3, "C")],
                     voucher_sales=[sale("T1", "A", discount=0), sale("T1", "B", discount=100),
                                    sale("T9", "C", discount=50, net=700)],
                     bucket_sales=[("T1", 1000, 0)])
    f = _by_cart(build_fact_from_raw(raw))
    assert f[1].allocated_sales_before_discount == 0.0
    assert f[2].allocated_sales_before_discount == 1000.0
    no_basket = f[3]
    assert no_basket.sales_before_discount == 0.0 and no_basket.bucket_product_cogs == 0.0
    assert no_basket.allocated_sales_before_discount == 0.0
    assert no_basket.allocated_sales_after_discount == 700.0


def test_sale_without_redemption_takes_no_share(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1)],
                     voucher_code=[code(1, "A"), code(7, "Z")],
                     voucher_sales=[sale("T1", "A", discount=100), sale("T1", "Z", discount=100)],
                     bucket_sales=[("T1", 800, 0)])
    f = _by_cart(build_fact_from_raw(raw))
    assert len(f) == 1 and f[1].allocated_sales_before_discount == 800.0


def test_sales_without_transaction_id_share_one_group(spark):
    # Two matched sales with no transaction id and one unused code: all three
    # fall in the NULL group, whose weights sum to 300.
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1), redemption(2), redemption(3)],
                     voucher_code=[code(1, "A"), code(2, "B"), code(3, "C")],
                     voucher_sales=[sale(None, "A", discount=100, net=1000),
                                    sale(None, "B", discount=200, net=600)])
    rows = fact_rows(stage(raw))
    f = _by_cart(project_fact(rows))
    assert f[1].voucher_status == "voucher_unused" and f[2].voucher_status == "voucher_unused"
    assert f[1].allocated_sales_after_discount == 333.33
    assert f[2].allocated_sales_after_discount == 400.0
    assert f[3].allocated_sales_after_discount == 0.0
    totals = {r.r_cart_id: float(r.transaction_total) for r in rows.collect()}
    assert totals == {1: 300.0, 2: 300.0, 3: 300.0}


def test_missing_lookups_keep_the_row(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1, customer=5, voucher=99)],
                     voucher_code=[code(1, "A")],
                     voucher_sales=[sale("T1", "A", store="NOPE")])
    r = build_fact_from_raw(raw).collect()[0]
    assert r.redeem_product_name is None and r.used_brand is None and r.consent_date is None
    assert r.used_store_code == "NOPE"


def test_latest_profile_compares_ids_as_numbers(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1, customer=5)],
                     customer_history=[(10589, 5, "Active", "Yes", "2020-01-01"),
                                       (105811, 5, "Active", "Yes", "2021-06-30"),
                                       (9, 5, "Active", "No", "1900-01-00")])
    r = build_fact_from_raw(raw).collect()[0]
    assert r.consent_date == "2021-06-30"


def test_bad_dates_are_null(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1, day="2021-02-30"), redemption(2, day="2021"),
                                         redemption(3, day="3/4/2021"), redemption(4, day="2021-3-4"),
                                         redemption(5, day="2021-03-04 10:00:00")])
    f = _by_cart(build_fact_from_raw(raw))
    assert [f[i].redeem_date for i in range(1, 6)] == [None, None, None, "2021-03-04", None]
    assert f[4].redeem_time == "00:00:00" and f[4].redeem_month == "2021-03"
    assert f[1].redeem_time is None


def test_padded_basket_ids_join_and_two_spellings_multiply(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1), redemption(2)],
                     voucher_code=[code(1, "A"), code(2, "B")],
                     voucher_sales=[sale("T1 ", "A"), sale("T2", "B")],
                     bucket_sales=[("T1", 100, 10), (" T1\t", 50, 5), ("T2 ", 70, 7)])
    fact = build_fact_from_raw(raw)
    rows = fact.where(F.col("redeem_order_id") == 1).collect()
    assert sorted(r.sales_before_discount for r in rows) == [50.0, 100.0]
    assert {r.used_transaction_id for r in rows} == {"T1"}
    assert fact.where(F.col("redeem_order_id") == 2).collect()[0].sales_before_discount == 70.0


def test_code_spent_twice_gives_two_rows(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1)],
                     voucher_code=[code(1, "A")],
                     voucher_sales=[sale("T1", "A"), sale("T2", "A")])
    assert build_fact_from_raw(raw).count() == 2


def test_case_matters_for_codes(spark):
    raw = raw_tables(spark,
                     voucher_redemption=[redemption(1)],
                     voucher_code=[code(1, "vcab")],
                     voucher_sales=[sale("T1", "VCAB")])
    assert build_fact_from_raw(raw).collect()[0].voucher_status == "voucher_unused"


def test_allocations_sum_to_basket_within_half_cent_per_row(spark, sf_mid):
    from voucherlens.jobs import reports
    rec = reports.allocation_reconciliation(spark, sf_mid)
    bad = rec.where(F.abs("gap") > F.col("fact_rows") * 0.005 + 1e-9)
    # Rows whose purchase matched two basket spellings repeat the sale and are
    # excluded from the bound; everything else must reconcile.
    from voucherlens.jobs.common import raw
    from voucherlens.plans.audits import basket_id_spelling_conflicts
    conflicts = {r.trimmed_id for r in basket_id_spelling_conflicts(raw(spark, sf_mid)).collect()}
    offenders = [r for r in bad.collect() if r.transaction_id.strip() not in conflicts]
    assert offenders == []


def test_lookup_texts_are_not_shuffled(spark):
    raw = raw_tables(spark, voucher_redemption=[redemption(1)], voucher_code=[code(1, "A")],
                     voucher_sales=[sale("T1", "A")], branch=[("S1", "B", "Store one", "Shop")],
                     voucher_history=[(10, "Ten off", "Ten off any basket")])
    plan = build_fact_from_raw(raw)._jdf.queryExecution().optimizedPlan().toString()
    # The outermost joins are those with the stores and the catalogue.
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "c_voucher_id" in joins[0] and "b_store_code" in joins[1]


def test_facts_share_enriched_sales(spark):
    raw = raw_tables(spark, voucher_redemption=[redemption(1), redemption(2)],
                     voucher_code=[code(1, "A"), code(2, "B")],
                     voucher_sales=[sale("T1", "A", discount=100), sale("T1", "B", discount=300)],
                     branch=[("S1", "B", "Store one", "Shop"), ("S1", "B", "Store one again", "Shop")])
    st = stage(raw)
    sales = enriched_sales(st)
    nets = [sorted((r.redeem_order_id, r.allocated_sales_after_discount)
                   for r in project_fact(fact_rows(st, sales=part)).collect())
            for part in (sales, sales.where("s_voucher_code = 'A'"))]
    assert nets == [[(1, 112.5), (1, 112.5), (2, 337.5), (2, 337.5)], [(1, 450.0), (1, 450.0), (2, None)]]
