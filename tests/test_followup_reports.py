"""What multiplied a redemption, what changed between reports, whether allocations keep to
the receipts, and members' scores: worked cases."""

from __future__ import annotations

import random
import re

import pytest

from tests.builders import code, raw_tables, redemption, sale
from voucherlens.jobs import reports
from voucherlens.operators.ranks import score, score_bounds
from voucherlens.plans import affinity
from voucherlens.plans.campaigns import member_campaign_scores
from voucherlens.plans.causes import repeated_redemption_causes
from voucherlens.plans.mart import build_fact, build_fact_from_raw
from voucherlens.plans.reconciliation import store_daily_allocation_reconciliation
from voucherlens.plans.staging import stage

FLAGS = ("repeated_redemption", "repeated_product", "several_codes", "repeated_sale", "repeated_basket")


@pytest.mark.parametrize("cause, extra", [
    ("repeated_redemption", {"voucher_redemption": [redemption(1)]}),
    ("repeated_product", {"voucher_history": [(10, "relaunched", None)]}),
    ("several_codes", {"voucher_code": [code(1, "unused")]}),
    ("repeated_sale", {"voucher_sales": [sale("T1", "A")]}),
    ("repeated_basket", {"bucket_sales": [("T1\t", 5, 1)]}),
    (None, {}),
])
def test_each_cause_alone(spark, cause, extra):
    # The second redemption stays single throughout.
    rows = {"voucher_history": [(10, "v", "p"), (11, "w", "p")],
            "voucher_redemption": [redemption(1), redemption(2, voucher=11), redemption(None), redemption(None)],
            "voucher_code": [code(1, "A"), code(2, "B")], "voucher_sales": [sale("T1", "A"), sale("T2", "B")],
            "bucket_sales": [("T1", 100, 40), ("T1", 20, 1), ("T2", 10, 1)]}
    for table, more in extra.items():
        rows[table] = rows[table] + more
    found = repeated_redemption_causes(stage(raw_tables(spark, **rows))).collect()
    assert [(r.redeem_order_id, r.fact_rows, {f for f in FLAGS if r[f]}) for r in found] == (
        [(1, 2, {cause})] if cause else [])


def test_rows_of_a_repeated_redemption_multiply(spark):
    raw = raw_tables(spark, voucher_history=[(10, "v", "p"), (10, "w", "p")], branch=[("S1", "B", "one", "Shop")],
                     voucher_redemption=[redemption(1), redemption(1), redemption(1, voucher=None)],
                     voucher_code=[code(1, "A"), code(1, "B"), code(1, "unused")],
                     voucher_sales=[sale("T1", "A"), sale(None, "A"), sale("T2", "B")],
                     bucket_sales=[("T1", 1, 1), (" T1", 1, 1)])
    found = repeated_redemption_causes(stage(raw)).collect()
    assert [r.fact_rows for r in found] == [build_fact_from_raw(raw).count()] == [25]
    assert all(found[0][f] for f in FLAGS)


def test_leak_between_stores_is_found(spark):
    def days(*sales):
        n = len(sales)
        raw = raw_tables(spark, voucher_redemption=[redemption(i) for i in range(n)],
                         voucher_code=[code(i, f"C{i}") for i in range(n)],
                         voucher_sales=[sale(tid, f"C{i}", store=store, ref=ref, net=net, day=day, discount=discount)
                                        for i, (tid, store, ref, net, day, discount) in enumerate(sales)])
        return {(r.store_code, str(r.sale_date)): r for r in store_daily_allocation_reconciliation(raw).collect()}

    sound = days(("T1", "S1", 1, 90, "2025-03-05", 10), ("T1", "S1", 1, 90, "3/5/2025", 20),
                 ("T2", "S2", 1, 50, "2025-03-05", 5), ("T3", "S2", 2, 7, "2025-03-05", 0))
    assert set(sound) == {("S1", "2025-03-05"), ("S2", "2025-03-05")}
    assert all(r.gap == 0 and r.cross_store_rows == 0 for r in sound.values())
    other = sound["S2", "2025-03-05"]
    assert (other.receipts, other.receipt_net, other.unallocated_net, other.allocated_net) == (2, 57, 7, 50)

    # One purchase id on receipts of two stores: each gets half of its own net sales.
    leak = days(("T1", "S1", 1, 90, "2025-03-05", 10), ("T1", "S2", 1, 50, "no date", 10))
    assert (leak["S1", "2025-03-05"].gap, leak["S1", "2025-03-05"].cross_store_rows) == (-45, 1)
    assert (leak["S2", "None"].gap, leak["S2", "None"].cross_store_rows) == (-25, 1)


@pytest.mark.parametrize("n, values", [(1, 1), (4, 9), (57, 6), (500, 400)])
def test_scores_by_rank(spark, n, values):
    rng = random.Random(n)
    rows = [rng.randrange(values) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in rows], "v int").repartition(5)
    got = df.select("v", score("v", score_bounds(df, "v")).alias("score")).distinct().collect()
    assert {r.v: r.score for r in got} == {v: 1 + 5 * sum(w < v for w in rows) // n for v in rows}


def test_campaign_scores(spark):
    rows = [redemption(i, customer=i, day=f"2025-03-{i:02}") for i in range(1, 5)]
    rows += [redemption(9, customer=5, day="never"), redemption(9, customer=5, day="never")]
    rows.append(("2025-03-09", 8, 900, None, 10, 100, "2025-03-09"))
    raw = raw_tables(spark, voucher_redemption=rows, voucher_code=[code(i, f"C{i}") for i in range(1, 5)],
                     voucher_sales=[sale("T1", "C1", discount=1, net=10), sale("T1", "C2", discount=2, net=10)],
                     customer_history=[(1, 1, "Active", "Yes", ""), (2, 1, "Active", "No", ""), (3, 2, "x", None, "")])
    got = {r.redeem_accountid: tuple(r)[1:] for r in member_campaign_scores(stage(raw)).collect()}
    assert got == {1: ("2025-03-01", 1, 3.3333, 2, 1, 4, "No"), 2: ("2025-03-02", 1, 6.6667, 3, 1, 5, None),
                   3: ("2025-03-03", 1, 0.0, 4, 1, 1, None), 4: ("2025-03-04", 1, 0.0, 5, 1, 1, None),
                   5: (None, 1, 0.0, 1, 1, 1, None)}
    assert member_campaign_scores(stage(raw_tables(spark))).isEmpty()


def test_offers_are_scored_in_as_many_tasks_as_there_are_scores(spark, sf_small, monkeypatch):
    def offers():
        found = reports.next_voucher_offers(spark, sf_small)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        tasks = re.search(r"RepartitionByExpression \[set_id#\d+L\], (\d+)", plan)[1]
        return sorted(map(tuple, found.collect())), int(tasks)

    whole, one = offers()
    monkeypatch.setattr(affinity, "SCORES_AT_ONCE", 500)
    spread, several = offers()
    assert whole and spread == whole and several > max(one, 3)
