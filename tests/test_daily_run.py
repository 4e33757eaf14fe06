from __future__ import annotations

import os
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.builders import code, raw_tables, redemption, sale
from voucherlens.plans.baskets import basket_value_by_vouchers, exact_medians
from voucherlens.plans.gifting import member_gifting_summary


@pytest.mark.parametrize("n", [1, 2, 7, 40])
def test_exact_medians(spark, n):
    rows = [(g, Decimal(i * i * 7 % 31) / 4) for g in (0, 1) for i in range(n + g)]
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(float(v))
    got = exact_medians(spark.createDataFrame(rows, "g int, v decimal(18,4)"), "g", "v").collect()
    assert {r.g: r["median"] for r in got} == {g: statistics.median(v) for g, v in groups.items()}


def test_baskets_by_vouchers(spark):
    raw = raw_tables(spark, bucket_sales=[("T1", 100, 40), ("T1 ", 20, None), ("T2", 50, 10), ("T3", None, 5)],
                     voucher_sales=[sale("T1\t", "A"), sale("T1", "A"), sale("T1", "B"), sale("T9", "C")])
    got = {r.vouchers: r for r in basket_value_by_vouchers(raw).collect()}
    assert set(got) == {0, 2}
    assert (got[2].baskets, got[2].gross, got[2].median_gross) == (1, 120, 120.0)
    assert (got[0].baskets, got[0].gross, got[0].cogs, got[0].median_gross) == (2, 50, 15, 25.0)
    assert got[0].margin_rate == pytest.approx(0.7)


def test_gifting_summary(spark):
    raw = raw_tables(spark, voucher_redemption=[redemption(1, 1), redemption(1, 1), redemption(2, 1)],
                     voucher_code=[code(1, "A"), code(2, "B")],
                     voucher_sales=[sale("T1", "A", buyer=2), sale("T2", "A", buyer=3), sale("T3", "B", buyer=2),
                                    sale("T4", "B", buyer=1)])
    assert sorted(tuple(r) for r in member_gifting_summary(spark, raw).collect()) == [
        (1, 2, 0, 2, 0, 1, 3), (2, 0, 2, 0, 1, 1, 3), (3, 0, 1, 0, 1, 1, 3)]
