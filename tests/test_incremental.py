"""Incremental refresh against a full rebuild, on small invented days."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import code, raw_tables, redemption, sale
from tests.oracle import assert_same_rows, spark_rows
from voucherlens.plans.incremental import (SHARED_PART, find_update, incremental_refresh,
                                           refresh_stored_fact, store_fact, union_tables)
from voucherlens.plans.mart import build_fact
from voucherlens.plans.staging import stage
from voucherlens.session import stored
from voucherlens.sources.parts import current_parts, replace_parts, write_parts
from voucherlens.sources.tables import RawTables


def _stored(tables: RawTables) -> RawTables:
    return RawTables(**{name: stored(df.coalesce(1), name) for name, df in tables.items()})


def _check(spark, base, delta) -> set[str]:
    """A refresh of the stored fact equals a full rebuild. Returns the parts it wrote."""
    base, delta = _stored(base), _stored(delta)
    root = tempfile.mkdtemp(prefix="voucherlens-test-")
    before = store_fact(spark, build_fact(stage(base)), root)
    after = refresh_stored_fact(spark, base, delta, root)
    assert_same_rows(spark_rows(current_parts(spark, root).read(spark)),
                     spark_rows(build_fact(stage(union_tables(base, delta)))))
    return {name for name, path in after.folders.items() if before.folders.get(name) != path}


def _base(spark):
    return raw_tables(
        spark,
        voucher_redemption=[redemption(1), redemption(2), redemption(3, customer=2),
                            redemption(4, customer=3), redemption(None)],
        voucher_code=[code(1, "A"), code(2, "B"), code(3, "C"), code(4, "D")],
        voucher_sales=[sale("T1", "A", discount=100), sale("T1", "B", discount=300),
                       sale(None, "C", discount=50, net=400), sale("T4", "D")],
        bucket_sales=[("T1", 1000, 300), ("T4", 500, 100)],
        customer_history=[(1, 1, "Active", "Yes", "2020-01-01")])


def test_new_sale_on_existing_purchase(spark):
    delta = raw_tables(spark, voucher_redemption=[redemption(5)], voucher_code=[code(5, "E")],
                       voucher_sales=[sale("T1", "E", discount=600)])
    _check(spark, _base(spark), delta)


def test_new_basket_line_and_promo_line(spark):
    delta = raw_tables(spark, bucket_sales=[("T4 ", 50, 5)], promocode_discount=[("S1", 1, 25)])
    _check(spark, _base(spark), delta)


def test_new_null_id_sale_changes_the_null_group(spark):
    delta = raw_tables(spark, voucher_redemption=[redemption(6)], voucher_code=[code(6, "F")],
                       voucher_sales=[sale(None, "F", discount=150, net=900)])
    _check(spark, _base(spark), delta)


def test_new_profile_version_and_repeated_redemption(spark):
    delta = raw_tables(spark, customer_history=[(9, 1, "Closed", "No", "2024-05-05")],
                       voucher_redemption=[redemption(2)])
    _check(spark, _base(spark), delta)


def test_store_list_change_rebuilds_everything(spark):
    delta = raw_tables(spark, branch=[("S1", "B", "Store one", "Shop")])
    _check(spark, _base(spark), delta)


def _months(spark):
    return raw_tables(
        spark,
        voucher_redemption=[redemption(1, day="2025-01-10"), redemption(2, day="2025-02-10"),
                            redemption(3, day="2025-03-10", customer=2), redemption(4, day="NA"),
                            redemption(None, day="2025-03-11"), redemption(5, day="2025-04-10")],
        voucher_code=[code(1, "A"), code(2, "B"), code(3, "C"), code(4, "D"), code(5, "E")],
        voucher_sales=[sale("T1", "A"), sale("T2", "B"), sale(None, "E", discount=70)],
        customer_history=[(1, 1, "Active", "Yes", "2020-01-01"), (2, 2, "Active", "Yes", "2020-01-01")])


def test_only_months_with_changed_rows_are_written(spark):
    # A voucher of March is spent with one of January; the new profile has the same consent.
    delta = raw_tables(spark, voucher_sales=[sale("T1", "C")],
                       customer_history=[(8, 1, "Closed", "Yes", "2020-01-01")])
    assert _check(spark, _months(spark), delta) == {"2025-01", "2025-03"}


def test_a_new_consent_and_a_new_shared_total_touch_their_parts_alone(spark):
    delta = raw_tables(spark, voucher_sales=[sale(None, "D", discount=30)],
                       customer_history=[(8, 2, "Active", "No", "2024-01-01")])
    # The voucher of cart 4 moves from the rows without a month to those with a shared total.
    assert _check(spark, _months(spark), delta) == {"2025-03", SHARED_PART}


def test_a_delta_can_be_applied_again(spark, scratch):
    base = _stored(_months(spark))
    delta = _stored(raw_tables(spark, voucher_redemption=[redemption(None, day="2025-03-12"),
                                                          redemption(6, day="2025-02-10")]))
    store_fact(spark, build_fact(stage(base)), scratch)
    once = refresh_stored_fact(spark, base, delta, scratch).read(spark)
    again = refresh_stored_fact(spark, base, delta, scratch).read(spark)
    assert once.count() == 8
    assert_same_rows(spark_rows(again), spark_rows(once))


def test_a_chain_of_shared_purchases_is_not_followed_to_its_end(spark):
    n = 12
    base = _stored(raw_tables(
        spark, voucher_redemption=[redemption(i) for i in range(n)],
        voucher_code=[code(i, f"C{i}") for i in range(n)],
        voucher_sales=[sale(f"T{i + j}", f"C{i}", discount=10 + i) for i in range(n) for j in (0, 1)]))
    delta = _stored(raw_tables(spark, voucher_redemption=[redemption(n)], voucher_code=[code(n, "NEW")],
                       voucher_sales=[sale("T0", "NEW", discount=500)]))
    units = find_update(union_tables(base, delta), delta).units
    assert {r.unit for r in units.collect()} == {"0", str(n)}
    got = incremental_refresh(spark, base, delta, build_fact(stage(base)))
    assert_same_rows(spark_rows(got), spark_rows(build_fact(stage(union_tables(base, delta)))))


def test_a_fact_without_rows_is_stored_and_filled(spark):
    assert _check(spark, raw_tables(spark), raw_tables(spark, voucher_redemption=[redemption(1)])) == {"2025-03"}


def test_parts_are_replaced_as_their_rows_come(spark, scratch):
    rows = spark.range(0, 6, numPartitions=3).selectExpr("id", "CAST(id % 2 AS STRING) AS kind")
    before = write_parts(spark, rows, F.col("kind"), scratch)
    # A shuffle by part would gather the three tasks' rows in one file.
    after = replace_parts(spark, {"1": rows.where("id > 0"), "2": rows.limit(0)}, scratch, {"0": before.folders["0"]})
    assert after.folders.keys() == {"0", "1"} and after.folders["0"] == before.folders["0"]
    assert len(after.read(spark, ["1"]).inputFiles()) == 3
    assert sorted(r.id for r in current_parts(spark, scratch).read(spark).collect()) == [0, 1, 2, 2, 3, 4, 4, 5]
    with pytest.raises(ValueError, match="written and kept"):
        replace_parts(spark, {"1": rows}, scratch, after.folders)
