"""A member holding a third of all redemptions: the fact still matches its SQL,
and adaptive execution splits the skewed join instead of giving it one task.

The rows are made up for the test.
"""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from voucherlens.jobs import mart
from voucherlens.operators.skew import balanced_join
from voucherlens.schemas import RAW_SCHEMAS

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _write(spark, folder, n=6000):
    hot = 7
    red, codes, sales = [], [], []
    for cart in range(n):
        member = hot if cart % 3 == 0 else 1000 + cart
        red.append(("2025-03-01", cart, 900, member, 10, 100, "2025-03-01"))
        codes.append((cart, f"C{cart}", "2025-03-02"))
        if cart % 4:
            sales.append((f"T{cart // 2}", member, "2025-03-02", "S1", cart // 2,
                          Decimal("500.0000"), 1, f"C{cart}", Decimal("100.0000")))
    tables = {
        "voucher_redemption": red, "voucher_code": codes, "voucher_sales": sales,
        "customer_history": [(i, hot if i % 2 else 1000 + i, "Active", "Yes", "2024-01-01")
                             for i in range(1, 4000)],
        "bucket_sales": [(f"T{t}", Decimal("800.0000"), Decimal("300.0000")) for t in range(n // 2)],
        "branch": [("S1", "B", "one", "Shop")],
        "voucher_history": [(10, "v", "p")],
        "promocode_discount": [("S1", t, Decimal("10.0000")) for t in range(0, n // 2, 5)],
    }
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def small_limits(spark):
    """Adaptive execution takes a few kilobytes for a large partition."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("== Initial Plan ==")[0]


def test_hot_key_is_split_beside_an_aggregated_side(spark, small_limits):
    # Key 5 holds a third of the rows.
    left = spark.range(0, 30_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id")).alias("k"),
        F.sha2(F.col("id").cast("string"), 256).alias("v"))
    right = spark.range(30_000).groupBy(F.col("id").alias("rk")).agg(F.count(F.lit(1)).alias("n"))
    joined = balanced_join(left, right, "k", "rk").withColumn("task", F.spark_partition_id())
    rows = joined.collect()
    assert len(rows) == 30_000 and all(r.n == 1 for r in rows)
    assert "skew=true" in _plan(joined)
    assert len({r.task for r in rows if r.k == 5}) > 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_balanced_join_equals_plain_join(spark, how):
    left = spark.createDataFrame([(i, "S1" if i % 2 else "S2", 7 if i % 2 else i, i) for i in range(200)]
                                 + [(999, None, 7, 0)], "id long, store string, ref long, x long")
    for ref_type in ("long", "int"):
        right = spark.createDataFrame([("S1", 7, 1.5), ("S1", 7, 2.5), ("S2", 4, 9.0), (None, 7, 0.0)],
                                      f"rs string, rr {ref_type}, amount double")
        got = balanced_join(left, right, ["store", "ref"], ["rs", "rr"], how)
        expected = left.join(right, (left.store == right.rs) & (left.ref == right.rr), how)
        assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_allocations_do_not_read_profiles(spark, sf_small):
    for job in (mart.partition_total, mart.safe_divide, mart.allocate_gross_sales,
                mart.allocate_net_sales, mart.allocate_cogs):
        assert "customer_history" not in _plan(job(spark, sf_small))
