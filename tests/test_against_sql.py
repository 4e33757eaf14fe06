"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_query, spark_rows
from voucherlens.jobs import ( mart, reports,
                              )
from voucherlens.plans.reference_sql import reference_sql


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_reconciliation_matches_sql(spark, request, folder):
    """Sums of unrounded doubles, so the last digits may differ."""
    name, path = "store_daily_allocation_reconciliation", request.getfixturevalue(folder)
    assert_same_rows(spark_rows(reports.store_daily_allocation_reconciliation(spark, path)),
                     duck_query(reference_sql(name), path), tol=1e-6)


def test_delivery_order(spark, sf_mid):
    """Ordered by redeem_date (NULLs first) then redeem_order_id (NULLs first)."""
    df = mart.sort_by_redeem_date(spark, sf_mid)
    rows = df.collect()
    keys = [((r.redeem_date is not None, r.redeem_date or ""),
             (r.redeem_order_id is not None, r.redeem_order_id or 0)) for r in rows]
    assert keys == sorted(keys)
    assert_same_rows(spark_rows(df), duck_query(reference_sql("sort_by_redeem_date"), sf_mid))
    assert df.where(F.col("redeem_date").isNull()).count() > 0
