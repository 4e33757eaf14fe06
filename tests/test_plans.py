"""Physical plans: built-in expressions only, no nested-loop joins, pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from voucherlens.jobs import mart


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_plan_has_no_python_or_nested_loops(spark, sf_small):
    fact = mart.voucher_performance(spark, sf_small)
    fact.collect()  # the adaptive plan is final once the query has run
    plan = _plan(fact)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin",
                "CartesianProduct"):
        assert bad not in plan
    assert "isFinalPlan=true" in plan and "+- * " in plan  # "*" marks whole-stage codegen


def test_fact_does_not_window_over_transactions(spark, sf_small):
    plan = _plan(mart.voucher_performance(spark, sf_small))
    assert "Window" not in plan


def test_projection_reaches_the_scan(spark, sf_small):
    plan = _plan(mart.promo_totals(spark, sf_small).select("store_code"))
    assert "ReadSchema: struct<store_code:string,ref_no:bigint>" in plan
