"""Column functions on small invented values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from voucherlens.functions.columns import (ISO, MONTH_DAY_YEAR, format_date, format_time,
                                           round_decimal_money, round_money, safe_date,
                                           safe_divide, total_discount, trim_key, usage_status)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_safe_date_iso_only_by_default(spark):
    texts = ["2025-1-5", "2025-01-05", "2025-02-30", "1900-01-00", "2025-001-01", " 2025-01-01",
             "2025-01-01 10:00", "7/4/2025", "", "NA", None, "12025-01-01"]
    got = _one(spark, safe_date("s"), [(t,) for t in texts], "s string")
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 5)] + [None] * 10


def test_safe_date_with_month_day_year(spark):
    texts = ["7/4/2025", "07/04/2025", "2/30/2025", "2025-07-04", "7/4/25"]
    got = _one(spark, safe_date("s", (ISO, MONTH_DAY_YEAR)), [(t,) for t in texts], "s string")
    assert got == [dt.date(2025, 7, 4), dt.date(2025, 7, 4), None, dt.date(2025, 7, 4), None]


def test_labels_and_time(spark):
    rows = [(dt.date(2025, 3, 9),), (None,)]
    assert _one(spark, format_date("d", "yyyy-MM"), rows, "d date") == ["2025-03", None]
    assert _one(spark, format_date("d", "yyyy-MM-dd"), rows, "d date") == ["2025-03-09", None]
    assert _one(spark, format_time("d"), rows, "d date") == ["00:00:00", None]


def test_trim_key_removes_unicode_white_space_only_at_the_ends(spark):
    texts = [" T1 ", "\tT1 ", "　T 1 ", "T1\n", "T1", None]
    got = _one(spark, trim_key("s"), [(t,) for t in texts], "s string")
    assert got == ["T1", "T1", "T 1", "T1", "T1", None]
    twice = _one(spark, trim_key(trim_key("s")), [(t,) for t in texts], "s string")
    assert twice == got


def test_rounding_halves_away_from_zero(spark):
    vals = [0.125, -0.125, 2.675, 863.3333, -0.001, 0.0]
    got = _one(spark, round_money("d"), [(v,) for v in vals], "d double")
    assert got[:2] == [0.13, -0.13]
    assert got[3] == 863.33 and str(got[4]) == "0.0" and got[5] == 0.0
    decs = [Decimal("0.1250"), Decimal("-0.1250"), Decimal("412.6950"), None]
    got = _one(spark, round_decimal_money("d"), [(v,) for v in decs], "d decimal(18,4)")
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("412.70"), None]


def test_weight_share_and_status(spark):
    rows = [(Decimal("100.0000"), None, None), (None, None, "T1"), (Decimal("5.0000"), Decimal("2.5000"), "T2")]
    schema = "v decimal(18,4), p decimal(18,4), t string"
    assert _one(spark, total_discount("v", "p"), rows, schema) == [
        Decimal("100.0000"), Decimal("0.0000"), Decimal("7.5000")]
    assert _one(spark, usage_status("t"), rows, schema) == [
        "voucher_unused", "voucher_used", "voucher_used"]
    assert _one(spark, safe_divide(F.lit(1.0), F.col("v") - F.col("v")), rows[:1], schema) == [None]
