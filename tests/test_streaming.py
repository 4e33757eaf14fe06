"""Streaming jobs: several batches, arrival order, and resuming after a stop."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_query, spark_rows
from voucherlens.plans.reference_sql import reference_sql
from voucherlens.sources.tables import load_raw_tables
from voucherlens.streaming.jobs import run_redemption_dedup, run_store_daily_uses


def _land(df, source, tag, scratch):
    """Write ``df`` and copy its part files into the landing folder ``source``."""
    staging = os.path.join(scratch, f"staging-{tag}")
    df.write.parquet(staging)
    os.makedirs(source, exist_ok=True)
    for name in sorted(os.listdir(staging)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staging, name), os.path.join(source, f"{tag}-{name}"))


def _split(df, parts):
    return [df.where(F.abs(F.hash(*df.columns)) % parts == i) for i in range(parts)]


def _expected(name, folder):
    return duck_query(reference_sql(name), folder)


def test_store_daily_uses_in_batches_and_after_restart(spark, scratch, sf_small):
    sales = load_raw_tables(spark, sf_small).voucher_sales
    source, ck, sink = (os.path.join(scratch, p) for p in ("in", "ck", "out"))
    pieces = _split(sales, 4)
    # The later pieces arrive first, so old days keep receiving late rows.
    for i, piece in enumerate([pieces[3], pieces[2]]):
        _land(piece, source, f"p{i}", scratch)
    run_store_daily_uses(spark, source, ck, sink, max_files_per_trigger=1)
    for i, piece in enumerate([pieces[1], pieces[0]], start=2):
        _land(piece, source, f"p{i}", scratch)
    result = run_store_daily_uses(spark, source, ck, sink, max_files_per_trigger=1)
    assert_same_rows(spark_rows(result), _expected("streaming_store_daily_uses", sf_small))


def test_redemption_dedup_across_batches_and_restart(spark, scratch, sf_small):
    reds = load_raw_tables(spark, sf_small).voucher_redemption
    source, ck, sink = (os.path.join(scratch, p) for p in ("in", "ck", "out"))
    _land(reds, source, "a", scratch)
    _land(reds.limit(200), source, "b", scratch)  # exact repeats of earlier rows
    run_redemption_dedup(spark, source, ck, sink, max_files_per_trigger=1)
    _land(reds, source, "c", scratch)  # the whole table again, after a stop
    result = run_redemption_dedup(spark, source, ck, sink, max_files_per_trigger=1)
    assert_same_rows(spark_rows(result), _expected("streaming_redemption_dedup", sf_small))
    assert result.schema.names == ["payment_date", "redemptions", "points"]
