"""Inputs that small tables don't show: tables of many files, long chains, line breaks."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, spark_rows
from voucherlens.jobs import streams
from voucherlens.operators.components import connected_components
from voucherlens.sources.tables import load_raw_tables


@pytest.mark.parametrize("job", ["streaming_store_daily_uses", "streaming_redemption_dedup"])
def test_streams_read_tables_of_part_files(spark, scratch, sf_small, job):
    for name, df in load_raw_tables(spark, sf_small).items():
        if name in ("voucher_sales", "voucher_redemption"):
            df.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    run = getattr(streams, job)
    whole = spark_rows(run(spark, sf_small))
    assert whole
    assert_same_rows(spark_rows(run(spark, scratch)), whole)


def test_a_long_chain_is_one_component(spark):
    chain = [*range(2, 200), 1]
    rows = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    found = connected_components(spark, rows, "a", "b")
    assert found.count() == 199 and found.where(F.col("component") != 1).isEmpty()


def test_components_equal_union_by_hand(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(3, None), (70, 70)]
    label = {x: x for p in pairs for x in p if p[0] != p[1] and None not in p}
    for _ in label:
        for a, b in pairs:
            if a in label and b in label and a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark, spark.createDataFrame(pairs, "src long, dst long"))
    assert {r.node: r.component for r in found.collect()} == label
