"""Skew-safe operators against their plain (single-window) definitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from voucherlens.operators import group_total, latest_record, version_rank
from voucherlens.operators.components import connected_components


def _versions(spark, n_keys=30, hot=400, seed=3):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 10_000_000), n_keys * 5 + hot)
    rows = [(ids[i], i % n_keys, f"s{i}") for i in range(n_keys * 5)]
    rows += [(ids[n_keys * 5 + j], 999, f"h{j}") for j in range(hot)]  # one hot key
    rows += [(ids[0] + 7, None, "nullkey")]
    return spark.createDataFrame(rows, "vid long, k long, payload string")


def test_version_rank_equals_row_number(spark):
    df = _versions(spark)
    expected = df.withColumn("r", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("vid").desc())))
    got = version_rank(df, ["k"], "vid", "r", bucket_width=1000)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_latest_record_picks_highest_version(spark):
    df = _versions(spark)
    expected = (df.withColumn("r", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("vid").desc()))).where("r = 1").drop("r"))
    got = latest_record(df, ["k"], "vid").select("vid", "k", "payload")
    assert sorted(got.collect()) == sorted(expected.select("vid", "k", "payload").collect())


def test_group_total_equals_window_sum_with_null_group(spark):
    rows = [(None, 1.0), (None, 2.5), ("a", 1.0), ("a", 4.0), ("b", 0.0), (None, 0.5)]
    df = spark.createDataFrame(rows, "k string, w double")
    got = sorted(group_total(df, "k", "w", "t").collect(), key=lambda r: (str(r.k), r.w))
    expected = sorted(df.withColumn("t", F.sum("w").over(Window.partitionBy("k"))).collect(),
                      key=lambda r: (str(r.k), r.w))
    assert got == expected


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(1000, 1040)]  # a long path
    edges += [(5000, 5000 + i) for i in range(1, 60)]  # a star around a hot node
    edges += [(7, 7), (None, 3)]  # self loop and a missing end, both ignored
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, df, "a", "b").collect()}
    clean = [(a, b) for a, b in edges if a is not None and b is not None and a != b]
    assert got == _union_find(clean)


def test_broadcast_only_below_the_bound(spark):
    from voucherlens.operators.joins import broadcast_if_small
    small = spark.range(10)
    big = spark.range(1000)
    plan_small = small.join(broadcast_if_small(spark.range(5), max_rows=5), "id")
    plan_big = small.join(broadcast_if_small(big, max_rows=5), "id")
    import io
    from contextlib import redirect_stdout

    def analyzed(df):
        buf = io.StringIO()
        with redirect_stdout(buf):
            df.explain(extended=True)
        return buf.getvalue().split("== Optimized Logical Plan ==")[0]

    assert "strategy=broadcast" in analyzed(plan_small)
    assert "strategy=broadcast" not in analyzed(plan_big)
