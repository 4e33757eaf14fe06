"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_join(left: DataFrame, right: DataFrame, left_key: str | Sequence[str],
                  right_key: str | Sequence[str], how: str = "left") -> DataFrame:
    """``left`` joined to ``right`` on equal keys (one column or several, paired in
    order), however many of the rows one key holds.

    Adaptive execution splits a large partition by its measured bytes, so a hot key
    gets as many tasks as its size asks for. It can only do so where both sides are shuffled for the join, and a side that was
    aggregated by the key is not: it is partitioned by the key already. The hash of
    the keys, taken as one more join key, makes Spark shuffle that side too. It
    changes no result, since equal keys have equal hashes.
    """
    lcols = [left_key] if isinstance(left_key, str) else list(left_key)
    rcols = [right_key] if isinstance(right_key, str) else list(right_key)
    on = reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(lcols, rcols, strict=True)])
    # Equal values of different types, such as int and long, may differ in their hash.
    if [left.schema[c].dataType for c in lcols] == [right.schema[c].dataType for c in rcols]:
        on = on & (F.xxhash64(*lcols) == F.xxhash64(*rcols))
    return left.join(right, on, how)
