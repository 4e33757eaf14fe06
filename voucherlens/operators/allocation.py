"""Group totals and proportional allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.columns import round_money, safe_divide


def group_total(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Attach to every row the sum of ``value`` over all rows with the same ``key``;
    rows with a NULL key form one group.

    Equivalent to ``sum(value) over (partition by key)``, but written as an
    aggregate joined back on the key. The aggregate is combined map-side, so a
    hot key (all unused vouchers share the NULL key) is reduced before the
    shuffle; the join back is an equi-join that AQE can broadcast when the totals
    are small and split when one key's rows are skewed. A window would sort a
    hot key's rows in a single task.
    """
    totals = df.groupBy(key).agg(F.sum(value).alias(out)).withColumnRenamed(key, "_gt_key")
    joined = df.join(totals, F.col(key).eqNullSafe(F.col("_gt_key")), "left")
    return joined.drop("_gt_key")


def allocate(weight: str, total: str, amount: str):
    """``weight / total * amount`` rounded to cents, halves away from zero.

    Division comes first, in doubles; NULL when the total is 0. Returns a Column.
    """
    share = safe_divide(weight, total)
    return round_money(share * F.col(amount).cast("double"))
