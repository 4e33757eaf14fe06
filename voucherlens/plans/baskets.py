"""Basket value by the number of vouchers spent on the purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.functions.columns import trim_key
from voucherlens.session import stored
from voucherlens.sources.tables import RawTables

MONEY_TYPE = "decimal(18,4)"


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): the middle ``value`` of each group, or the mean of the middle two.

    Values are counted per whole unit first. Running totals over these few counts tell
    in which unit the middle lies, and only that unit's values are put in order, so no
    task holds a whole group."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_unit", F.floor(value))
    order = Window.partitionBy(group).orderBy("_unit")
    units = (counts.groupBy(group, "_unit").agg(F.sum("_n").alias("_in_unit"))
             .withColumn("_upto", F.sum("_in_unit").over(order))
             .withColumn("_all", F.sum("_in_unit").over(Window.partitionBy(group)))
             .withColumn("_before", F.col("_upto") - F.col("_in_unit")))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1  # places from 1
    middle = units.where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_in_unit", "_upto")
    within = Window.partitionBy(group, "_unit").orderBy(value)
    placed = (counts.join(middle, [group, "_unit"])
              .withColumn("_last", F.col("_before") + F.sum("_n").over(within))
              .withColumn("_first", F.col("_last") - F.col("_n") + 1))
    hits = [((F.col("_first") <= p) & (F.col("_last") >= p)).cast("int") for p in (low, high)]
    return (placed.groupBy(group)
            .agg((F.sum(F.col(value) * (hits[0] + hits[1])).cast("double") / 2).alias("median")))


def basket_value_by_vouchers(raw: RawTables) -> DataFrame:
    """Per number of distinct voucher codes spent on a purchase, none included: baskets,
    their gross sales and cost of goods, median gross and margin rate.

    A basket is a trimmed transaction id. Voucher purchases without a basket are left out."""
    amount = {c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TYPE)
              for c in ("sales_before_discount", "product_cogs")}
    baskets = raw.bucket_sales.groupBy(trim_key("transaction_id").alias("basket")).agg(
        amount["sales_before_discount"].alias("gross"), amount["product_cogs"].alias("cogs"))
    spent = (raw.voucher_sales.select(trim_key("transaction_id").alias("_sale"), "voucher_code")
             .where(F.col("_sale").isNotNull() & F.col("voucher_code").isNotNull()).distinct()
             .groupBy("_sale").agg(F.count(F.lit(1)).alias("_codes")))
    rows = stored(baskets.join(spent, F.col("basket") == F.col("_sale"), "left")
                  .select(F.coalesce("_codes", F.lit(0)).cast("long").alias("vouchers"), "gross", "cogs"),
                  "baskets-by-vouchers")
    totals = rows.groupBy("vouchers").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("gross").cast(MONEY_TYPE).alias("gross"),
        F.sum("cogs").cast(MONEY_TYPE).alias("cogs"))
    gross, cogs = F.col("gross").cast("double"), F.col("cogs").cast("double")
    return (totals.join(exact_medians(rows, "vouchers", "gross"), "vouchers")
            .select("vouchers", "baskets", "gross", "cogs", F.col("median").alias("median_gross"),
                    F.when(gross != 0, (gross - cogs) / gross).alias("margin_rate")))
