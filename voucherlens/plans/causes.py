"""Why a redemption stands on several rows of the fact: which extract repeats it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.columns import trim_key
from voucherlens.operators.skew import balanced_join
from voucherlens.plans.staging import Staged


def _copies(df: DataFrame, key: F.Column, name: str) -> DataFrame:
    """(<name>, n): how many rows of ``df`` have each key."""
    return df.where(key.isNotNull()).groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(f"{name}_n"))


def repeated_redemption_causes(st: Staged) -> DataFrame:
    """One row per redemption key on more than one fact row: how many rows, and for each
    join of the fact whether it multiplied them.

    The fact itself isn't built. A key's rows are counted from the number of matches of
    each join: a sale appears once for each spelling of its basket and each entry of its
    store, a code once for each of those or once if unused, a redemption once for each
    code and catalogue entry. All are small counts, combined before the shuffle."""
    spellings = _copies(st.stg_bucket_sales.select("transaction_id").distinct(),
                        trim_key("transaction_id"), "_basket")
    stores = _copies(st.stg_branch, F.col("store_code"), "_store")
    products = _copies(st.stg_voucher_history, F.col("voucher_id"), "_product")

    sales = st.stg_voucher_sales.select("voucher_code", "store_code", trim_key("transaction_id").alias("_tid"))
    sales = balanced_join(sales, spellings, "_tid", "_basket").join(
        stores, F.col("store_code") == F.col("_store"), "left")
    matches = F.coalesce("_basket_n", F.lit(1)) * F.coalesce("_store_n", F.lit(1))
    per_code = sales.groupBy(F.col("voucher_code").alias("_code")).agg(
        F.sum(matches).alias("_code_rows"), F.count(F.lit(1)).alias("_uses"),
        F.coalesce(F.max("_basket_n") > 1, F.lit(False)).alias("_basket_repeats"))

    codes = balanced_join(st.stg_voucher.where(F.col("cart_id").isNotNull()).select("cart_id", "voucher_code"),
                          per_code, "voucher_code", "_code")
    per_cart = codes.groupBy(F.col("cart_id").alias("_cart")).agg(
        F.sum(F.coalesce("_code_rows", F.lit(1))).alias("_cart_rows"),
        (F.count(F.lit(1)) > 1).alias("several_codes"),
        F.coalesce(F.max("_uses") > 1, F.lit(False)).alias("repeated_sale"),
        F.coalesce(F.bool_or("_basket_repeats"), F.lit(False)).alias("repeated_basket"))

    redemptions = (st.stg_voucher_redemption.where(F.col("cart_id").isNotNull())
                   .join(products, F.col("voucher_id") == F.col("_product"), "left")
                   .groupBy("cart_id").agg(
                       F.sum(F.coalesce("_product_n", F.lit(1))).alias("_redemption_rows"),
                       (F.count(F.lit(1)) > 1).alias("repeated_redemption"),
                       F.coalesce(F.max("_product_n") > 1, F.lit(False)).alias("repeated_product")))
    rows = (F.col("_redemption_rows") * F.coalesce("_cart_rows", F.lit(1))).cast("long")
    flags = ("several_codes", "repeated_sale", "repeated_basket")
    return (redemptions.join(per_cart, F.col("cart_id") == F.col("_cart"), "left")
            .select(F.col("cart_id").alias("redeem_order_id"), rows.alias("fact_rows"), "repeated_redemption",
                    "repeated_product", *[F.coalesce(f, F.lit(False)).alias(f) for f in flags])
            .where(F.col("fact_rows") > 1))
