"""Members linked by gifted vouchers: one redeemed the voucher, another spent it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.operators.components import connected_components
from voucherlens.session import stored
from voucherlens.sources.tables import RawTables


def gifted_codes(raw: RawTables) -> DataFrame:
    """(redeemer, buyer, code) for each redemption's cart codes and each sale spending
    that code exactly, both members known and different. Repeats are kept."""
    r = raw.voucher_redemption.select(F.col("cart_id").alias("_cart"),
                                      F.col("customer_id").alias("redeemer"))
    codes = raw.voucher_code.select(F.col("cart_id").alias("_k_cart"),
                                    F.col("voucher_code").alias("code"))
    sales = raw.voucher_sales.select(F.col("voucher_code").alias("_s_code"),
                                     F.col("customer_id").alias("buyer"))
    return (r.join(codes, F.col("_cart") == F.col("_k_cart"))
            .join(sales, F.col("code") == F.col("_s_code"))
            .where(F.col("redeemer").isNotNull() & F.col("buyer").isNotNull()
                   & (F.col("redeemer") != F.col("buyer")))
            .select("redeemer", "buyer", "code"))


def gifting_edges(raw: RawTables) -> DataFrame:
    """Distinct (redeemer, buyer) pairs of gifted vouchers."""
    return gifted_codes(raw).select("redeemer", "buyer").distinct()


def gifting_network_components(spark: SparkSession, raw: RawTables) -> DataFrame:
    """One row per member on any gifting edge: the smallest member id of its
    connected group, and the group's size."""
    comps = connected_components(spark, gifting_edges(raw), "redeemer", "buyer")
    # Stored, so that the join shuffles both sides and adaptive execution can split
    # the largest group, which often holds most members.
    sizes = stored(comps.groupBy(F.col("component").alias("_c")).agg(
        F.count(F.lit(1)).alias("component_size")), "component-sizes")
    return (comps.join(sizes, F.col("component") == F.col("_c"))
            .select(F.col("node").alias("customer_id"), F.col("component").alias("component_id"),
                    "component_size"))


def member_gifting_summary(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Per member who gave or received a voucher: distinct codes and members on either
    side, with the member's gifting group and its size.

    Each distinct count is a de-duplication followed by a plain count, both combined
    map-side, so a member with very many gifts is no burden to one task."""
    gifts = stored(gifted_codes(raw).distinct(), "gifted-codes")

    def count(member: str, what: str, name: str) -> DataFrame:
        return (gifts.select(F.col(member).alias("customer_id"), F.col(what).alias("_other")).distinct()
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)))

    out = gifting_network_components(spark, raw)
    counts = {"vouchers_given": ("redeemer", "code"), "vouchers_received": ("buyer", "code"),
              "members_given_to": ("redeemer", "buyer"), "members_received_from": ("buyer", "redeemer")}
    for name, (member, what) in counts.items():
        out = out.join(count(member, what, name), "customer_id", "left")
    return out.select("customer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                      "component_id", "component_size")
