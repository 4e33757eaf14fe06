"""Voucher products that go together: on one purchase, and with one member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.operators.skew import balanced_join
from voucherlens.plans.mart import latest_profiles
from voucherlens.plans.staging import Staged
from voucherlens.session import stored

#: Scores of products for sets of products that a task adds up.
SCORES_AT_ONCE = 500_000


def _product_sets(rows: DataFrame, owner: str, product: str) -> DataFrame:
    """(owner, products): each owner's distinct products in order. A set can't outgrow the catalogue."""
    return rows.groupBy(owner).agg(F.sort_array(F.collect_set(product)).alias("products"))


def _counts(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many owners have each product (product, owners), and each two different products
    (a, b, together), both ways round.

    ``sets`` has one row per distinct set, with its number of owners ``n``, so that a set
    which many owners share is taken apart once."""
    single = (sets.select("n", F.explode("products").alias("product"))
              .groupBy("product").agg(F.sum("n").alias("owners")))
    pairs = (sets.select("n", "products", F.explode("products").alias("a"))
             .select("n", "a", F.explode("products").alias("b")).where(F.col("a") != F.col("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("together")))
    return single, pairs


def _with_owners(pairs: DataFrame, single: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(side), F.col("owners").alias(f"owners_{side}")), side)
    return pairs


def voucher_combinations(fact: DataFrame) -> DataFrame:
    """One row per two voucher products spent on the same purchase, with the purchases of
    both and of each, and the lift: how much more often they meet than by chance (1).

    Repeated rows and several vouchers of one product on a purchase count once."""
    rows = fact.where(F.col("used_transaction_id").isNotNull() & F.col("redeem_voucher_id").isNotNull())
    sets = stored(_product_sets(rows, "used_transaction_id", "redeem_voucher_id")
                  .groupBy("products").agg(F.count(F.lit(1)).alias("n")), "purchase-products")
    single, pairs = _counts(sets)
    purchases = sets.agg(F.sum("n").cast("double")).scalar()
    return (_with_owners(pairs.where(F.col("a") < F.col("b")), single)
            .select(F.col("a").alias("voucher_id_a"), F.col("b").alias("voucher_id_b"),
                    F.col("together").alias("purchases_together"), F.col("owners_a").alias("purchases_a"),
                    F.col("owners_b").alias("purchases_b"),
                    (F.col("together") * purchases / (F.col("owners_a").cast("double") * F.col("owners_b")))
                    .alias("lift")))


def next_voucher_offers(st: Staged, offers: int = 3) -> DataFrame:
    """For each member who consents, the catalogue products to offer next: those most alike
    to the products that the member has redeemed, best first.

    Two products are alike as far as the same members redeem them (the cosine of their
    members), and a product's score is the sum of its likeness to the member's products.
    Members with the same products get the same offers, so these are worked out once for
    each distinct set of products. Ties go to the smaller id. Members who never redeemed a
    product of the catalogue, or have all that go with theirs, get no offer."""
    catalogue = st.stg_voucher_history.select(F.col("voucher_id").alias("_listed")).distinct()
    redeemed = st.stg_voucher_redemption.where(F.col("customer_id").isNotNull()).select("customer_id", "voucher_id")
    members = stored(_product_sets(balanced_join(redeemed, catalogue, "voucher_id", "_listed", "left_semi"),
                                   "customer_id", "voucher_id"), "member-products")
    sets = stored(members.groupBy("products").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("set_id", F.monotonically_increasing_id()), "product-sets")

    # Decimals, so that the order in which likenesses are added can't decide a tie.
    likeness = F.col("together") / F.sqrt(F.col("owners_a").cast("double") * F.col("owners_b"))
    single, pairs = _counts(sets)
    alike = stored(_with_owners(pairs, single).select("a", "b", likeness.cast("decimal(20,18)").alias("likeness")),
                   "product-likeness")
    # A small table of sets grows to many scores, so tasks are counted by these, not by its bytes.
    tasks = 1 + sets.count() * alike.select("a").distinct().count() // SCORES_AT_ONCE
    scores = (sets.repartition(tasks, "set_id").select("set_id", "products", F.explode("products").alias("a"))
              .join(alike, "a")
              .where(~F.array_contains("products", F.col("b")))
              .groupBy("set_id", "b").agg(F.round(F.sum("likeness"), 9).cast("double").alias("score"))
              .where(F.col("score") > 0))
    best = Window.partitionBy("set_id").orderBy(F.col("score").desc(), F.col("b"))
    ranked = (scores.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= offers)
              .groupBy("set_id")
              .agg(F.collect_list(F.struct("offer_rank", F.col("b").alias("voucher_id"), "score")).alias("offers"))
              .join(sets.select("set_id", F.col("products").alias("_products")), "set_id"))

    consenting = (latest_profiles(st.stg_customer).where(F.col("consent") == "Yes")
                  .select(F.col("customer_id").alias("_member")))
    asked = members.join(consenting, F.col("customer_id") == F.col("_member"), "left_semi")
    return (balanced_join(asked, ranked, "products", "_products", "inner")
            .select("customer_id", F.inline("offers")))
