"""Will a redeemed voucher be spent? A gradient-boosted classifier on Spark ML.

Label of a cart: 1 if any of its issued codes was spent in a voucher sale with a
transaction id. Carts redeemed before the cut-off date train the model; carts
redeemed on or after it are scored. Features use only what is known about a
cart without its outcome: points, voucher product, the member's latest profile,
how many codes were issued to the cart, and the voucher product's use rate among
training carts (a per-member rate is left out: with few carts per member it
mostly repeats the training label and does not carry over to new carts). Use dates and sales of scored carts
are never read.

Recent carts have had less time to be spent, and training carts are all old, so
the score is P(spent eventually | features) from the classifier times
P(time to use <= horizon), where the horizon runs from the redemption day to the
last day in the redemption extract and the time-to-use distribution comes from
the training carts' own sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.functions.columns import ISO, MONTH_DAY_YEAR, safe_date
from voucherlens.operators.joins import broadcast_if_small
from voucherlens.operators.skew import balanced_join
from voucherlens.plans.mart import latest_profiles
from voucherlens.plans.staging import stg_customer
from voucherlens.session import ensure_checkpoint_dir
from voucherlens.sources.tables import RawTables

DEFAULT_CUTOFF = dt.date(2025, 10, 1)
# Weight of the overall rate when smoothing a group's use rate (additive prior).
PRIOR_WEIGHT = 20.0
# Carts that one task holds while the model is trained: about 90 MB as the classifier keeps them.
CARTS_PER_TASK = 200_000


def cart_labels(raw: RawTables) -> DataFrame:
    """(cart_id, label) for carts with any code: 1 if a code was spent with an id."""
    spent = (raw.voucher_sales.where(F.col("transaction_id").isNotNull())
             .select(F.col("voucher_code").alias("_spent")).distinct())
    codes = raw.voucher_code.select("cart_id", "voucher_code")
    return (codes.join(spent, F.col("voucher_code") == F.col("_spent"), "left")
            .groupBy("cart_id")
            .agg(F.max(F.col("_spent").isNotNull().cast("int")).alias("label")))


def cart_features(raw: RawTables) -> DataFrame:
    """One row per non-null cart: its redemption attributes, code count and profile."""
    red = (raw.voucher_redemption.where(F.col("cart_id").isNotNull())
           .select("cart_id", "customer_id", "voucher_id", "point_cost",
                   safe_date("payment_date").alias("payment_date")))
    carts = red.groupBy("cart_id").agg(
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("payment_date"),
        F.max("customer_id").alias("customer_id"),
        F.max("voucher_id").alias("voucher_id"),
        F.max("point_cost").alias("point_cost"),
        F.count(F.lit(1)).alias("redemption_rows"))
    codes = raw.voucher_code.groupBy(F.col("cart_id").alias("_k_cart")).agg(
        F.count(F.lit(1)).alias("codes_issued"))
    profile = latest_profiles(stg_customer(raw.customer_history)).select(
        F.col("customer_id").alias("_p_customer"),
        F.coalesce(F.col("account_status"), F.lit("?")).alias("account_status"),
        F.coalesce(F.col("consent"), F.lit("?")).alias("consent"),
        F.col("consent_date").isNotNull().cast("double").alias("has_consent_date"))
    out = balanced_join(carts.join(codes, F.col("cart_id") == F.col("_k_cart"), "left"),
                        profile, "customer_id", "_p_customer")
    return out.select(
        "cart_id", "customer_id", "first_payment_date", "payment_date",
        F.coalesce(F.col("voucher_id").cast("string"), F.lit("?")).alias("voucher_key"),
        F.coalesce(F.col("point_cost"), F.lit(0)).cast("double").alias("point_cost"),
        F.col("redemption_rows").cast("double").alias("redemption_rows"),
        F.coalesce(F.col("codes_issued"), F.lit(0)).cast("double").alias("codes_issued"),
        F.coalesce(F.col("account_status"), F.lit("?")).alias("account_status"),
        F.coalesce(F.col("consent"), F.lit("?")).alias("consent"),
        F.coalesce(F.col("has_consent_date"), F.lit(0.0)).alias("has_consent_date"),
        F.dayofweek("payment_date").cast("double").alias("weekday"))


def spread_carts(carts: DataFrame, rows: int, per_task: int = CARTS_PER_TASK) -> DataFrame:
    """``carts``, of which there are ``rows``, in partitions of about ``per_task`` at most.

    The classifier keeps its rows in memory as they are partitioned and reads them in
    every round. Left to itself, Spark joins small compressed partitions to about one
    for each core, so that a task's share would grow with the table."""
    tasks = -(-rows // per_task)
    return carts.repartition(tasks, "cart_id") if tasks > 1 else carts


def _smoothed_rate(train: DataFrame, key: str, prior: float, name: str) -> DataFrame:
    return (train.groupBy(key)
            .agg(((F.sum("label") + F.lit(prior * PRIOR_WEIGHT))
                  / (F.count(F.lit(1)) + F.lit(PRIOR_WEIGHT))).alias(name),
                 F.count(F.lit(1)).cast("double").alias(f"{name}_n")))


def use_latency_cdf(raw: RawTables, train_carts: DataFrame) -> DataFrame:
    """(days, cdf): share of spent training carts first spent within ``days`` of
    redemption, for every day from the shortest to the longest latency seen.

    The running sum is a window over one row per day of latency (a bounded,
    already aggregated table)."""
    codes = raw.voucher_code.select("cart_id", F.col("voucher_code").alias("_code"))
    sales = (raw.voucher_sales.where(F.col("transaction_id").isNotNull())
             .select(F.col("voucher_code").alias("_s_code"),
                     safe_date("transaction_date", (ISO, MONTH_DAY_YEAR)).alias("_used")))
    first_use = (train_carts.select("cart_id", "payment_date")
                 .join(codes, "cart_id").join(sales, F.col("_code") == F.col("_s_code"))
                 .where(F.col("_used").isNotNull())
                 .groupBy("cart_id", "payment_date").agg(F.min("_used").alias("_used"))
                 .select(F.datediff("_used", "payment_date").alias("days")))
    hist = first_use.groupBy("days").agg(F.count(F.lit(1)).alias("n"))
    lo, hi, total = hist.agg(F.min("days"), F.max("days"), F.sum("n")).first()
    if total is None:
        return hist.sparkSession.createDataFrame([], "days int, cdf double")
    dense = hist.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("days"))
    running = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (dense.join(hist, "days", "left")
            .select("days", (F.sum(F.coalesce("n", F.lit(0))).over(running) / F.lit(total))
                    .alias("cdf")))


def use_propensity(raw: RawTables, cutoff: dt.date = DEFAULT_CUTOFF, seed: int = 7,
                   max_iter: int = 10) -> DataFrame:
    """(cart_id, p_used) for every non-null cart with a redemption on or after ``cutoff``.

    A cart with any redemption row on or after the cut-off is scored; carts whose
    parsed redemption days all fall before it train the model."""
    spark = raw.voucher_redemption.sparkSession
    ensure_checkpoint_dir(spark)
    # The model reads its inputs many times (indexing, every boosting round,
    # scoring); checkpointing the per-cart features computes the joins once.
    feats = cart_features(raw).where(F.col("payment_date").isNotNull()).checkpoint(eager=True)
    cut = F.lit(cutoff.isoformat()).cast("date")
    old = feats.where(F.col("payment_date") < cut)
    labelled = (old.join(cart_labels(raw), "cart_id", "left")
                .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("double")))
    train = spread_carts(labelled, old.count()).checkpoint(eager=True)
    score = feats.where(F.col("payment_date") >= cut)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    # Broadcast, since a shuffle by product would gather a popular one's carts in one task.
    voucher_rate = broadcast_if_small(_smoothed_rate(train, "voucher_key", prior, "voucher_rate"))

    def enrich(df: DataFrame) -> DataFrame:
        out = df.join(voucher_rate, "voucher_key", "left")
        return out.fillna({"voucher_rate": prior, "voucher_rate_n": 0.0})

    stages = [
        StringIndexer(inputCols=["account_status", "consent"],
                      outputCols=["status_ix", "consent_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["status_ix", "consent_ix"],
                      outputCols=["status_vec", "consent_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["point_cost", "redemption_rows", "codes_issued",
                                   "has_consent_date", "weekday", "voucher_rate",
                                   "voucher_rate_n", "status_vec", "consent_vec"],
                        outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=4,
                      maxBins=64, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(enrich(train))
    scored = model.transform(enrich(score)).select(
        "cart_id", "payment_date",
        vector_to_array("probability")[1].cast("double").alias("p_eventual"))
    extract_end = raw.voucher_redemption.agg(F.max(F.greatest(
        safe_date("payment_date"), safe_date("date_create")))).first()[0]
    cdf = use_latency_cdf(raw, train).checkpoint(eager=True)
    lo, hi = cdf.agg(F.min("days"), F.max("days")).first()
    days_left = F.datediff(F.lit(extract_end), F.col("payment_date"))
    if lo is not None:
        days_left = F.least(F.greatest(days_left, F.lit(lo)), F.lit(hi))
    out = scored.withColumn("_h", days_left).join(broadcast_if_small(cdf), F.col("_h") == F.col("days"), "left")
    p = F.col("p_eventual") * F.coalesce(F.col("cdf"), F.lit(1.0))
    return out.select("cart_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_used"))
