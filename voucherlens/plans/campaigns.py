"""Members scored for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.operators.latest import latest_record
from voucherlens.operators.ranks import score, score_bounds
from voucherlens.operators.skew import balanced_join
from voucherlens.plans.mart import exact_allocated_net, fact_rows
from voucherlens.plans.staging import Staged
from voucherlens.session import stored


def member_campaign_scores(st: Staged) -> DataFrame:
    """One row per redeeming member: the last redemption day, distinct redemptions and net
    sales bought with vouchers, each with a score from 1 to 5 among all members, 5 for the
    latest and largest, and the consent of the member's current profile.

    Equal values get equal scores; members without any redemption day score lowest."""
    rows = fact_rows(st, with_profiles=False).where(F.col("r_customer_id").isNotNull())
    # By redemption first: a member with very many is then no burden to one task.
    members = stored(rows.groupBy("r_customer_id", "r_cart_id")
                     .agg(F.max("r_payment_date").alias("day"), F.sum(exact_allocated_net()).alias("net"))
                     .groupBy(F.col("r_customer_id").alias("redeem_accountid"))
                     .agg(F.date_format(F.max("day"), "yyyy-MM-dd").alias("last_redeem_date"),
                          F.count("r_cart_id").alias("redemptions"),
                          F.round(F.coalesce(F.sum("net"), F.lit(0)), 4).cast("decimal(28,4)").alias("net_sales"))
                     .withColumn("day", F.coalesce("last_redeem_date", F.lit(""))), "campaign-members")
    scores = {"recency_score": "day", "frequency_score": "redemptions", "sales_score": "net_sales"}
    scored = members.select("*", *[score(value, score_bounds(members, value)).alias(name)
                                   for name, value in scores.items()])
    profiles = latest_record(st.stg_customer.select("customer_id", "customer_history_id", "consent"),
                             ["customer_id"], "customer_history_id")
    return (balanced_join(scored, profiles, "redeem_accountid", "customer_id")
            .select("redeem_accountid", "last_redeem_date", "redemptions",
                    F.col("net_sales").cast("double").alias("net_sales"), *scores, "consent"))
