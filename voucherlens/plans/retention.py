"""What members do after a redemption: come back, or use the voucher late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.functions.columns import USED

#: Vouchers are grouped by age in bands of so many days; the last band is open-ended.
BAND_DAYS = 30
LAST_BAND = 6


def member_return_cohorts(fact: DataFrame) -> DataFrame:
    """Of the members who first redeemed in a month, how many redeemed again so many
    calendar months later, apart for those who used a voucher of that first month.

    Rows without a member or month are left out; repeated rows change nothing."""
    months = (fact.where(F.col("redeem_accountid").isNotNull() & F.col("redeem_month").isNotNull())
              .groupBy("redeem_accountid", "redeem_month")
              .agg(F.bool_or(F.col("voucher_status") == USED).alias("used")))
    # A member has at most one entry for each calendar month.
    members = months.groupBy("redeem_accountid").agg(
        F.min(F.struct("redeem_month", "used")).alias("first"), F.collect_list("redeem_month").alias("months"))

    def month_number(month: F.Column) -> F.Column:
        year, number = F.split_part(month, F.lit("-"), F.lit(1)), F.split_part(month, F.lit("-"), F.lit(2))
        return year.cast("int") * 12 + number.cast("int")

    active = (members.select(F.col("first.redeem_month").alias("first_month"), F.col("first.used").alias("first_used"),
                             F.explode("months").alias("month"))
              .groupBy("first_month", "first_used",
                       (month_number(F.col("month")) - month_number(F.col("first_month"))).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_members")))
    # All members of a cohort are active in its first month.
    cohort = Window.partitionBy("first_month", "first_used")
    members_in_all = F.max(F.when(F.col("months_later") == 0, F.col("active_members"))).over(cohort)
    return (active.withColumn("members", members_in_all)
            .select("first_month", "first_used", "months_later", "members", "active_members",
                    (F.col("active_members") / F.col("members")).alias("active_share")))


def unused_voucher_outlook(fact: DataFrame, day: date = date(2026, 2, 28), horizon: int = 90) -> DataFrame:
    """Per voucher product and age, the vouchers still unused on ``day`` and how many of
    them to expect to be used within ``horizon`` days.

    The expectation goes by the vouchers of the same product and age that were unused
    ``horizon`` days before: the share of them used since. It is NULL where there were none.
    Vouchers without a redemption day, and used ones without a day of use, are left out."""
    is_used = F.col("voucher_status") == USED
    vouchers = (fact.where(F.col("redeem_voucher_code").isNotNull())
                .groupBy("redeem_voucher_id", "redeem_voucher_code")
                .agg(F.to_date(F.min("redeem_date")).alias("start"), F.bool_or(is_used).alias("used"),
                     F.min(F.when(is_used, F.col("voucher_use_date"))).alias("use_day"),
                     F.coalesce(F.max("redeem_point"), F.lit(0)).alias("points"))
                .where(F.col("start").isNotNull() & (~F.col("used") | F.col("use_day").isNotNull())))
    now = F.lit(day)
    before = F.date_sub(now, horizon)

    def state(on: F.Column, is_now: bool) -> F.Column:
        """The voucher's age band on a day; NULL unless it was open then."""
        is_open = (F.col("start") <= on) & (F.col("use_day").isNull() | (F.col("use_day") > on))
        band = F.least(F.floor(F.datediff(on, F.col("start")) / BAND_DAYS), F.lit(LAST_BAND)).cast("int")
        return F.struct(F.when(is_open, band).alias("age_band"), F.lit(is_now).alias("is_now"))

    states = (vouchers.select("redeem_voucher_id", "points", "use_day",
                              F.inline(F.array(state(now, True), state(before, False))))
              .where(F.col("age_band").isNotNull()))
    out = states.groupBy("redeem_voucher_id", "age_band").agg(
        F.count_if("is_now").alias("open_vouchers"),
        F.sum(F.when(F.col("is_now"), F.col("points"))).cast("long").alias("open_points"),
        F.count_if(~F.col("is_now")).alias("past_open"),
        F.count_if(~F.col("is_now") & (F.col("use_day") <= now)).alias("past_used"))
    return (out.where(F.col("open_vouchers") > 0)
            .withColumn("expected_uses", F.try_divide((F.col("open_vouchers") * F.col("past_used")).cast("double"),
                                                      F.col("past_open").cast("double"))))
