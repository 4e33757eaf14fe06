"""Business reports over the fact and the staged tables.

Every report is a map-side combined aggregate; where a per-group ranking or
running total is needed it runs over already aggregated rows (a month's
vouchers, a day's counts), never over raw rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.functions.columns import USED, UNUSED, format_date
from voucherlens.plans.mart import latest_profiles, promo_totals

def _used() -> F.Column:
    return F.col("voucher_status") == F.lit(USED)


def _sum0(c: str, dtype: str | None = None) -> F.Column:
    total = F.sum(c)
    if dtype:
        total = total.cast(dtype)
    return F.coalesce(total, F.lit(0).cast(dtype) if dtype else F.lit(0))


def _money_sum0(c: str, scale: int = 2) -> F.Column:
    """Sum of money held as doubles, added exactly as decimals (so the result does
    not depend on row order), returned as a double; 0 when nothing is summed."""
    exact = F.sum(F.col(c).cast(f"decimal(20,{scale})"))
    return F.coalesce(exact.cast("double"), F.lit(0.0))


def monthly_voucher_kpis(fact: DataFrame) -> DataFrame:
    return fact.groupBy("redeem_month", "redeem_voucher_id").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(_used()).alias("used"),
        _sum0("redeem_point", "long").alias("points"),
        _money_sum0("allocated_sales_before_discount").alias("allocated_gross"),
        _money_sum0("allocated_sales_after_discount").alias("allocated_net"),
        _money_sum0("allocated_product_cogs").alias("allocated_cogs"))


def store_voucher_performance(fact: DataFrame) -> DataFrame:
    dec = "decimal(20,2)"
    out = fact.where(_used()).groupBy("used_store_code").agg(
        F.max("used_brand").alias("used_brand"),
        F.count(F.lit(1)).alias("vouchers_used"),
        F.count_distinct("used_transaction_id").alias("transactions"),
        F.coalesce(F.sum(F.col("allocated_sales_before_discount").cast(dec)), F.lit(0)).alias("_g"),
        F.coalesce(F.sum(F.col("allocated_sales_after_discount").cast(dec)), F.lit(0)).alias("_n"),
        F.coalesce(F.sum(F.col("allocated_product_cogs").cast(dec)), F.lit(0)).alias("_c"))
    return out.select("used_store_code", "used_brand", "vouchers_used", "transactions",
                      F.col("_g").cast("double").alias("allocated_gross"),
                      F.col("_n").cast("double").alias("allocated_net"),
                      F.col("_c").cast("double").alias("allocated_cogs"),
                      (F.col("_g") - F.col("_c")).cast("double").alias("margin"))


def brand_month_performance(fact: DataFrame) -> DataFrame:
    return fact.where(_used()).groupBy("used_brand", "used_month").agg(
        F.count(F.lit(1)).alias("vouchers_used"),
        _sum0("redeem_point", "long").alias("points"),
        _money_sum0("voucher_discount", 4).alias("voucher_discount"),
        _money_sum0("allocated_sales_after_discount").alias("allocated_net"))


def _days_to_use() -> F.Column:
    return F.datediff(F.col("voucher_use_date"), F.to_date("redeem_date"))


def redemption_use_latency(fact: DataFrame) -> DataFrame:
    rows = fact.where(_used() & F.col("redeem_date").isNotNull()
                      & F.col("voucher_use_date").isNotNull())
    rows = rows.select("redeem_voucher_id", _days_to_use().alias("days"))
    return rows.groupBy("redeem_voucher_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        F.avg("days").cast("double").alias("avg_days"))


def outstanding_voucher_points(fact: DataFrame) -> DataFrame:
    rows = fact.where((F.col("voucher_status") == F.lit(UNUSED))
                      & F.col("redeem_accountid").isNotNull())
    return rows.groupBy("redeem_accountid").agg(
        F.count(F.lit(1)).alias("unused_vouchers"),
        _sum0("redeem_point", "long").alias("unused_points"),
        F.max("redeem_date").alias("last_redeem_date"))


def member_voucher_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("redeem_accountid").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(_used()).alias("used"),
        _sum0("redeem_point", "long").alias("points"),
        _money_sum0("allocated_sales_after_discount").alias("allocated_net"),
        F.max("consent_date").alias("consent_date"))


def gifted_voucher_usage(fact: DataFrame) -> DataFrame:
    gifted = (F.col("used_customer_id").isNotNull() & F.col("redeem_accountid").isNotNull()
              & (F.col("used_customer_id") != F.col("redeem_accountid")))
    out = fact.where(_used()).groupBy("redeem_voucher_id").agg(
        F.count(F.lit(1)).alias("used_rows"), F.count_if(gifted).alias("gifted_rows"))
    return out.withColumn("gifted_share", F.col("gifted_rows") / F.col("used_rows"))


def allocation_reconciliation(fact_with_sale_id: DataFrame) -> DataFrame:
    """Per voucher purchase, the rounded basket allocations against the basket amount.

    Sums run in decimals, so the gap is exact cents."""
    rows = fact_with_sale_id.where(F.col("sale_transaction_id").isNotNull())
    out = rows.groupBy(F.col("sale_transaction_id").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.max(F.col("sales_before_discount").cast("decimal(20,4)")).alias("_gross"),
        F.coalesce(F.sum(F.col("allocated_sales_before_discount").cast("decimal(20,2)")),
                   F.lit(0)).alias("_alloc"),
        F.sum(F.col("total_discount").cast("decimal(20,4)")).alias("_weight"))
    return (out.where(F.col("_weight") != 0)
            .select("transaction_id", "fact_rows",
                    F.col("_gross").cast("double").alias("basket_gross"),
                    F.col("_alloc").cast("double").alias("allocated_sum"),
                    (F.col("_gross") - F.col("_alloc")).cast("double").alias("gap")))


def top_vouchers_by_allocated_sales(fact: DataFrame, top: int = 5) -> DataFrame:
    """Each month's ``top`` vouchers by allocated net sales (ties: smaller id first).

    The ranking window runs over one row per (month, voucher), so a month's
    partition holds at most the catalogue's size."""
    per = (fact.where(F.col("redeem_month").isNotNull() & F.col("redeem_voucher_id").isNotNull())
           .groupBy("redeem_month", "redeem_voucher_id")
           .agg(_money_sum0("allocated_sales_after_discount").alias("allocated_net")))
    order = Window.partitionBy("redeem_month").orderBy(F.col("allocated_net").desc(),
                                                       F.col("redeem_voucher_id").asc())
    ranked = per.withColumn("position", F.row_number().over(order).cast("int"))
    return (ranked.where(F.col("position") <= top)
            .select("redeem_month", "position", "redeem_voucher_id", "allocated_net"))


def redemption_cohort_usage(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("redeem_month").isNotNull())
    days = _days_to_use()
    usable = _used() & F.col("voucher_use_date").isNotNull()
    out = rows.groupBy("redeem_month").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(usable & (days <= 30)).alias("used_within_30d"),
        F.count_if(usable & (days <= 90)).alias("used_within_90d"))
    return out.withColumn("share_30d", F.col("used_within_30d") / F.col("redemptions"))


def consent_profile_snapshot(stg_customer: DataFrame) -> DataFrame:
    latest = latest_profiles(stg_customer)
    return latest.groupBy("account_status", "consent").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("consent_date").alias("dated"))


def daily_redemption_trend(stg_voucher_redemption: DataFrame, days: int = 7) -> DataFrame:
    """Daily redemptions and points, with the redemptions of the ``days`` calendar
    days ending on each day.

    The trailing count spreads each day's total onto the following ``days - 1``
    days and re-aggregates, instead of a window over all days in one task.
    """
    daily = (stg_voucher_redemption.where(F.col("payment_date").isNotNull())
             .groupBy("payment_date")
             .agg(F.count(F.lit(1)).alias("redemptions"),
                  _sum0("point_cost", "long").alias("points")))
    spread = (daily.select("payment_date", "redemptions",
                           F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
              .select(F.date_add("payment_date", F.col("_k")).alias("_day"), "redemptions")
              .groupBy("_day").agg(F.sum("redemptions").alias("rolling")))
    return (daily.join(spread, F.col("payment_date") == F.col("_day"), "left")
            .select("payment_date", "redemptions", "points",
                    F.col("rolling").cast("long").alias(f"rolling_{days}d")))


def promo_vs_voucher_discount(stg_voucher_sales: DataFrame,
                              stg_promocode_discount: DataFrame) -> DataFrame:
    """Per store: distinct receipts, voucher discount over its sale rows, and the
    promo totals of its voucher receipts, each receipt counted once."""
    by_store = stg_voucher_sales.groupBy("store_code").agg(
        F.count_distinct("ref_no").alias("receipts"),
        F.sum("voucher_discount").cast("decimal(18,4)").alias("voucher_discount"))
    receipts = stg_voucher_sales.select("store_code", "ref_no").distinct()
    promo = promo_totals(stg_promocode_discount).select(
        F.col("store_code").alias("_p_store"), F.col("ref_no").alias("_p_ref"),
        "total_promo_discount")
    receipt_promo = (receipts.join(promo, (F.col("store_code") == F.col("_p_store"))
                                   & (F.col("ref_no") == F.col("_p_ref")), "left")
                     .groupBy(F.col("store_code").alias("_r_store"))
                     .agg(F.sum(F.coalesce("total_promo_discount", F.lit(0)))
                          .cast("decimal(18,4)").alias("promo_discount")))
    return (by_store.join(receipt_promo, F.col("store_code").eqNullSafe(F.col("_r_store")), "left")
            .select("store_code", "receipts", "voucher_discount",
                    F.coalesce("promo_discount", F.lit(0).cast("decimal(18,4)"))
                    .alias("promo_discount")))


def approx_distinct_redeemers(stg_voucher_redemption: DataFrame,
                              relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct redeeming members per month (HyperLogLog++)."""
    return (stg_voucher_redemption
            .groupBy(format_date("payment_date", "yyyy-MM").alias("redeem_month"))
            .agg(F.approx_count_distinct("customer_id", rsd=relative_error)
                 .cast("double").alias("members_estimate")))


def approx_receipt_net_quantiles(stg_voucher_sales: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of receipts' net sales per store.

    A receipt is a distinct (store_code, ref_no); its net is its largest non-NULL
    sales_after_discount. Quantiles use Spark's mergeable quantile sketch."""
    receipts = (stg_voucher_sales.where(F.col("sales_after_discount").isNotNull())
                .groupBy("store_code", "ref_no")
                .agg(F.max("sales_after_discount").cast("double").alias("net")))
    out = receipts.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("net", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("store_code", "receipts", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def store_daily_voucher_sales(fact: DataFrame) -> DataFrame:
    """Per store and day of use: vouchers used, purchases and allocated amounts."""
    dec = "decimal(20,2)"
    out = fact.where(_used()).groupBy("used_store_code", "used_date").agg(
        F.count(F.lit(1)).alias("vouchers_used"),
        F.count_distinct("used_transaction_id").alias("transactions"),
        F.sum(F.col("allocated_sales_before_discount").cast(dec)).alias("_g"),
        F.sum(F.col("allocated_sales_after_discount").cast(dec)).alias("_n"),
        F.sum(F.col("allocated_product_cogs").cast(dec)).alias("_c"))
    return out.select("used_store_code", "used_date", "vouchers_used", "transactions",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(n)
                        for c, n in (("_g", "allocated_gross"), ("_n", "allocated_net"),
                                     ("_c", "allocated_cogs"))])


def voucher_points_return(fact: DataFrame) -> DataFrame:
    """Per voucher product: points spent, discount given and allocated net sales,
    with the allocated net sales returned per point (NULL when no points)."""
    dec = "decimal(20,2)"
    out = fact.groupBy("redeem_voucher_id").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(_used()).alias("used"),
        _sum0("redeem_point", "long").alias("points"),
        F.coalesce(F.sum(F.col("voucher_discount").cast("decimal(20,4)")), F.lit(0)).alias("_d"),
        F.coalesce(F.sum(F.col("allocated_sales_after_discount").cast(dec)), F.lit(0)).alias("_n"))
    return out.select("redeem_voucher_id", "redemptions", "used", "points",
                      F.col("_d").cast("double").alias("voucher_discount"),
                      F.col("_n").cast("double").alias("allocated_net"),
                      F.try_divide(F.col("_n").cast("double"), F.col("points").cast("double"))
                      .alias("net_per_point"))
