"""The voucher sales performance fact and its building blocks.

Logical content, per redemption row (nothing is de-duplicated, repeats multiply,
NULL keys never match):

    redemption
      left join catalogue            on voucher_id
      left join issued codes         on cart_id
      left join (sales + receipt promo total + store + basket totals)
                                     on voucher_code (exact)
      left join latest profile       on customer_id
    weight  = voucher discount + receipt promo total (missing parts 0)
    share   = weight / sum(weight) over rows of the same untrimmed transaction id
              (rows without a sale form one group); NULL when that sum is 0
    allocated amounts = share * amount, rounded to cents, halves away from zero

Physical choices: the basket lookup only references sale columns and rejects
NULLs, so it is joined to the sales before the sales meet the redemptions (fewer
rows, and unused vouchers never shuffle on a NULL key); the profile lookup only
references redemption columns, so it is joined to the redemptions first. Master
lists are broadcast after a size check and joined last, and what follows from other
columns is computed last, so that neither is shuffled. Per-purchase
totals are computed at sale level from per-code redemption counts (see
``_purchase_totals``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.columns import (ISO, format_date, format_time,
                                           round_decimal_money, round_money, safe_divide,
                                           total_discount, trim_key, usage_status)
from voucherlens.operators.joins import broadcast_if_small
from voucherlens.operators.latest import latest_record, version_rank
from voucherlens.operators.skew import balanced_join
from voucherlens.plans.staging import Staged, stage
from voucherlens.session import stored
from voucherlens.sources.tables import RawTables

FACT_COLUMNS = (
    "redeem_month", "redeem_date", "redeem_time", "voucher_use_date", "redeem_order_id",
    "redeem_customer_number", "redeem_accountid", "consent_date", "redeem_voucher_id",
    "redeem_product_name", "redeem_promotion_name", "redeem_voucher_code", "redeem_point",
    "voucher_status", "used_transaction_id", "used_month", "used_date", "used_store_code",
    "used_store_type", "used_brand", "used_store_name", "used_customer_id",
    "sales_before_discount", "allocated_sales_before_discount", "sales_after_discount",
    "allocated_sales_after_discount", "qty", "total_discount", "voucher_discount",
    "promotion_code_discount", "bucket_product_cogs", "allocated_product_cogs",
)

MONEY_TYPE = "decimal(18,4)"


# ---------------------------------------------------------------- aggregations

def promo_totals(stg_promocode_discount: DataFrame) -> DataFrame:
    """Sum of promotion-code discount lines per receipt (store_code, ref_no).

    Repeated lines are all counted; NULL amounts are ignored (NULL if all are).
    """
    return (stg_promocode_discount.groupBy("store_code", "ref_no")
            .agg(F.sum("promotion_code_discount").cast(MONEY_TYPE).alias("total_promo_discount")))


def basket_totals(stg_bucket_sales: DataFrame) -> DataFrame:
    """Basket sales and cost of goods summed per raw (untrimmed) transaction id."""
    return (stg_bucket_sales.groupBy("transaction_id")
            .agg(F.sum("sales_before_discount").cast(MONEY_TYPE).alias("bucket_sales_before_discount"),
                 F.sum("product_cogs").cast(MONEY_TYPE).alias("bucket_product_cogs")))


# ---------------------------------------------------------------- lookups

def sales_with_promo(stg_voucher_sales: DataFrame, promo: DataFrame) -> DataFrame:
    """Each sale row with its receipt's promo total, 0 when the receipt has none."""
    p = promo.select(F.col("store_code").alias("_p_store"), F.col("ref_no").alias("_p_ref"),
                     "total_promo_discount")
    joined = balanced_join(stg_voucher_sales, p, ["store_code", "ref_no"], ["_p_store", "_p_ref"])
    return joined.select(*stg_voucher_sales.columns,
                         F.coalesce(F.col("total_promo_discount"), F.lit(0))
                         .cast(MONEY_TYPE).alias("promotion_code_discount"))


def latest_profiles(stg_customer: DataFrame) -> DataFrame:
    """Each member's current profile version: the highest customer_history_id."""
    latest = latest_record(stg_customer, ["customer_id"], "customer_history_id")
    return latest.select("customer_id", "customer_history_id", "account_status", "consent",
                         "consent_date")


def ranked_profiles(stg_customer: DataFrame) -> DataFrame:
    """Every profile version with ``version_rank`` (1 = current), hot members split."""
    return version_rank(stg_customer, ["customer_id"], "customer_history_id", "version_rank")


def current_profiles(stg_customer: DataFrame) -> DataFrame:
    """The profile versions whose rank is 1, found without ranking the others."""
    return latest_record(stg_customer, ["customer_id"], "customer_history_id").select(*stg_customer.columns)


def enriched_sales(st: Staged, keep: Iterable[str] = ()) -> DataFrame:
    """Stored sale rows with their receipt promo total and basket totals, under
    ``s_``/``bt_`` names so nothing collides with redemption columns. ``keep`` names
    further columns of the staged sales to carry along.

    A sale's row doesn't depend on other sales, so several facts can share them."""
    keep = list(keep)
    sales = sales_with_promo(st.stg_voucher_sales, promo_totals(st.stg_promocode_discount))
    s = sales.select(
        F.col("transaction_id").alias("s_transaction_id"),
        F.col("customer_id").alias("s_customer_id"),
        F.col("transaction_date").alias("s_transaction_date"),
        F.col("store_code").alias("s_store_code"),
        F.col("ref_no").alias("s_ref_no"),
        F.col("sales_after_discount").alias("s_sales_after_discount"),
        F.col("qty").alias("s_qty"),
        F.col("voucher_code").alias("s_voucher_code"),
        F.col("voucher_discount").alias("s_voucher_discount"),
        F.col("promotion_code_discount").alias("s_promotion_code_discount"), *keep)
    baskets = basket_totals(st.stg_bucket_sales).select(
        trim_key("transaction_id").alias("bt_key"),
        F.col("bucket_sales_before_discount").alias("bt_gross"),
        F.col("bucket_product_cogs").alias("bt_cogs"))
    return stored(s.join(baskets, trim_key("s_transaction_id") == F.col("bt_key"), "left").drop("bt_key"),
                  "fact-sales")


def _sale_weight() -> F.Column:
    """A sale's allocation weight; 0 on rows without a sale."""
    return total_discount("s_voucher_discount", "s_promotion_code_discount")


def _redemption_side(st: Staged, with_profiles: bool) -> DataFrame:
    r = st.stg_voucher_redemption.select(
        F.col("payment_date").alias("r_payment_date"), F.col("cart_id").alias("r_cart_id"),
        F.col("customer_number").alias("r_customer_number"),
        F.col("customer_id").alias("r_customer_id"), F.col("voucher_id").alias("r_voucher_id"),
        F.col("point_cost").alias("r_point_cost"))
    if with_profiles:
        versions = st.stg_customer.select("customer_id", "customer_history_id", "consent_date")
        profiles = latest_record(versions, ["customer_id"], "customer_history_id").select(
            F.col("customer_id").alias("p_customer_id"),
            F.col("consent_date").alias("p_consent_date"))
        r = balanced_join(r, profiles, "r_customer_id", "p_customer_id")
    return r


def _with_stores(rows: DataFrame, st: Staged) -> DataFrame:
    """``rows`` with the store of their sale, one row for each match."""
    branch = broadcast_if_small(st.stg_branch.select(
        F.col("store_code").alias("b_store_code"), F.col("store_type").alias("b_store_type"),
        F.col("brand").alias("b_brand"), F.col("store_name").alias("b_store_name")))
    return rows.join(branch, F.col("s_store_code") == F.col("b_store_code"), "left")


def _with_catalogue(rows: DataFrame, st: Staged) -> DataFrame:
    """``rows`` with the voucher product of their redemption, one row for each match."""
    catalogue = broadcast_if_small(st.stg_voucher_history.select(
        F.col("voucher_id").alias("c_voucher_id"), F.col("voucher_name").alias("c_voucher_name"),
        F.col("promotion_name_en").alias("c_promotion_name")))
    return rows.join(catalogue, F.col("r_voucher_id") == F.col("c_voucher_id"), "left")


def _purchase_totals(st: Staged, sales: DataFrame, with_lookups: bool) -> DataFrame:
    """(t_transaction_id, transaction_total): per untrimmed sale transaction id, the
    sum of the weights of all fact rows that sale rows with that id produce.

    ``sales`` holds one row per basket match of a sale, and gets one per store match
    here. Each such row appears in the fact once per (code row, redemption row, catalogue
    row) reaching its code, so its contribution is weight x that count, which
    comes from small per-cart and per-code counts. The total is thus known before
    the sales meet the redemptions, and the wide fact is never shuffled by
    transaction id. Sales with no redemption contribute nothing; sale rows with a
    NULL id form one group.
    """
    red = st.stg_voucher_redemption.where(F.col("cart_id").isNotNull()).select(
        F.col("cart_id").alias("_r_cart"), F.col("voucher_id").alias("_r_voucher"))
    if with_lookups:
        sales = _with_stores(sales, st)
        copies = st.stg_voucher_history.groupBy(F.col("voucher_id").alias("_h_voucher")).agg(
            F.count(F.lit(1)).alias("_h_n"))
        red = (red.join(copies, F.col("_r_voucher") == F.col("_h_voucher"), "left")
               .select("_r_cart", F.coalesce(F.col("_h_n"), F.lit(1)).alias("_rows")))
    else:
        red = red.select("_r_cart", F.lit(1).cast("long").alias("_rows"))
    per_cart = red.groupBy("_r_cart").agg(F.sum("_rows").alias("_cart_rows"))
    issued = st.stg_voucher.where(F.col("cart_id").isNotNull()).select(
        F.col("cart_id").alias("_k_cart"), F.col("voucher_code").alias("_k_code"))
    per_code = (balanced_join(issued, per_cart, "_k_cart", "_r_cart", "inner")
                .groupBy("_k_code").agg(F.sum("_cart_rows").alias("_code_rows")))
    weighted = sales.select("s_transaction_id", "s_voucher_code", _sale_weight().alias("weight"))
    matched = balanced_join(weighted, per_code, "s_voucher_code", "_k_code", "inner")
    contrib = matched.select("s_transaction_id",
                             (F.col("weight") * F.col("_code_rows")).alias("_contrib"))
    return contrib.groupBy(F.col("s_transaction_id").alias("t_transaction_id")).agg(
        F.sum("_contrib").cast("decimal(38,4)").alias("transaction_total"))


def fact_rows(st: Staged, with_lookups: bool = True, with_profiles: bool = True,
              null_group_total: F.Column | None = None, sales: DataFrame | None = None,
              for_delivery: bool = False) -> DataFrame:
    """The joined fact rows before projection, with ``weight`` and ``transaction_total``.

    ``with_lookups=False`` leaves out the catalogue and the stores, and with them the
    rows that their repeated keys add (the minimal revenue slice).
    ``with_profiles=False`` leaves out the members' profiles, which add columns but no
    rows. ``null_group_total`` replaces the computed total
    of the NULL-id group (used when only part of the fact is rebuilt). ``sales`` are
    rows of ``enriched_sales`` to take instead of the staged sales. ``for_delivery``
    spreads the rows over tasks in delivery order while they are still narrow, so that
    sorting the fact doesn't shuffle it again.
    """
    # Both are read several times below; stored, each raw table is read and joined once.
    if sales is None:
        sales = enriched_sales(st)
    totals = stored(_purchase_totals(st, sales, with_lookups), "purchase-totals")
    sales = sales.join(totals, F.col("s_transaction_id").eqNullSafe(F.col("t_transaction_id")),
                       "left").drop("t_transaction_id")
    # Rows with no sale share the NULL-id group with sale rows that have no id;
    # that group's total is a scalar subquery (0 when the group has no sale).
    null_group = null_group_total if null_group_total is not None else F.coalesce(
        totals.where(F.col("t_transaction_id").isNull()).select(F.sum("transaction_total"))
        .scalar(), F.lit(0).cast("decimal(38,4)"))
    red = _redemption_side(st, with_profiles)
    codes = st.stg_voucher.select(F.col("cart_id").alias("k_cart_id"),
                                  F.col("voucher_code").alias("k_voucher_code"),
                                  F.col("voucher_use_date").alias("k_voucher_use_date"))
    rows = (red.join(codes, F.col("r_cart_id") == F.col("k_cart_id"), "left")
            .join(sales, F.col("k_voucher_code") == F.col("s_voucher_code"), "left"))
    if for_delivery:
        rows = rows.withColumn("redeem_date", format_date("r_payment_date", "yyyy-MM-dd")).repartitionByRange(
            F.col("redeem_date").asc_nulls_first(), F.col("r_cart_id").asc_nulls_first())
    if with_lookups:
        rows = _with_catalogue(_with_stores(rows, st), st)
    in_null_group = F.col("s_transaction_id").isNull()
    return (rows
            .withColumn("s_tkey", trim_key("s_transaction_id"))
            .withColumn("weight", _sale_weight())
            .withColumn("transaction_total", F.when(in_null_group, null_group)
                        .otherwise(F.col("transaction_total"))))


def _share() -> F.Column:
    return safe_divide("weight", "transaction_total")


def _allocated(amount: F.Column) -> F.Column:
    return round_money(_share() * amount.cast("double"))


def exact_allocated_net() -> F.Column:
    """A fact row's part of its purchase's net sales before it is rounded to cents. A
    decimal, so that sums don't depend on the order of rows."""
    net = F.coalesce(F.col("s_sales_after_discount"), F.lit(0).cast(MONEY_TYPE))
    return (_share() * net.cast("double")).cast("decimal(28,12)")


def project_fact(rows: DataFrame, keep_sale_id: bool = False) -> DataFrame:
    """Name and order the 32 fact columns; ``keep_sale_id`` appends the sale's
    untrimmed transaction id as ``sale_transaction_id``."""
    gross = F.coalesce(F.col("bt_gross"), F.lit(0).cast(MONEY_TYPE))
    net = F.coalesce(F.col("s_sales_after_discount"), F.lit(0).cast(MONEY_TYPE))
    cogs = F.coalesce(F.col("bt_cogs"), F.lit(0).cast(MONEY_TYPE))
    day = F.col("redeem_date") if "redeem_date" in rows.columns else format_date("r_payment_date", "yyyy-MM-dd")
    return rows.select(
        format_date("r_payment_date", "yyyy-MM").alias("redeem_month"),
        day.alias("redeem_date"),
        format_time("r_payment_date").alias("redeem_time"),
        F.col("k_voucher_use_date").alias("voucher_use_date"),
        F.col("r_cart_id").alias("redeem_order_id"),
        F.col("r_customer_number").alias("redeem_customer_number"),
        F.col("r_customer_id").alias("redeem_accountid"),
        format_date("p_consent_date", "yyyy-MM-dd").alias("consent_date"),
        F.col("r_voucher_id").alias("redeem_voucher_id"),
        F.col("c_voucher_name").alias("redeem_product_name"),
        F.col("c_promotion_name").alias("redeem_promotion_name"),
        F.col("k_voucher_code").alias("redeem_voucher_code"),
        F.col("r_point_cost").alias("redeem_point"),
        usage_status("s_transaction_id").alias("voucher_status"),
        F.col("s_tkey").alias("used_transaction_id"),
        format_date("s_transaction_date", "yyyy-MM").alias("used_month"),
        format_date("s_transaction_date", "yyyy-MM-dd").alias("used_date"),
        F.col("s_store_code").alias("used_store_code"),
        F.col("b_store_type").alias("used_store_type"),
        F.col("b_brand").alias("used_brand"),
        F.col("b_store_name").alias("used_store_name"),
        F.col("s_customer_id").alias("used_customer_id"),
        gross.cast("double").alias("sales_before_discount"),
        _allocated(gross).alias("allocated_sales_before_discount"),
        net.cast("double").alias("sales_after_discount"),
        _allocated(net).alias("allocated_sales_after_discount"),
        F.coalesce(F.col("s_qty"), F.lit(0).cast("long")).alias("qty"),
        F.col("weight").cast("double").alias("total_discount"),
        F.coalesce(F.col("s_voucher_discount"), F.lit(0).cast(MONEY_TYPE)).cast("double")
        .alias("voucher_discount"),
        F.coalesce(F.col("s_promotion_code_discount"), F.lit(0).cast(MONEY_TYPE)).cast("double")
        .alias("promotion_code_discount"),
        round_decimal_money(cogs).cast("double").alias("bucket_product_cogs"),
        _allocated(cogs).alias("allocated_product_cogs"),
        *([F.col("s_transaction_id").alias("sale_transaction_id")] if keep_sale_id else []),
    )


def build_fact(st: Staged, for_delivery: bool = False) -> DataFrame:
    """The 32-column voucher sales performance fact (unordered). ``for_delivery`` makes it
    cheap to sort for a report."""
    return project_fact(fact_rows(st, for_delivery=for_delivery))


def build_fact_from_raw(raw: RawTables,
                        sale_date_layouts: Iterable[tuple[str, str]] = (ISO,)) -> DataFrame:
    return build_fact(stage(raw, sale_date_layouts))


def sort_for_delivery(fact: DataFrame) -> DataFrame:
    """Order by redemption day (NULLs first), ties by redemption key (NULLs first).

    A global sort: Spark samples the keys and range-partitions, so no task holds
    more than its share."""
    return fact.orderBy(F.col("redeem_date").asc_nulls_first(),
                        F.col("redeem_order_id").asc_nulls_first())


# ---------------------------------------------------------------- per-step views

def join_sales_promo(st: Staged) -> DataFrame:
    return sales_with_promo(st.stg_voucher_sales, promo_totals(st.stg_promocode_discount))


def join_voucher_catalog(st: Staged) -> DataFrame:
    r = st.stg_voucher_redemption.select("cart_id", "voucher_id")
    c = broadcast_if_small(st.stg_voucher_history.select(
        F.col("voucher_id").alias("_c_id"), "voucher_name", "promotion_name_en"))
    return (r.join(c, F.col("voucher_id") == F.col("_c_id"), "left")
            .select("cart_id", "voucher_id", "voucher_name", "promotion_name_en"))


def join_issued_code(st: Staged) -> DataFrame:
    r = st.stg_voucher_redemption.select("cart_id", "customer_id", "voucher_id")
    k = st.stg_voucher.select(F.col("cart_id").alias("_k_cart"), "voucher_code",
                              "voucher_use_date")
    return (r.join(k, F.col("cart_id") == F.col("_k_cart"), "left")
            .select("cart_id", "customer_id", "voucher_id", "voucher_code", "voucher_use_date"))


def join_code_usage(st: Staged) -> DataFrame:
    issued = join_issued_code(st).select("cart_id", F.col("voucher_code"))
    sales = join_sales_promo(st).select(
        F.col("voucher_code").alias("_s_code"), "transaction_id", "transaction_date",
        "store_code", "ref_no", "voucher_discount", "promotion_code_discount")
    return (issued.join(sales, F.col("voucher_code") == F.col("_s_code"), "left")
            .select("cart_id", "voucher_code", "transaction_id", "transaction_date",
                    "store_code", "ref_no", "voucher_discount", "promotion_code_discount"))


def join_branch(st: Staged) -> DataFrame:
    s = st.stg_voucher_sales.select("transaction_id", "voucher_code", "store_code")
    b = broadcast_if_small(st.stg_branch.select(
        F.col("store_code").alias("_b_store"), "brand", "store_name", "store_type"))
    return (s.join(b, F.col("store_code") == F.col("_b_store"), "left")
            .select("transaction_id", "voucher_code", "store_code", "brand", "store_name",
                    "store_type"))


def join_latest_customer(st: Staged) -> DataFrame:
    r = st.stg_voucher_redemption.select("cart_id", "customer_id")
    p = latest_profiles(st.stg_customer).withColumnRenamed("customer_id", "_p_customer")
    return (balanced_join(r, p, "customer_id", "_p_customer")
            .select("cart_id", "customer_id", "customer_history_id", "account_status",
                    "consent", "consent_date"))


def join_basket_trimmed(st: Staged) -> DataFrame:
    s = st.stg_voucher_sales.select("transaction_id", "voucher_code",
                                    trim_key("transaction_id").alias("_s_key"))
    b = basket_totals(st.stg_bucket_sales).select(
        F.col("transaction_id").alias("basket_transaction_id"),
        trim_key("transaction_id").alias("_b_key"),
        "bucket_sales_before_discount", "bucket_product_cogs")
    return (s.join(b, F.col("_s_key") == F.col("_b_key"), "left")
            .select("transaction_id", "voucher_code", "basket_transaction_id",
                    "bucket_sales_before_discount", "bucket_product_cogs"))


def usage_labels(st: Staged) -> DataFrame:
    """Each issued code joined to the sales that spent it, labelled used or unused."""
    k = st.stg_voucher.select("cart_id", "voucher_code")
    s = st.stg_voucher_sales.select(F.col("voucher_code").alias("_s_code"), "transaction_id")
    return (k.join(s, F.col("voucher_code") == F.col("_s_code"), "left")
            .select("cart_id", "voucher_code", "transaction_id",
                    usage_status("transaction_id").alias("voucher_status")))


def weights(st: Staged) -> DataFrame:
    """Each sale row's allocation weight."""
    return join_sales_promo(st).select(
        "transaction_id", "voucher_code",
        total_discount("voucher_discount", "promotion_code_discount").alias("total_discount"))


def purchase_totals(st: Staged) -> DataFrame:
    rows = fact_rows(st, with_profiles=False)
    return rows.select(F.col("r_cart_id").alias("redeem_order_id"),
                       F.col("s_transaction_id").alias("transaction_id"),
                       F.col("weight").cast("double").alias("total_discount"),
                       F.col("transaction_total").cast("double").alias("transaction_total"))


def shares(st: Staged) -> DataFrame:
    rows = fact_rows(st, with_profiles=False)
    return rows.select(F.col("r_cart_id").alias("redeem_order_id"), _share().alias("share"))


def allocation(st: Staged, which: str) -> DataFrame:
    """One allocated amount per fact row: ``gross``, ``net`` or ``cogs``."""
    rows = fact_rows(st, with_profiles=False)
    amount, name = {
        "gross": (F.coalesce(F.col("bt_gross"), F.lit(0).cast(MONEY_TYPE)),
                  "allocated_sales_before_discount"),
        "net": (F.coalesce(F.col("s_sales_after_discount"), F.lit(0).cast(MONEY_TYPE)),
                "allocated_sales_after_discount"),
        "cogs": (F.coalesce(F.col("bt_cogs"), F.lit(0).cast(MONEY_TYPE)),
                 "allocated_product_cogs"),
    }[which]
    return rows.select(F.col("r_cart_id").alias("redeem_order_id"),
                       F.col("s_transaction_id").alias("transaction_id"),
                       _allocated(amount).alias(name))


def basket_revenue(st: Staged) -> DataFrame:
    """Minimal slice: basket revenue belonging to each redeemed voucher, from
    redemptions, codes, sales, promo lines and baskets only."""
    rows = fact_rows(st, with_lookups=False, with_profiles=False)
    gross = F.coalesce(F.col("bt_gross"), F.lit(0).cast(MONEY_TYPE))
    return rows.select(F.col("r_cart_id").alias("redeem_order_id"),
                       F.col("k_voucher_code").alias("redeem_voucher_code"),
                       F.col("s_tkey").alias("used_transaction_id"),
                       F.col("weight").cast("double").alias("total_discount"),
                       _allocated(gross).alias("allocated_sales_before_discount"))
