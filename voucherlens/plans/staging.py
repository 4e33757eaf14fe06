"""Staging models: one projection per raw table, with text dates parsed strictly.

Staging never filters, trims, re-cases or de-duplicates; repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.columns import ISO, safe_date
from voucherlens.sources.tables import RawTables

STAGED_NAMES = ("stg_branch", "stg_bucket_sales", "stg_customer", "stg_promocode_discount",
                "stg_voucher", "stg_voucher_history", "stg_voucher_redemption",
                "stg_voucher_sales")

# Staged table -> raw table it is built from.
STAGED_SOURCE = {
    "stg_branch": "branch",
    "stg_bucket_sales": "bucket_sales",
    "stg_customer": "customer_history",
    "stg_promocode_discount": "promocode_discount",
    "stg_voucher": "voucher_code",
    "stg_voucher_history": "voucher_history",
    "stg_voucher_redemption": "voucher_redemption",
    "stg_voucher_sales": "voucher_sales",
}


def stg_branch(branch: DataFrame) -> DataFrame:
    return branch.select("store_code", "brand", "store_name", "store_type")


def stg_bucket_sales(bucket_sales: DataFrame) -> DataFrame:
    return bucket_sales.select("transaction_id", "sales_before_discount", "product_cogs")


def stg_customer(customer_history: DataFrame) -> DataFrame:
    return customer_history.select(
        "customer_history_id", "customer_id", "account_status", "consent",
        safe_date("consent_date").alias("consent_date"))


def stg_promocode_discount(promocode_discount: DataFrame) -> DataFrame:
    return promocode_discount.select("store_code", "ref_no", "promotion_code_discount")


def stg_voucher(voucher_code: DataFrame) -> DataFrame:
    """Issued codes, read from the loaded ``voucher_code`` table."""
    return voucher_code.select("cart_id", "voucher_code",
                               safe_date("voucher_use_date").alias("voucher_use_date"))


def stg_voucher_history(voucher_history: DataFrame) -> DataFrame:
    return voucher_history.select("voucher_id", "voucher_name", "promotion_name_en")


def stg_voucher_redemption(voucher_redemption: DataFrame) -> DataFrame:
    return voucher_redemption.select(
        safe_date("payment_date").alias("payment_date"), "cart_id", "customer_number",
        "customer_id", "voucher_id", "point_cost", safe_date("date_create").alias("date_create"))


def stg_voucher_sales(voucher_sales: DataFrame,
                      date_layouts: Iterable[tuple[str, str]] = (ISO,), keep: Iterable[str] = ()) -> DataFrame:
    """Voucher uses. Sale dates are ISO only by default, so M/d/yyyy text gives
    NULL; pass ``(ISO, MONTH_DAY_YEAR)`` to accept both. ``keep`` names columns that
    were added to the raw table and are carried along."""
    return voucher_sales.select(
        "transaction_id", "customer_id",
        safe_date("transaction_date", tuple(date_layouts)).alias("transaction_date"),
        "store_code", "ref_no", "sales_after_discount", "qty", "voucher_code",
        "voucher_discount", *keep)


@dataclass(frozen=True)
class Staged:
    """The eight staged models."""

    stg_branch: DataFrame
    stg_bucket_sales: DataFrame
    stg_customer: DataFrame
    stg_promocode_discount: DataFrame
    stg_voucher: DataFrame
    stg_voucher_history: DataFrame
    stg_voucher_redemption: DataFrame
    stg_voucher_sales: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def stage(raw: RawTables, sale_date_layouts: Iterable[tuple[str, str]] = (ISO,)) -> Staged:
    """Build all eight staged models from the raw tables (lazily)."""
    return Staged(
        stg_branch=stg_branch(raw.branch),
        stg_bucket_sales=stg_bucket_sales(raw.bucket_sales),
        stg_customer=stg_customer(raw.customer_history),
        stg_promocode_discount=stg_promocode_discount(raw.promocode_discount),
        stg_voucher=stg_voucher(raw.voucher_code),
        stg_voucher_history=stg_voucher_history(raw.voucher_history),
        stg_voucher_redemption=stg_voucher_redemption(raw.voucher_redemption),
        stg_voucher_sales=stg_voucher_sales(raw.voucher_sales, sale_date_layouts),
    )


def publish_staged(staged: Staged) -> None:
    """Make each staged model readable by its name (a temporary view)."""
    for name, df in staged.items():
        df.createOrReplaceTempView(name)


def staged_row_counts(staged: Staged) -> DataFrame:
    """(table_name, row_count) for each staged model, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
             for name, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
