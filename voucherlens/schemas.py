"""Declared types of the eight raw extracts, in extract column order.

Dates arrive as text and are parsed in staging. Money is DECIMAL(18,4) so sums do
not depend on row order.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, LongType, StringType, StructField,
                               StructType)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRANCH = _schema(("store_code", StringType()), ("brand", StringType()),
                 ("store_name", StringType()), ("store_type", StringType()))

VOUCHER_HISTORY = _schema(("voucher_id", LongType()), ("voucher_name", StringType()),
                          ("promotion_name_en", StringType()))

CUSTOMER_HISTORY = _schema(("customer_history_id", LongType()), ("customer_id", LongType()),
                           ("account_status", StringType()), ("consent", StringType()),
                           ("consent_date", StringType()))

VOUCHER_REDEMPTION = _schema(("payment_date", StringType()), ("cart_id", LongType()),
                             ("customer_number", LongType()), ("customer_id", LongType()),
                             ("voucher_id", LongType()), ("point_cost", LongType()),
                             ("date_create", StringType()))

VOUCHER_CODE = _schema(("cart_id", LongType()), ("voucher_code", StringType()),
                       ("voucher_use_date", StringType()))

VOUCHER_SALES = _schema(("transaction_id", StringType()), ("customer_id", LongType()),
                        ("transaction_date", StringType()), ("store_code", StringType()),
                        ("ref_no", LongType()), ("sales_after_discount", MONEY),
                        ("qty", LongType()), ("voucher_code", StringType()),
                        ("voucher_discount", MONEY))

PROMOCODE_DISCOUNT = _schema(("store_code", StringType()), ("ref_no", LongType()),
                             ("promotion_code_discount", MONEY))

BUCKET_SALES = _schema(("transaction_id", StringType()), ("sales_before_discount", MONEY),
                       ("product_cogs", MONEY))

# Raw table name -> declared schema. The issued-code extract is loaded as
# voucher_code and staging reads it under that name.
RAW_SCHEMAS: dict[str, StructType] = {
    "branch": BRANCH,
    "voucher_history": VOUCHER_HISTORY,
    "customer_history": CUSTOMER_HISTORY,
    "voucher_redemption": VOUCHER_REDEMPTION,
    "voucher_code": VOUCHER_CODE,
    "voucher_sales": VOUCHER_SALES,
    "promocode_discount": PROMOCODE_DISCOUNT,
    "bucket_sales": BUCKET_SALES,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Extract file name -> raw table it loads into.
MANIFEST: dict[str, str] = {f"{name}.csv": name for name in RAW_TABLES}

# Raw date columns, parsed to DATE by staging.
RAW_DATE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customer_history", "consent_date"),
    ("voucher_redemption", "payment_date"),
    ("voucher_redemption", "date_create"),
    ("voucher_code", "voucher_use_date"),
    ("voucher_sales", "transaction_date"),
)
