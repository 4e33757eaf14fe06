"""Audits of the raw extracts: dates, repeated rows, keys that match nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.columns import safe_date, trim_key
from voucherlens.operators.skew import balanced_join
from voucherlens.plans.mart import basket_totals
from voucherlens.schemas import RAW_DATE_COLUMNS
from voucherlens.sources.tables import RawTables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_date_audit(raw: RawTables) -> DataFrame:
    """Per raw date column: rows, NULLs, values that parse as strict ISO, and the rest.

    One aggregate pass per table; tables with two date columns are stacked after
    the aggregate."""
    by_table: dict[str, list[str]] = {}
    for table, column in RAW_DATE_COLUMNS:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        df = getattr(raw, table)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                     F.count_if(safe_date(c).isNotNull()).alias(f"{c}__parsed")]
        counts = df.agg(*aggs)
        for c in columns:
            parts.append(counts.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"{c}__null").cast("long").alias("null_rows"),
                F.col(f"{c}__parsed").cast("long").alias("parsed_rows"),
                (F.col("rows") - F.col(f"{c}__null") - F.col(f"{c}__parsed")).cast("long")
                .alias("failed_rows")))
    return _union(parts)


def duplicate_row_audit(raw: RawTables) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL) and repeated rows.

    Grouping on all columns is combined map-side, so heavily copied rows cost
    little shuffle."""
    parts = []
    for name, df in raw.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                                F.count(F.lit(1)).cast("long").alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(parts)


def orphan_sale_codes(raw: RawTables) -> DataFrame:
    """Voucher sale rows whose code was never issued (exact, case matters)."""
    issued = raw.voucher_code.select(F.col("voucher_code").alias("_issued")).distinct()
    return (balanced_join(raw.voucher_sales, issued, "voucher_code", "_issued", "left_anti")
            .select("transaction_id", "store_code", "ref_no", "voucher_code"))


def unmatched_baskets(raw: RawTables) -> DataFrame:
    """Basket totals whose trimmed id matches the trimmed id of no voucher sale."""
    sale_ids = (raw.voucher_sales.where(F.col("transaction_id").isNotNull())
                .select(trim_key("transaction_id").alias("_sale_key")).distinct())
    totals = basket_totals(raw.bucket_sales)
    return (totals.join(sale_ids, trim_key("transaction_id") == F.col("_sale_key"), "left_anti")
            .select("transaction_id", "bucket_sales_before_discount", "bucket_product_cogs"))


def unknown_store_codes(raw: RawTables) -> DataFrame:
    """Store codes of voucher sales missing from the store list (exact text)."""
    stores = raw.branch.select(F.col("store_code").alias("_known")).distinct()
    used = raw.voucher_sales.groupBy("store_code").agg(F.count(F.lit(1)).alias("sale_rows"))
    return used.join(stores, F.col("store_code") == F.col("_known"), "left_anti")


def unknown_voucher_ids(raw: RawTables) -> DataFrame:
    """Redeemed voucher ids missing from the catalogue."""
    known = raw.voucher_history.select(F.col("voucher_id").alias("_known")).distinct()
    used = (raw.voucher_redemption.where(F.col("voucher_id").isNotNull())
            .groupBy("voucher_id").agg(F.count(F.lit(1)).alias("redemptions")))
    return used.join(known, F.col("voucher_id") == F.col("_known"), "left_anti")


def codes_spent_twice(raw: RawTables) -> DataFrame:
    """Voucher codes that appear on two or more distinct (trimmed) purchases."""
    pairs = (raw.voucher_sales.where(F.col("transaction_id").isNotNull())
             .select("voucher_code", trim_key("transaction_id").alias("_tid")).distinct())
    return (pairs.groupBy("voucher_code").agg(F.count(F.lit(1)).alias("transactions"))
            .where(F.col("transactions") >= 2))


def basket_id_spelling_conflicts(raw: RawTables) -> DataFrame:
    """Trimmed basket ids stored under two or more raw spellings."""
    spellings = (raw.bucket_sales.select("transaction_id").distinct()
                 .where(F.col("transaction_id").isNotNull())
                 .select(trim_key("transaction_id").alias("trimmed_id")))
    return (spellings.groupBy("trimmed_id").agg(F.count(F.lit(1)).alias("spellings"))
            .where(F.col("spellings") >= 2))


def profile_version_counts(raw: RawTables) -> DataFrame:
    """How many members have 1, 2, ... profile versions."""
    per_member = raw.customer_history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"))
    return per_member.groupBy("versions").agg(F.count(F.lit(1)).alias("members"))


def multi_voucher_purchases(raw: RawTables) -> DataFrame:
    """How many purchases (distinct trimmed transaction ids) used 1, 2, 3... distinct codes."""
    pairs = (raw.voucher_sales.where(F.col("transaction_id").isNotNull())
             .select(trim_key("transaction_id").alias("_tid"), "voucher_code").distinct())
    per_purchase = pairs.groupBy("_tid").agg(F.count("voucher_code").alias("vouchers"))
    return per_purchase.groupBy("vouchers").agg(F.count(F.lit(1)).alias("purchases"))


def late_redemption_audit(raw: RawTables) -> DataFrame:
    """Per day of record (date_create, parsed; NULL its own group): redemption
    rows, rows recorded after their payment day, and the longest such delay in
    days. Late rows are what a daily refresh must pick up for past days."""
    rows = raw.voucher_redemption.select(safe_date("payment_date").alias("paid"),
                                         safe_date("date_create").alias("recorded"))
    lag = F.datediff("recorded", "paid")
    late = F.col("recorded") > F.col("paid")
    return rows.groupBy(F.col("recorded").alias("date_create")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"))
