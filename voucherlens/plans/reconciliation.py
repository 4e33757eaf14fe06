"""Allocated sales against the stores' own receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.columns import ISO, MONTH_DAY_YEAR
from voucherlens.plans.mart import MONEY_TYPE, exact_allocated_net, fact_rows
from voucherlens.plans.staging import stage
from voucherlens.session import stored
from voucherlens.sources.tables import RawTables


def store_daily_allocation_reconciliation(raw: RawTables) -> DataFrame:
    """Per store and day: the voucher receipts' net sales, and what the fact allocates of
    them.

    ``gap`` is 0 where allocation keeps to the receipts. It isn't where a purchase id is
    shared by receipts, whose vouchers then split one total; ``cross_store_rows`` counts
    the fact rows of such ids that stand on receipts of several stores. Receipts without
    any allocation (no redemption, or no discount to go by) are told apart in
    ``unallocated_net``. A receipt is a store code and receipt number as in the sales; its
    day is the earliest of its rows."""
    st = stage(raw, (ISO, MONTH_DAY_YEAR))
    receipts = st.stg_voucher_sales.groupBy("store_code", "ref_no").agg(
        F.max("sales_after_discount").alias("net"), F.min("transaction_date").alias("sale_date"))

    # Few rows are left once those of a receipt and purchase id are added up.
    net = exact_allocated_net()
    allocated = stored(fact_rows(st, with_profiles=False).where(F.col("s_voucher_code").isNotNull())
                       .groupBy("s_store_code", "s_ref_no", "s_transaction_id")
                       .agg(F.count(F.lit(1)).alias("rows"), F.count(net).alias("parts"), F.sum(net).alias("allocated")),
                       "receipt-allocations")
    store = F.coalesce("s_store_code", F.lit(""))
    leaking = (allocated.groupBy(F.col("s_transaction_id").alias("_tid"))
               .agg(F.min(store).alias("_low"), F.max(store).alias("_high"))
               .where(F.col("_low") != F.col("_high")).select("_tid", F.lit(True).alias("_leaks")))
    per_receipt = (allocated.join(leaking, F.col("s_transaction_id").eqNullSafe(F.col("_tid")), "left")
                   .groupBy("s_store_code", "s_ref_no")
                   .agg(F.sum("parts").alias("parts"), F.sum("allocated").alias("allocated"),
                        F.sum(F.when(F.col("_leaks"), F.col("rows"))).alias("cross_rows")))

    same = (F.col("store_code").eqNullSafe(F.col("s_store_code")) & F.col("ref_no").eqNullSafe(F.col("s_ref_no")))
    unallocated = F.when(F.coalesce("parts", F.lit(0)) == 0, F.col("net"))
    out = (receipts.join(per_receipt, same, "left").groupBy("store_code", "sale_date")
           .agg(F.count(F.lit(1)).alias("receipts"),
                *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(name) for name, c, t in (
                    ("receipt_net", F.col("net"), MONEY_TYPE), ("unallocated_net", unallocated, MONEY_TYPE),
                    ("allocated", F.col("allocated"), "decimal(34,12)"), ("cross_store_rows", F.col("cross_rows"), "long"))]))
    gap = F.col("allocated") - (F.col("receipt_net") - F.col("unallocated_net"))
    return out.select("store_code", "sale_date", "receipts", "receipt_net", "unallocated_net",
                      F.col("allocated").cast("double").alias("allocated_net"),
                      F.round(gap, 4).cast("double").alias("gap"), "cross_store_rows")
