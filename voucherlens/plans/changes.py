"""What changed between two reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.functions.columns import USED
from voucherlens.plans.mart import FACT_COLUMNS
from voucherlens.sources.report import committed_versions, report_rows


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per redemption key whose fact rows differ between two reports: its rows,
    used vouchers and allocated net sales in either.

    The reports are compared as they are, with all columns and repeated rows; NULL
    equals NULL, and the order of rows doesn't matter. Rows without a key count as one
    redemption. Equal rows are counted first, in both reports at once, so that neither
    has to be joined to the other."""
    sides = [df.select(*FACT_COLUMNS, F.lit(b).alias("_before"), F.lit(1 - b).alias("_after"))
             for df, b in ((before, 1), (after, 0))]
    rows = (sides[0].unionByName(sides[1]).groupBy(*FACT_COLUMNS)
            .agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after")))
    used = (F.col("voucher_status") == USED).cast("long")
    net = F.coalesce(F.col("allocated_sales_after_discount").cast("decimal(20,2)"), F.lit(0))
    sums = []
    for side in ("before", "after"):
        n = F.col(f"_{side}")
        sums += [F.sum(n).alias(f"rows_{side}"), F.sum(n * used).alias(f"used_{side}"),
                 F.sum(n * net).cast("double").alias(f"net_{side}")]
    return (rows.groupBy("redeem_order_id")
            .agg(*sums, F.bool_or(F.col("_before") != F.col("_after")).alias("_differs")).where("_differs")
            .select("redeem_order_id", "rows_before", "rows_after", "used_before", "used_after",
                    "net_before", "net_after"))


def published_changes(spark: SparkSession, report_root: str) -> DataFrame | None:
    """``report_changes`` from the last but one published report to the current one; None
    as long as there are fewer than two. Reports hold text, in which a blank is a NULL."""
    versions = committed_versions(spark, report_root)[-2:]
    if len(versions) < 2:
        return None

    def rows(version: str) -> DataFrame:
        text = report_rows(spark, list(FACT_COLUMNS), f"{report_root.rstrip('/')}/{version}")
        cells = text.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FACT_COLUMNS])
        return cells.withColumn("redeem_order_id", F.col("redeem_order_id").cast("bigint"))

    return report_changes(rows(versions[0]), rows(versions[1]))
