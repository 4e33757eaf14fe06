"""The daily refresh: load, build the fact once, check it, publish only if it passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from voucherlens.operators.checks import SUMMARY_SCHEMA
from voucherlens.plans.checks import run_checks
from voucherlens.plans.mart import build_fact
from voucherlens.plans.staging import Staged, stage
from voucherlens.session import scratch_path
from voucherlens.sources.load import load_extracts
from voucherlens.sources.report import write_report
from voucherlens.sources.versions import remove_own_folder
from voucherlens.sources.tables import RawTables
from voucherlens.sources.views import FACT_VIEW, publish_stored_view

OUTCOME_SCHEMA = StructType([
    StructField("stage", StringType(), False),
    StructField("item", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows", LongType(), True),
    StructField("reason", StringType(), True),
])


def validated_refresh(spark: SparkSession, raw: RawTables, report_root: str) -> DataFrame:
    """Stage the raw tables, build the fact, run the four checks on the built rows,
    and publish the report only when every check passes.

    The fact is written once to a new folder under the shared checkpoint folder;
    the checks and the export both read that written copy, so the published rows
    are exactly the checked rows, and a lost executor only recomputes its own
    tasks. The check report (four rows) is returned; the written copy of the
    fact, made by this call, is removed before returning.
    """
    st = stage(raw)
    fact_path = scratch_path(spark, "refresh-fact")
    build_fact(st).write.mode("errorifexists").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    try:
        report = [tuple(r) for r in run_checks(spark, fact, st.stg_voucher_sales).collect()]
        if all(passed for _, _, _, passed in report):
            write_report(spark, fact, report_root)
    finally:
        remove_own_folder(spark, fact_path)
    return spark.createDataFrame(report, SUMMARY_SCHEMA)


def extracts_to_report(spark: SparkSession, source_folder: str, location_root: str, report_root: str,
                       database: str | None = None, allow_stale: bool = False) -> DataFrame:
    """The whole daily run: load the extract files, build and check the fact, publish
    the report, and tell what happened.

    Returns (stage, item, status, rows, reason), one row per outcome: ``ingest`` for
    each table, ``check`` for each data check with its failures, and ``publish``. The
    staged models and the fact are published as views that later sessions can read;
    the fact is built from the staged models as stored, so dates are parsed once.

    The previous report stays if a check fails, or if an extract is missing or cannot
    be read; then nothing is built. With ``allow_stale`` the run goes on with the
    previous rows of such a table, provided that it has any.
    """
    def named(table: str) -> str:
        return f"{database}.{table}" if database else table

    def has_rows(table: str) -> bool:
        return spark.catalog.tableExists(named(table)) and not spark.table(named(table)).isEmpty()

    loads = load_extracts(spark, source_folder, location_root, database=database)
    outcomes = [("ingest", *load) for load in loads]
    stale = [table for table, status, _, _ in loads if status != "loaded"]
    lacking = [table for table in stale if not (allow_stale and has_rows(table))]
    if lacking:
        outcomes.append(("publish", "report", "kept", None, f"not loaded: {', '.join(lacking)}"))
        return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)

    raw = RawTables(**{table: spark.table(named(table)) for table, *_ in loads})
    models = Staged(**{name: publish_stored_view(spark, name, df, location_root, database)
                       for name, df in stage(raw).items()})
    fact = publish_stored_view(spark, FACT_VIEW, build_fact(models), location_root, database)
    failed = []
    for name, column, failures, passed in run_checks(spark, fact, models.stg_voucher_sales).collect():
        outcomes.append(("check", f"{name}.{column}", "passed" if passed else "failed", failures,
                         None if passed else f"{failures} rows or values fail"))
        if not passed:
            failed.append(f"{name}.{column}")
    if failed:
        outcomes.append(("publish", "report", "kept", None, f"failed checks: {', '.join(failed)}"))
    else:
        write_report(spark, fact, report_root)
        outcomes.append(("publish", "report", "published", fact.count(), None))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
