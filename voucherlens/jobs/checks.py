"""Data-check jobs over the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.jobs.common import staged
from voucherlens.plans import checks
from voucherlens.plans.mart import build_fact
from voucherlens.session import ensure_checkpoint_dir


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_null_failures(build_fact(staged(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_failures(build_fact(staged(spark, folder)))


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose trimmed sale id is not an exact staged sale id.

    The fact is checkpointed first: the check reads it twice (to find hot ids,
    then for the anti-join)."""
    st = staged(spark, folder)
    ensure_checkpoint_dir(spark)
    fact = build_fact(st).checkpoint(eager=True)
    return checks.relationship_failures(fact, st.stg_voucher_sales)


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The four checks over one materialisation of the fact.

    The fact is checkpointed to the shared checkpoint folder, so the four
    checks read the same rows and the joins run once."""
    st = staged(spark, folder)
    ensure_checkpoint_dir(spark)
    fact = build_fact(st).checkpoint(eager=True)
    return checks.run_checks(spark, fact, st.stg_voucher_sales)
