"""Model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.jobs.common import raw
from voucherlens.plans import propensity


def voucher_use_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.use_propensity(raw(spark, folder))
