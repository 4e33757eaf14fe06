"""Graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.jobs.common import raw
from voucherlens.plans import gifting


def gifting_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return gifting.gifting_network_components(spark, raw(spark, folder))


def member_gifting_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gifting.member_gifting_summary(spark, raw(spark, folder))
