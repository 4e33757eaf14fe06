"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from voucherlens.plans.staging import Staged, stage
from voucherlens.sources.tables import RawTables, load_raw_tables


def raw(spark: SparkSession, folder: str) -> RawTables:
    return load_raw_tables(spark, folder)


def staged(spark: SparkSession, folder: str) -> Staged:
    return stage(load_raw_tables(spark, folder))
