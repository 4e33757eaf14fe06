"""A sink for complete-mode aggregates: each micro-batch writes the full result as
a new snapshot folder; readers take the newest committed one.

A batch replayed after a stop writes another folder for the same batch id with
the same rows, so no result is counted twice and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voucherlens.sources.versions import latest_version_path

PREFIX = "snapshot-"


def snapshot_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{sink.rstrip('/')}/{PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(path)
    return write


def latest_snapshot(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The newest committed snapshot, or an empty frame before the first batch."""
    path = latest_version_path(spark, sink, PREFIX)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
