"""A table stored in parts, of which a refresh writes only those that change.

Under the table's folder, each write adds one ``rows-`` folder with the parts it wrote
and then one small ``parts-`` folder that lists where every part lies now. The newest
complete list is the table, so all changed parts appear at once and a stopped write
changes nothing. Folders of earlier writes stay in place; two writers at a time are not
supported, as the later list would leave out the other's parts.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from voucherlens.sources.versions import latest_version_path

LIST_PREFIX = "parts-"
PART = "part"

#: Parts that are written side by side.
WRITES_AT_ONCE = 4


@dataclass(frozen=True)
class Parts:
    """The table as one write left it: its columns and the folder of each part."""

    schema: StructType
    folders: dict[str, str]

    def read(self, spark: SparkSession, names: Collection[str] | None = None) -> DataFrame:
        """The rows of the named parts, or of all."""
        paths = [path for name, path in self.folders.items() if names is None or name in names]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


def current_parts(spark: SparkSession, root: str) -> Parts | None:
    """The table under ``root``, or None if nothing has been written there."""
    path = latest_version_path(spark, root, LIST_PREFIX)
    if path is None:
        return None
    listed = spark.read.parquet(path).first()
    return Parts(StructType.fromJson(json.loads(listed.schema)), dict(listed.folders))


def write_parts(spark: SparkSession, rows: DataFrame, part: Column, root: str) -> Parts:
    """Write ``rows``, each to the part that the text ``part`` names (never NULL), and make
    them the table.

    Large parts are spread over several tasks and files, small ones have one each."""
    version = _new_version()
    (rows.withColumn(PART, part).hint("rebalance", PART)
     .write.mode("errorifexists").option("compression", "zstd").partitionBy(PART)
     .parquet(_rows_folder(root, version)))
    return _list_parts(spark, rows.schema, root, version, {})


def replace_parts(spark: SparkSession, parts: Mapping[str, DataFrame], root: str, kept: dict[str, str]) -> Parts:
    """Write the rows of each named part, and make them the table together with the ``kept``
    parts of earlier writes, which must be others. A part without rows is left out.

    Each part is written as its rows come, so none is shuffled or sorted on the way."""
    both = parts.keys() & kept.keys()
    if both:
        raise ValueError(f"parts written and kept: {', '.join(sorted(both))}")
    version = _new_version()

    def write(part: tuple[str, DataFrame]) -> StructType:
        name, rows = part
        (rows.write.mode("errorifexists").option("compression", "zstd")
         .parquet(f"{_rows_folder(root, version)}/{PART}={name}"))
        return rows.schema

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        schemas = list(pool.map(write, parts.items()))
    return _list_parts(spark, schemas[0], root, version, kept)


def _new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def _rows_folder(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/rows-{version}"


def _list_parts(spark: SparkSession, columns: StructType, root: str, version: str, kept: dict[str, str]) -> Parts:
    """Make the parts that this version wrote the table, together with the ``kept`` ones."""
    folder = _rows_folder(root, version)
    # Files hold nullable columns, whatever the plan knew about them.
    schema = StructType([StructField(f.name, f.dataType, True) for f in columns])
    written = (spark.read.schema(StructType([*schema, StructField(PART, StringType())]))
               .parquet(folder).select(PART).distinct().collect())
    parts = Parts(schema, {**kept, **{r[PART]: f"{folder}/{PART}={r[PART]}" for r in written}})
    (spark.createDataFrame([(schema.json(), parts.folders)], "schema string, folders map<string,string>")
     .coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{LIST_PREFIX}{version}"))
    return parts
