"""The eight raw tables: read from a folder of Parquet tables or from registered names."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from voucherlens.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """The raw extracts as loaded, one DataFrame per table, text dates unparsed."""

    branch: DataFrame
    voucher_history: DataFrame
    customer_history: DataFrame
    voucher_redemption: DataFrame
    voucher_code: DataFrame
    voucher_sales: DataFrame
    promocode_discount: DataFrame
    bucket_sales: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def raw_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder/name.parquet`` with its declared schema.

    Column pruning and filters reach the Parquet scan; a file whose columns do
    not have the declared types fails on read.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_table_path(folder, name))


def load_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """All eight raw tables of a folder, lazily."""
    return RawTables(**{name: read_raw_table(spark, folder, name) for name in RAW_SCHEMAS})


def register_raw_tables(spark: SparkSession, raw: RawTables) -> None:
    """Register each raw table as a temporary view under its logical name."""
    for name, df in raw.items():
        df.createOrReplaceTempView(name)


def source_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a declared raw table by its logical name, unchanged."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"{name} is not a declared raw table")
    return spark.table(name)


def raw_tables_from_names(spark: SparkSession) -> RawTables:
    """The raw tables as registered under their logical names."""
    return RawTables(**{name: source_scan(spark, name) for name in RAW_SCHEMAS})
