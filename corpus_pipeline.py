"""Prepare documents for training: filter, remove near duplicates and benchmark
leaks, mask secrets, and mix the sources.

Each stage is a function of (spark, docs, folder) over the documents that the
stage before it kept; the folder holds the tables that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.llm.common import read_table
from voucherlens.llm.decontamination import drop_leaks
from voucherlens.llm.mixing import mix_sources
from voucherlens.llm.secret_scan import redact_secrets
from voucherlens.llm.simhash import keep_one_of_each
from voucherlens.llm.toxicity import drop_toxic
from voucherlens.session import stored


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_one_of_each(docs, shingle=4, most_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that all sources weigh the same, in random order."""
    return mix_sources(docs, copy_col="copy")


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
