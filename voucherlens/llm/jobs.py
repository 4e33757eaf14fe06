"""Jobs over a folder of tables, one per operator, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.llm.common import read_table
from voucherlens.llm.decontamination import find_leaks
from voucherlens.llm.fill_in_middle import fill_in_middle, original_text
from voucherlens.llm.language_model import score_texts
from voucherlens.llm.licenses import find_licenses
from voucherlens.llm.minhash import minhash_duplicates
from voucherlens.llm.mixing import mix_sources
from voucherlens.llm.neighbours import nearest_neighbours
from voucherlens.llm.quality import score_quality
from voucherlens.llm.repeats import remove_repeats
from voucherlens.llm.secret_scan import secret_report
from voucherlens.llm.simhash import near_duplicates
from voucherlens.llm.toxicity import score_toxicity


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets."""
    return secret_report(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source has the same weight."""
    return mix_sources(read_table(spark, folder, "documents"), copy_col="copy")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, most_bits=4)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. A fifth of the labels is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    return (score_toxicity(read_table(spark, folder, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    return find_licenses(read_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score. A quarter of the labels is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    return (score_quality(read_table(spark, folder, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    return (remove_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, folder, "documents"), held_out)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, half of them with the suffix first."""
    cut = fill_in_middle(read_table(spark, folder, "documents"), seed=7, rate=100, spm_rate=50)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of those that share 85 percent of their five-word shingles."""
    return minhash_duplicates(read_table(spark, folder, "documents"), shingle=5, percent=85)
