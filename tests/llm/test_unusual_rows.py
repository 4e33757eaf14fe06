"""Ties, ids that are missing or shared, short benchmark items and clashing columns; and the
stages of the corpus pipeline together. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voucherlens.llm.decontamination import drop_leaks, find_leaks
from voucherlens.llm.mixing import mix_sources
from voucherlens.llm.neighbours import nearest_neighbours
from voucherlens.llm.toxicity import drop_toxic, score_toxicity

SYLLABLES = ("ra", "so", "mi", "lu", "ke", "ton", "vi", "sam", "dor", "pel")
WORDS = [f"{a}{b}{c}" for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_equally_near_vectors_go_by_id(spark):
    rows = [(i, [0.1 * (i + 1), 0.3 * (i + 1), 0.7 * (i + 1)]) for i in range(41)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest_neighbours(table.where("vec_id = 0"), table).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


@pytest.fixture(scope="module")
def labelled():
    """A third of the texts hold a made-up toxic word, some two of them. No other words tell
    anything, so very many examples are equally near."""
    rng = random.Random(6)
    return [(i, ("vilex " if i % 3 == 0 else "") + prose(rng, 9) + (" gromph" if i % 6 == 0 else ""))
            for i in range(400)]


def toxic(text):
    return int("vilex" in text)


def test_toxicity_does_not_depend_on_ids(spark, labelled):
    rng, scores = random.Random(7), []
    for numbers in (list(range(400)), rng.sample(range(10_000), 400)):
        rows = [(numbers[i], t, toxic(t) if i % 11 else 1 - toxic(t)) for i, t in labelled]
        df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        got = {r.doc_id: r.score for r in score_toxicity(df.drop("toxic"), df.drop("text").where("toxic is not null")).collect()}
        scores.append([got[numbers[i]] for i, _ in labelled])
    assert scores[0] == scores[1] and len(set(scores[0])) > 2


def test_rows_are_judged_by_their_own_text(spark, labelled):
    labels = spark.createDataFrame([(i, toxic(t)) for i, t in labelled], "doc_id long, toxic int")
    rows = [*labelled, (None, "vilex " + labelled[1][1]), (None, "ran sot milo"), (1000, "vilex milo"), (1000, "sot ran luvi")]
    kept = drop_toxic(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted((r for r in rows if not toxic(r[1])), key=repr)

    rng = random.Random(8)
    item = prose(rng, 20)
    texts = [(i, prose(rng, 60)) for i in range(60)]
    leaks = [(None, f"see {item} end"), (5, f"{item} again")]
    docs = spark.createDataFrame([*texts, *leaks, (None, "Milo is a name")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Milo"), (3, None)], "item_id long, text string")
    assert {r.item_id for r in find_leaks(docs, benchmark).collect()} == {1}
    assert drop_leaks(docs, benchmark).count() == 61


def test_mixing_keeps_a_column_named_like_its_own(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"),
                                  F.lit("mine").alias("copy"))
    mixed = mix_sources(docs, copy_col="copy")
    assert mixed.columns == [*docs.columns, "copy_"] and {r["copy"] for r in mixed.collect()} == {"mine"}


def test_whole_pipeline(spark, scratch, labelled):
    rng = random.Random(9)
    item, copied = prose(rng, 20), prose(rng, 80)
    clean = [(1000 + i, prose(rng, 70)) for i in range(40)]
    rows = [*labelled, *clean, (2000, copied), (2001, copied), (2002, f"{prose(rng, 30)} {item}"),
            (None, f"vilex {prose(rng, 3)}"), (2003, f"{prose(rng, 50)} password=hunter2024"), (2004, None)]
    docs = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}") for i, t in rows],
                                 "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, toxic(t), 1) for i, t in labelled], "doc_id long, toxic int, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "near_duplicates", "decontamination", "secrets", "mixing"]
    before_mixing = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before_mixing = stage(spark, before_mixing, scratch)
    assert before_mixing.columns == docs.columns
    kept = {r.doc_id: r.text for r in before_mixing.collect()}
    assert {i for i, _ in clean} | {2000, 2003} <= set(kept) and not {2001, 2002, None} & set(kept)
    assert not any(toxic(t or "") for t in kept.values())
    assert kept[2003].endswith("[secret]")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == [*docs.columns, "copy"] and {r.doc_id for r in mixed.collect()} <= set(kept)
