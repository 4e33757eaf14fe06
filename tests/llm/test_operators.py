"""The text and vector operators against plain versions, on small made-up rows with
NULLs, empty texts, repeated rows, rows without an id and clashing column names."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from voucherlens.llm import decontamination, repeats, simhash
from voucherlens.llm.common import in_pieces
from voucherlens.llm.decontamination import common_words, find_leaks, latent_words
from voucherlens.llm.language_model import EliasFano, score_texts
from voucherlens.llm.licenses import find_licenses
from voucherlens.llm.mixing import mix_sources
from voucherlens.llm.neighbours import nearest_neighbours, perturbations
from voucherlens.llm.quality import BoostedTrees, score_quality
from voucherlens.llm.repeats import remove_repeats
from voucherlens.llm.secret_scan import redact_secrets, secret_report, trigram_query
from voucherlens.llm.simhash import keep_one_of_each, near_duplicates
from voucherlens.llm.toxicity import BlockMaxIndex, score_toxicity, telling_terms

SCHEMA = "doc_id long, text string, source string, spans string, row long, id string"
WORDS = [f"{a}{b}{c}" for a in ("ba", "ké", "lo", "mi") for b in ("ra", "su", "to") for c in ("n", "x", "ll")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    long = prose(rng, 60)
    rows = [(i, prose(rng, rng.randrange(1, 80)), f"s{i % 3}") for i in range(20)]
    rows += [(20, long, "s0"), (21, long, "s0"), (22, "intro " + long + " end", None), (23, None, "s1"),
             (24, "", "s1"), (25, " \t\n", "s2"), (25, " \t\n", "s2"), (None, "no id here", "s2"),
             (26, "a" * 400, "s0")]
    return [(i, t, s, "clash", 1, "x") for i, t, s in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_trigram_queries_hold_for_matches():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("x?abcd+") == [[{"abc"}, {"xab", "abc"}]]
    assert trigram_query("(?i:Pass|Key)=") == [[{"ey=", "key"}, {"ass", "pas", "ss="}]]


def test_secrets(spark, docs, empty):
    # Made-up credentials for this test.
    rows = [(1, 'é Api_Key = "abc123" then token: x and PASSWORD=hunter22', "s", "c", 1, "x"),
            (2, "AKIA" + "Z9" * 8 + " " + "0f" * 12, "s", "c", 1, "x"), (3, None, "s", "c", 1, "x")]
    found = {r.doc_id: r for r in secret_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].spans == "assign:2:19,assign:39:56"
    assert found[2].spans == "access:0:20,hex:21:45" and (found[2].n_access, found[2].n_hex) == (1, 1)
    assert found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked == {1: 'é [secret]" then token: x and [secret]', 2: "[secret] [secret]", 3: None}
    clean = docs.where(~F.col("doc_id").eqNullSafe(26))  # that one is a long run of "a", a hexadecimal digit
    assert redact_secrets(clean).exceptAll(clean).isEmpty() and secret_report(empty).isEmpty()


def test_mixing_reaches_the_weights(spark, empty):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                    F.when(F.col("id") < 5000, "big").alias("source"))
    mixed = mix_sources(rows, {"big": 1, None: 3}, total=8000, copy_col="copy")
    sizes = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(sizes["big"] - 2000) < 200 and abs(sizes[None] - 6000) < 350
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    assert mix_sources(empty).isEmpty()


def test_near_duplicates(texts, docs, empty):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r[0], fingerprint(r[1])) for r in texts}
    group = {i: i for i, _ in prints if i is not None}
    for _ in group:
        for i, a in prints:
            for j, b in prints:
                if None not in (i, j) and (a ^ b).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    found = near_duplicates(docs).collect()
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in found} == prints and len(found) == len(texts)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    kept = [r.doc_id for r in keep_one_of_each(docs).collect()]
    assert 20 in kept and 21 not in kept and None in kept
    assert near_duplicates(empty).isEmpty()


def test_parts_of_a_large_file_leave_no_pair_out(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Each two differ in one bit of four blocks, so that they meet in a single file.
    one = rng.integers(0, 2 ** 63, 200)
    other = one ^ sum(1 << bit for bit in (0, 10, 21, 32))
    prints = spark.createDataFrame([(2 * i + j, int(x)) for i, two in enumerate(zip(one, other))
                                    for j, x in enumerate(two)], "node long, fingerprint long")
    plain = type(prints).repartition

    def mixed(batches):
        order = np.random.default_rng(4)
        for b in batches:
            yield b.take(pa.array(order.permutation(b.num_rows)))

    # Rows of a shuffle arrive in any order, another one for each part.
    monkeypatch.setattr(type(prints), "repartition",
                        lambda self, *by: plain(self, *by).mapInArrow(mixed, self.schema))
    monkeypatch.setattr(simhash, "FILE_PART", 1)
    found = {(min(r), max(r)) for r in simhash.linked_pairs(prints).collect()}
    assert found == {(2 * i, 2 * i + 1) for i in range(200)}


def without_repeats(texts: set[tuple[int, str]]) -> dict[int, bytes]:
    seen, expected = set(), {}
    for i, text in sorted(texts):
        raw = text.encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        expected[i] = bytes(c for c, g in zip(raw, gone) if not g)
    return expected


def test_repeats_are_removed_as_by_hand(texts, docs, empty):
    expected = without_repeats({(r[0], r[1] or "") for r in texts if r[0] is not None})
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect() if r.doc_id is not None}
    assert found == expected and found[21] == b"" and len(found[26]) < 400
    assert remove_repeats(empty).isEmpty()


def test_long_texts_have_the_same_anchors_in_pieces(monkeypatch):
    rng = random.Random(8)
    long = prose(rng, 900)
    batch = pa.record_batch([pa.array([1, 2, 3, 4]), pa.array([long, "short", long[:700] * 3, "a" * 5000])], ["id", "text"])
    whole = repeats._anchors_of(batch)
    for size in (170, 1000, 4097):
        monkeypatch.setattr(repeats, "CHUNK", size)
        pieces = repeats._anchors_of(batch)
        assert np.array_equal(np.sort(whole, order=["id", "at"]), np.sort(pieces, order=["id", "at"]))


def test_rows_without_id_are_documents_of_their_own(spark):
    rng = random.Random(9)
    twice, other = prose(rng, 40), prose(rng, 50)
    rows = [(None, twice + twice), (None, other), (None, "x" + prose(rng, 30)), (5, other)]
    got = remove_repeats(spark.createDataFrame([(i, t, "s", "c", 1, "x") for i, t in rows], SCHEMA)).collect()
    removed = {bytes(r.kept).decode(errors="replace")[:20]: r.n_removed for r in got if r.doc_id is None}
    assert removed[other[:20]] == 0 and removed[twice[:20]] == len(twice.encode())
    assert next(r for r in got if r.doc_id == 5).n_removed == len(other.encode())


def test_passage_of_many_texts_does_not_go_to_one_task(spark, monkeypatch):
    rng = random.Random(5)
    passage = prose(rng, 50)
    rows = [(i, f"{prose(rng, 30)} {passage if i % 3 else passage[:150]} {prose(rng, 30)}") for i in range(60)]
    rows += [(60, rows[7][1]), (61, passage + passage), (61, passage + passage)]
    compare = repeats._compare_edges

    def limited(table):
        assert max(Counter(table.column("hash").to_pylist()).values()) <= 20
        return compare(table)

    monkeypatch.setattr(repeats, "_compare_edges", limited)
    monkeypatch.setattr(repeats, "FREQUENT", 20, raising=False)
    monkeypatch.setattr(repeats, "SAMPLED", 1, raising=False)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == without_repeats(set(rows))


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(1)
    for most in (50, 5_000_000):
        values = np.unique(rng.integers(0, most, 400))
        coded = EliasFano(*EliasFano.encoded(values), len(values))
        assert (coded.at(np.arange(len(values))) == values).all()
        wanted = np.concatenate([values, rng.integers(0, 2 * most, 400)])
        place = {v: i for i, v in enumerate(values.tolist())}
        assert coded.find(wanted).tolist() == [place.get(v, -1) for v in wanted.tolist()]


def test_language_model(texts, docs, empty):
    held_out = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    tokens = [(r[0], r[0] is not None and r[0] % 3 == 0, (r[1] or "").encode().lower().split() + [b""])
              for r in texts]
    counts = Counter(t for _, out, words in tokens if not out for t in words)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((str(i), out, len(w), sum(counts[t] > 0 for t in w), total, round(
        sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in w), 6)) for i, out, w in tokens)
    found = score_texts(docs, held_out).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert score_texts(empty, held_out).isEmpty()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    rows = [(i, (centres[i % 20] + 0.3 * rng.standard_normal(16)).tolist()) for i in range(600)]
    rows += [(600, rows[0][1]), (601, rows[0][1]), (602, None), (603, [0.0] * 16), (604, [float("nan")] * 16),
             (605, [None] + [1.0] * 15), (606, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array([r[1] for r in rows[:602]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = nearest_neighbours(table.where("vec_id % 50 = 0"), table).collect()
    hits = 0
    for q in range(0, 601, 50):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        own = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        hits += len(set(own) & set(np.lexsort((np.arange(602), -cosine))[:5].tolist()))
        assert len(own) == 5
    assert hits >= 0.9 * 5 * 13
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0][:2] == [600, 601]
    assert perturbations(3, 99)[:2] == [(), (0,)] and len(perturbations(3, 99)) == 27


def test_licenses(spark, docs, empty):
    rows = [(1, "See GNU General-Public License, and the MIT license; cc by. mit  LICENSE", "s", "c", 1, "x"),
            (2, "license mit by cc general gnu", "s", "c", 1, "x"),
            (3, "Permission is granted, free of charge, to any person obtaining a copy of this software and its "
                "associated documentation files", "s", "c", 1, "x")]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (4, 1, 11, "cc-by,gpl,mit")
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels) == (6, 0, None, "")
    assert (found[3].base_labels, found[3].labels) == ("", "mit") and 0.8 <= found[3].score < 1
    assert find_licenses(docs).where("n_base > 0").isEmpty() and find_licenses(empty).isEmpty()


def test_leaks(spark, docs, empty):
    rng = random.Random(8)
    items = [(i, " ".join(f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(25))) for i in range(12)]
    reworded = items[4][1].split()
    reworded[3:9:2] = ["other", "words", "here"]
    rows = docs.unionByName(spark.createDataFrame([
        (100, prose(rng, 90) + " " + items[3][1].upper().replace("É", "é") + ". " + prose(rng, 40), "s", "c", 1, "x"),
        (101, prose(rng, 10) + " " + " ".join(reworded), "s", "c", 1, "x")], SCHEMA))
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), items[0]], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(rows, benchmark).collect()} == {(100, 3), (101, 4)}
    assert find_leaks(empty, benchmark).isEmpty() and find_leaks(docs, benchmark.limit(0)).isEmpty()
    assert common_words(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 3, 1, 2, 4])) == 3


def test_leaks_are_searched_with_dimensions_of_all_passages(spark, monkeypatch):
    fitted = []

    def fit(coded, *rest):
        fitted.append(coded.count())
        return latent_words(coded, *rest)

    monkeypatch.setattr(decontamination, "latent_words", fit)
    docs = spark.range(60_000).selectExpr("id AS doc_id", "replace('a# b# c# d# e#', '#', id % 900) AS text")
    benchmark = spark.createDataFrame([(1, "a17 b17 c17 d17 e17")], "item_id long, text string")
    assert find_leaks(docs, benchmark).count() == 67
    assert fitted == [60_000]


def test_latent_dimensions_are_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(3)
    kind = np.dtype(np.uint8)
    texts = [rng.integers(0, 9, n).astype(kind) for n in (0, 5, 32, 33, 200, 5000)]
    idf = np.array([0, *rng.random(8) + 0.5])
    coded = spark.createDataFrame([(t.tobytes(),) for t in texts], "codes binary").repartition(3)
    found = latent_words(coded, [texts[1]], idf, kind, 2.0, rounds=1)
    steps = [t[a:a + 32] for t in texts for a in range(0, len(t), 32)]
    counts = np.array([np.bincount(s, minlength=9) for s in steps]) * idf
    item = np.bincount(texts[1], minlength=9) * idf
    start = np.random.default_rng(7).standard_normal((9, 8))
    square = counts.T @ counts + 2 * np.outer(item, item)
    assert np.allclose(found, np.linalg.qr(square @ start + 1e-9 * start)[0] * idf[:, None], atol=1e-5)


def test_batches_are_cut_by_the_length_of_their_texts():
    texts = ["a" * 30, None, "b" * 5, "c" * 200, "", "d" * 40, "e" * 70]
    batch = pa.record_batch([pa.array(range(7)), pa.array(texts)], ["id", "text"])
    pieces = list(in_pieces(iter([batch, batch.slice(0, 0)]), 1, 100))
    assert [t for p in pieces for t in p.column(1).to_pylist()] == texts and len(pieces) > 2


def test_leaks_are_found_word_for_word_beside_repeated_words(spark):
    rng = random.Random(12)
    items = [(i, " ".join(f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(16))) for i in range(60)]
    items.append((60, " ".join(items[59][1].split()[:5])))
    # Made-up texts: words of other items, many times over, drown the item between them.
    rows = [(i, prose(rng, 20)) for i in range(100, 300)]  # beside these, the words of items are rare
    for i, text in items[:40]:
        other = items[(i + 7) % 40][1].split()[0]
        rows.append((i, f"{f'{other} ' * 120}{text}{f' {other}' * 120}"))
    found = find_leaks(spark.createDataFrame([*rows, (99, items[60][1])], "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, i) for i in range(40)), (99, 60)}


def test_block_max_search_is_exact():
    rng = np.random.default_rng(6)
    dense = np.where(rng.random((500, 12)) < 0.3, rng.random((500, 12)), 0)
    index = BlockMaxIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 12)
    for v in dense[:40]:
        if v.any():
            found, cosine = index.nearest(np.flatnonzero(v), v[v > 0], 7)
            assert np.allclose(cosine, np.sort(dense @ v)[::-1][:7])


def test_all_telling_terms_count(spark):
    # Made-up toxic words, each in 20 of the 100 toxic examples.
    rows = [(" ".join(f"bad{w}" for w in range(i % 5, 1500, 5)) if i < 100 else "fine", float(i < 100))
            for i in range(200)]
    examples = spark.createDataFrame(rows, "text string, label double")
    assert telling_terms(examples.where("label = 0")) == []
    assert len(telling_terms(examples.unionByName(examples))) == 1501


def test_scores_learn_from_labels(spark, docs, empty):
    rng = random.Random(9)
    # "nasty" is a made-up toxic word, repeated marks a made-up sign of poor quality.
    rows = spark.createDataFrame([(i, prose(rng, 40) + (" nasty" if i % 4 == 0 else "") + ("$$$ " * 30 if i % 5 == 0 else ""),
                                   "s", "c", 1, "x") for i in range(1000, 1400)], SCHEMA).unionByName(docs)
    labels = spark.range(1000, 1300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"),
                                            (F.col("id") % 5 != 0).cast("int").alias("quality"))
    toxic = {r.doc_id: r.score for r in score_toxicity(rows, labels).collect()}
    good = {r.doc_id: r.score for r in score_quality(rows, labels).collect()}
    assert all((toxic[i] >= 0.5) == (i % 4 == 0) and (good[i] >= 0.5) == (i % 5 != 0) for i in range(1300, 1400))
    assert len(toxic) == len(good) and toxic[24] < 0.5
    assert score_toxicity(empty, labels).isEmpty() and score_quality(empty, labels).isEmpty()
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert set(BoostedTrees(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3)))) == {0.5}
