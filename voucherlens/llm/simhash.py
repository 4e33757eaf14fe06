"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints can only be close if their distances to any third one are close
too. Every fingerprint gets a row of distances to fixed pivots; a pair is dropped
as soon as one distance differs by more than the limit, and survivors are compared
bit by bit.

To avoid comparing everything with everything, the 64 bits are cut into blocks.
Fingerprints that differ in at most ``most_bits`` bits agree in all but as many
blocks, so each is filed under every choice of the remaining blocks, and only
fingerprints in the same file are compared: no link is lost. Equal fingerprints
are first reduced to one, and a file that grows large is compared by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import packed
from voucherlens.operators.components import connected_components
from voucherlens.session import stored

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2 ** 64, 16, dtype=np.uint64)
#: A task compares at most about this many fingerprints of a file with the whole file.
FILE_PART = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """The bits set in more than half of the text's shingle hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - size].tolist()]
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    spans = list(zip(starts, (ends[size - 1:] - 1).tolist()))
    for at in range(0, len(spans), 1 << 16):  # bounds the memory of very long texts
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + (1 << 16)]], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(spans), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64)
            yield pa.record_batch([b.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = packed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    return rows.mapInArrow(run, "id long, fingerprint long")


def _block_masks(most_bits: int) -> list[int]:
    """Masks of bits of which one at least is equal in two close fingerprints: two
    blocks each, out of two more blocks than there may be different bits."""
    cuts = np.linspace(0, 64, most_bits + 3).astype(int)
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label among them, in place."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return
        for side in (a, b):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        while (label != label[label]).any():
            label[:] = label[label]


def _links(file: np.ndarray, bits: np.ndarray, mine: np.ndarray, most_bits: int) -> np.ndarray:
    """For each row the position of a row it is linked with, directly or not. Rows
    lie sorted by file and, within it, in the same order for every part of the file; a
    pair is compared where its first row is ``mine``."""
    n = len(file)
    label, tables = np.arange(n), np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    end = np.searchsorted(file, file, side="right")
    at, step, found = np.flatnonzero(mine), 0, []
    while True:
        step += 1
        at = at[at + step < end[at]]
        if not len(at):
            break
        a, b = at, at + step
        for k in range(tables.shape[1]):
            near = np.abs(tables[a, k] - tables[b, k]) <= most_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= most_bits
        found.append((a[near], b[near]))
        if sum(len(x) for x, _ in found[-64:]) > 1 << 18 or len(found) == 64:
            _merge(label, *map(np.concatenate, zip(*found)))
            found = []
    if found:
        _merge(label, *map(np.concatenate, zip(*found)))
    return label


def linked_pairs(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """(a, b): links that connect every two of ``prints`` (node, fingerprint) that
    differ in at most ``most_bits`` bits, directly or through others."""
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m - (m >> 63 << 64)).alias("mask"))
                      for i, m in enumerate(_block_masks(most_bits))])
    filed = (prints.select("node", "fingerprint", F.explode(masks).alias("m"))
             .select("node", "fingerprint",
                     F.xxhash64(F.col("m.i"), F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("file")))
    large = stored(filed.groupBy(F.col("file").alias("large")).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > FILE_PART)
                   .select("large", F.ceil(F.col("n") / FILE_PART).cast("int").alias("parts")),
                   "large-files")
    # Every part of a large file holds the whole file but compares only its own rows.
    parts = (filed.join(large, F.col("file") == F.col("large"), "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("node", "fingerprint", (F.pmod("node", "parts") == F.col("part")).alias("mine"),
                     F.xxhash64("file", "part").alias("file")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(t: pa.Table) -> pa.RecordBatch:
            node, bits, mine, file = (t.column(i).to_numpy() for i in range(4))
            label = _links(file, bits.view(np.uint64), mine, most_bits)
            to = np.flatnonzero(label != np.arange(len(label)))
            return pa.record_batch([pa.array(node[to]), pa.array(node[label[to]])], ["a", "b"])

        rest = None
        for b in batches:
            t = pa.Table.from_batches([b]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([b])])
            file = t.column(3).to_numpy()
            if not len(file):
                continue
            cut = int(np.searchsorted(file, file[-1]))  # the last file may go on in the next batch
            if cut:
                yield links(t.slice(0, cut))
            rest = t.slice(cut)
        if rest is not None:
            yield links(rest)

    # By fingerprint too: parts that saw a pair in different orders could both leave it to the other.
    return (parts.repartition("file").sortWithinPartitions("file", "fingerprint")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``fingerprint`` is in hexadecimal; ``component_id`` is the smallest id that can
    be reached over fingerprints which differ in at most ``most_bits`` bits. NULL
    and empty texts have fingerprint zero and are linked like any other. Rows that
    share an id are one document each with its own text. Rows without an id link
    nothing and get the component of their fingerprint, NULL if it has no other row."""
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    # One node for each distinct fingerprint; rows of one id hold together over their id.
    nodes = stored(prints.where(F.col("id").isNotNull()).groupBy("fingerprint")
                   .agg(F.min("id").alias("node")), "fingerprint-nodes")
    groups = connected_components(spark, linked_pairs(nodes, most_bits), "a", "b")
    known = stored(nodes.join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"),
                              "left")
                   .select(F.col("fingerprint").alias("_print"),
                           F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return (prints.join(known, F.col("fingerprint") == F.col("_print"), "left")
            .select(F.col("id").alias("doc_id"),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, most_bits: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id.
    Rows without an id stay."""
    groups = near_duplicates(docs, shingle, most_bits, id_col, text_col)
    gone = stored(groups.where(F.col("doc_id") != F.col("component_id"))
                  .select(F.col("doc_id").alias("_gone")), "near-duplicates")
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
