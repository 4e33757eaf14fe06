"""Near-duplicate documents by MinHash signatures and an inverted index of their coordinates.

A document is the set of its shingles. Each of ``COORDINATES`` hash functions gives the
smallest hash over the set; two sets agree in a coordinate with a probability that is
their intersection over their union. Documents are posted under each pair of coordinate
and value, and those that collide in ``LEAST_MATCHES`` coordinates are compared in full.

Such documents also collide within the rarest ``COORDINATES - LEAST_MATCHES + 1`` values of
either one, so only these are posted. The long lists of common values are never
merged: whether a pair collides there too is read from the signatures.

Pairs within a list are not written down. The list's first document is its leader; all lists
of one leader are compared in one task, with their full sets, which gives only as many
links as hold the linked documents together. Where that is too much for a task, the leader
is compared with each document first, and only documents that are not linked with it are
compared with the others, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.operators.components import connected_components
from voucherlens.operators.skew import balanced_join
from voucherlens.session import stored

COORDINATES = 32
#: Two sets with 85 percent in common collide in fewer coordinates once in two million pairs.
LEAST_MATCHES = 16
#: How common a value is gets counted by the first bits of its hash: a table of fixed size.
COUNT_BITS = 16
#: What a task compares at once: shingles, with each document counting for as many more.
PART, DOCUMENT = 4_000_000, 1000
SEED = 11

_random = np.random.default_rng(SEED)
FACTORS, OFFSETS = _random.integers(0, 2 ** 64, (2, COORDINATES), dtype=np.uint64)
FACTORS |= np.uint64(1)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Hashes of the text's distinct shingles, sorted. Words are runs of anything but
    ASCII white space, with A-Z in lower case; fewer than ``size`` words are one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b - 1], SEED) for a, b in
                                  zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1 << 14):  # bounds the memory of very long texts
        values = shingles[at:at + (1 << 14), None] * FACTORS + OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _signed_texts(texts: DataFrame, shingle: int) -> DataFrame:
    """(id, key, n, signature) of every (id, key, text); no signature for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, signatures = [], []
            for text in b.column(2):
                found = shingle_set(text.as_py(), shingle)
                sizes.append(len(found))
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.record_batch([b.column(0), b.column(1), pa.array(sizes, pa.int64()),
                                   pa.array(signatures, pa.binary())], ["id", "key", "n", "signature"])

    return texts.mapInArrow(run, "id long, key string, n long, signature binary")


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _values(signatures: pa.Array) -> np.ndarray:
    """A hash of each pair of coordinate and value."""
    mixed = (_matrix(signatures, np.uint64) ^ FACTORS) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _posted(nodes: DataFrame) -> DataFrame:
    """(value, node): every node under its rarest values."""
    shift = np.uint64(64 - COUNT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for b in batches:
            total += np.bincount((_values(b.column(0)) >> shift).ravel().astype(np.int64),
                                 minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counted = (nodes.select("signature").mapInArrow(count, "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).collect())
    common = np.zeros(1 << COUNT_BITS, np.int64)
    for slot, n in counted:
        common[slot] = n

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarest = COORDINATES - LEAST_MATCHES + 1
        for b in batches:
            if len(b):
                values = _values(b.column(1))
                order = np.lexsort((values, common[(values >> shift).astype(np.int64)]))[:, :rarest]
                chosen = np.take_along_axis(values, order, axis=1)
                yield pa.record_batch([pa.array(chosen.view(np.int64).ravel()),
                                       pa.array(np.repeat(b.column(0).to_numpy(), rarest))], ["value", "node"])

    return nodes.select("node", "signature").mapInArrow(post, "value long, node long")


class Differences:
    """Tells how many elements are in only one of two sets, for one set and all others.

    Two sets differ as much as their differences from any third set do. That third set
    holds what most sets share, so that little is left to compare between copies."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(offsets))
        element = np.unique(values, return_inverse=True)[1]
        shared = np.bincount(element) * 2 > n
        core, place, in_core = np.flatnonzero(shared), np.cumsum(shared) - 1, shared[element]
        lacks = np.ones((n, len(core)), bool)
        lacks[row[in_core], place[element[in_core]]] = False
        lacking, lacked = np.nonzero(lacks)
        row = np.concatenate([row[~in_core], lacking])
        element = np.concatenate([element[~in_core], core[lacked]])
        self.sizes = np.bincount(row, minlength=n)
        self.elements = element[np.argsort(row, kind="stable")]
        self.row_ends = np.cumsum(self.sizes)
        self.rows = row[np.argsort(element, kind="stable")]
        self.counts = np.bincount(element, minlength=len(shared))
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, i: int) -> np.ndarray:
        mine = self.elements[self.row_ends[i] - self.sizes[i]:self.row_ends[i]]
        counts = self.counts[mine]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[mine] - ends + counts, counts) + np.arange(counts.sum())
        both = np.bincount(self.rows[at], minlength=len(self.sizes))
        return self.sizes[i] + self.sizes - 2 * both


def links_between(marks: np.ndarray, values: np.ndarray, offsets: np.ndarray, compared: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Pairs of rows that hold together the rows whose sets have enough in common, directly
    or through others. Each ``compared`` row is held against all rows."""
    sizes, group, links, differences = np.diff(offsets), np.arange(len(marks)), [], None
    for i in np.flatnonzero(compared):
        others = np.flatnonzero(group != group[i])
        others = others[(marks[others] == marks[i]).sum(axis=1) >= LEAST_MATCHES]
        if len(others):
            differences = differences or Differences(values, offsets)
            both = (sizes[i] + sizes[others] - differences.of(i)[others]) // 2
            near = others[both * 100 >= (sizes[i] + sizes[others] - both) * percent]
            joined, first = np.unique(group[near], return_index=True)
            links += [(i, j) for j in near[first]]
            group[np.isin(group, joined)] = group[i]
    return links


def _links_within_tasks(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b) of linked nodes of each task in (task, node, compared, marks, shingles)."""
    def links(t: pa.Table) -> Iterator[pa.RecordBatch]:
        t = t.combine_chunks()
        task, node, compared = (t.column(i).to_numpy() for i in range(3))
        marks, sets = _matrix(t.column(3).combine_chunks(), np.uint8), t.column(4).combine_chunks()
        offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        cuts, found = (np.flatnonzero(np.diff(task)) + 1).tolist(), []
        for low, high in zip([0, *cuts], [*cuts, len(task)]):
            ends = offsets[low:high + 1]
            found += [(low + i, low + j) for i, j in links_between(
                marks[low:high], values[ends[0]:ends[-1]], ends - ends[0], compared[low:high], percent)]
        if found:
            a, b = node[np.array(found)].T
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            t = pa.Table.from_batches([batch])
            t = t if rest is None else pa.concat_tables([rest, t])
            task = t.column(0).to_numpy()
            cut = int(np.searchsorted(task, task[-1])) if len(task) else 0
            if cut:  # the last task's rows may go on in the next batch
                yield from links(t.slice(0, cut))
            rest = t.slice(cut)
        if rest is not None and len(rest):
            yield from links(rest)

    return (rows.select("task", "node", "compared", "marks", "shingles").repartition("task")
            .sortWithinPartitions("task").mapInArrow(run, "a long, b long"))


def _shingle_sets(texts: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """(node, n, marks, shingles) of ``nodes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t.as_py(), shingle).view(np.int64) for t in b.column(3)]
            yield pa.record_batch([*b.columns[:3], pa.array(sets, pa.list_(pa.int64()))],
                                  ["node", "n", "marks", "shingles"])

    wanted = nodes.select(F.col("key").alias("_key"), "node", "n", "marks")
    # Texts with equal keys are equal; one of each is enough.
    return (texts.join(wanted, F.col("key") == F.col("_key")).select("node", "n", "marks", "text")
            .dropDuplicates(["node"]).mapInArrow(run, "node long, n long, marks binary, shingles array<long>"))


def _links(members: DataFrame, sets: DataFrame, percent: int, part: int) -> DataFrame:
    """(a, b): links that connect all nodes with enough in common that have a leader in
    common, given the (leader, node) of all, leaders included."""
    def parts(of: F.Column) -> F.Column:
        return F.ceil(F.sum(of) / part).cast("int")

    weighed = members.join(sets.select(F.col("node").alias("_node"), "n"), F.col("node") == F.col("_node"))
    weight = F.col("n") + DOCUMENT
    large = stored(weighed.groupBy(F.col("leader").alias("_leader")).agg(parts(weight).alias("parts"))
                   .where(F.col("parts") > 1), "large-groups")
    of_large = F.col("leader") == F.col("_leader")
    whole = members.join(large, of_large, "left_anti").select(
        F.col("leader").alias("task"), F.col("node").alias("_member"), F.lit(True).alias("compared"))

    mine = sets.select(F.col("node").alias("_node"), "n", F.col("shingles").alias("mine"))
    leading = sets.select(F.col("node").alias("_first"), F.col("shingles").alias("first"))
    both = F.size(F.array_intersect("mine", "first"))
    split = stored(balanced_join(members.join(large, of_large), leading, "leader", "_first", "inner")
                   .join(mine, F.col("node") == F.col("_node"))
                   .select("leader", "node", "n", "parts",
                           (both * 100 >= (F.size("mine") + F.size("first") - both) * percent).alias("linked")),
                   "split-groups")
    apart = stored(split.where(~F.col("linked")).groupBy(F.col("leader").alias("_leader"))
                   .agg(parts(weight).alias("open_parts")), "open-parts")
    dealt = split.join(apart, of_large)

    def deal(rows: DataFrame, own: str, other: str, compared: bool) -> DataFrame:
        """Each row to its own part of one kind, together with every part of the other kind."""
        row = F.pmod(F.xxhash64("node"), own).alias("own")
        rows = rows.select("leader", "node", row, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))
        order = ("own", "other") if compared else ("other", "own")
        return rows.select(F.xxhash64("leader", *[F.col(c).cast("long") for c in order]).alias("task"),
                           F.col("node").alias("_member"), F.lit(compared).alias("compared"))

    rows = (whole.unionByName(deal(dealt.where(~F.col("linked")), "open_parts", "parts", True))
            .unionByName(deal(dealt, "parts", "open_parts", False)))
    found = _links_within_tasks(rows.join(sets, F.col("_member") == F.col("node")), percent)
    return found.unionByName(split.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b")))


def minhash_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 85, part: int = PART,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    Documents are linked if their sets' intersection is at least ``percent`` of their
    union. ``n_shingles`` is the size of a row's set, ``component_id`` the smallest id that
    can be reached over links, and ``kept`` tells whether that is the row's own. NULL and
    empty texts, and texts without words, have an empty set and are linked with nothing.
    Rows that share an id are documents of their own. Rows without an id are linked like
    any other; in a group without any id, ``component_id`` is NULL and all rows are kept."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.md5(text).alias("key"), text.alias("text"))
    signed = stored(_signed_texts(texts, shingle), "minhash-signatures")

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bytes_ = (_values(b.column(3)) & np.uint64(255)).astype(np.uint8) if len(b) else []
            yield b.append_column("marks", pa.array([m.tobytes() for m in bytes_], pa.binary()))

    # Equal texts are one node. Stored, so that the numbers given here stay.
    nodes = stored(signed.where(F.col("n") > 0).groupBy("key")
                   .agg(F.min("id").alias("id"), F.any_value("n").alias("n"),
                        F.any_value("signature").alias("signature"))
                   .mapInArrow(marks, "key string, id long, n long, signature binary, marks binary")
                   .withColumn("node", F.monotonically_increasing_id()), "minhash-nodes")
    posted = stored(_posted(nodes), "minhash-postings")
    leaders = stored(posted.groupBy(F.col("value").alias("_value"))
                     .agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size"))
                     .where(F.col("size") > 1).select("_value", "leader"), "list-leaders")
    members = stored(balanced_join(posted, leaders, "value", "_value", "inner").select("leader", "node").distinct(),
                     "list-members")
    listed = members.select(F.col("node").alias("_listed")).distinct()
    sets = stored(_shingle_sets(texts, nodes.join(listed, F.col("node") == F.col("_listed")), shingle), "shingle-sets")
    groups = stored(connected_components(docs.sparkSession, _links(members, sets, percent, part), "a", "b")
                    .select(F.col("node").alias("_member"), F.col("component").alias("group")), "minhash-groups")

    # Nodes were numbered in no order: a group is named by its smallest document id.
    grouped_texts = stored(nodes.join(groups, F.col("node") == F.col("_member"), "left")
                           .select("key", "id", F.coalesce("group", "node").alias("group")), "grouped-texts")
    names = stored(grouped_texts.groupBy(F.col("group").alias("_group")).agg(F.min("id").alias("component_id")),
                   "group-names")
    named = stored(grouped_texts.join(names, F.col("group") == F.col("_group"))
                   .select(F.col("key").alias("_key"), "component_id"), "named-texts")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (signed.join(named, F.col("key") == F.col("_key"), "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
