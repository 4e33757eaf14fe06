"""Remove passages that already stand earlier in the collection, byte by byte.

A byte goes if some string of LONG bytes around it also starts earlier, in a
document with a smaller id or further up in the same one. Equal strings are found by a
suffix order that is built column by column over many short texts at once: each
round puts one more byte in front of every text, sorts the texts by it while
keeping the order they had, which is the order of what follows, and updates how much
neighbours have in common.

Only places that can matter get there. Of every string of LONG bytes the stretch of
GRAM bytes with the smallest hash is its anchor, so equal strings have equal
anchors at equal places. An anchor that occurs once has nothing to compare. One whose whole
surroundings are those of an earlier one repeats it. What is left are the edges of
repeated passages, and these surroundings are the texts that get sorted.

An anchor that very many documents hold would bring all its surroundings to one task.
Its strings are compared by their hashes instead, of which Spark finds the first place of
each with an aggregate that combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import packed
from voucherlens.session import stored

LONG, GRAM = 100, 32
REACH = LONG - GRAM  # an anchor lies at most this far into its string
WIDE = REACH + LONG
#: Bytes of text hashed at once, which takes some 80 times as much memory, and of anchors
#: compared by one task.
CHUNK, PART = 1 << 19, 48 << 20
#: Anchors that occur more often are compared by hashes; one in so many texts is looked at to find them.
FREQUENT, SAMPLED = 50_000, 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_BYTES = np.random.default_rng(3).integers(0, 2 ** 64, 256, dtype=np.uint64)
_ANCHOR = np.dtype([("hash", "u8"), ("around", "u8"), ("id", "i8"), ("at", "u4"), ("first", "u1"), ("last", "u1")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _anchors(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """The anchors of all strings of LONG bytes in the texts: their hash, that of
    their surroundings, their place, and how far before it their strings start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LONG:
        return np.empty(0, _ANCHOR)
    ends = np.cumsum([len(t) for t in texts])
    power = np.cumprod(np.full(len(data) + 1, _BASE))
    back = np.cumprod(np.full(len(data) + 1, _INVERSE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[:-1], dtype=np.uint64)])
    best = _mixed((sums[GRAM:] - sums[:-GRAM]) * back[:len(data) - GRAM + 1])
    value, place, width = best, np.arange(len(best), dtype=np.int32), 1
    while width < REACH + 1:  # the first smallest of twice as many neighbours each time
        step = min(width, REACH + 1 - width)
        left = value[:-step] <= value[step:]
        value = np.where(left, value[:-step], value[step:])
        place = np.where(left, place[:-step], place[step:])
        width += step
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:len(place)]
    start = np.flatnonzero(np.arange(len(place)) + LONG <= ends[text])  # strings within one text
    if not len(start):
        return np.empty(0, _ANCHOR)
    at = place[start]
    new = np.flatnonzero(np.diff(at, prepend=-1))
    last = start[np.append(new[1:], len(start)) - 1]
    at, first, text = at[new], start[new], text[start[new]]
    begin = ends[text] - np.array([len(t) for t in texts])[text]
    lo, hi = np.maximum(at - REACH, begin), np.minimum(at + LONG, ends[text])
    out = np.empty(len(at), _ANCHOR)
    out["hash"] = best[at]
    out["around"] = _mixed((sums[hi] - sums[lo]) * back[lo] + (at - lo).astype(np.uint64) * _BASE
                           + (hi - at).astype(np.uint64))
    out["id"], out["at"] = ids[text], at - begin
    out["first"], out["last"] = at - first, at - last
    return out


def _anchors_of_long(text: bytes, id_: int) -> Iterator[np.ndarray]:
    """The anchors of a text, piece by piece. A piece also sees what its strings and the
    surroundings of their anchors need of its neighbours."""
    for start in range(0, len(text), CHUNK):
        stop, seen = start + CHUNK, max(0, start - REACH)
        found = _anchors([text[seen:stop + WIDE]], np.array([id_]))
        found["at"] += seen
        first = np.maximum(found["at"] - found["first"], start)
        last = np.minimum(found["at"] - found["last"], stop - 1)
        own = first <= last
        found["first"], found["last"] = found["at"] - first, found["at"] - last
        yield found[own]


def _anchors_of(b: pa.RecordBatch) -> np.ndarray:
    ids, sizes = b.column(0).to_numpy(), pc.binary_length(b.column(1)).to_numpy()
    texts, found = b.column(1).cast(pa.large_binary()), [np.empty(0, _ANCHOR)]
    long = sizes > CHUNK
    part = np.cumsum(np.where(long, 0, sizes)) // CHUNK
    for p in np.unique(part):
        own = np.flatnonzero((part == p) & ~long)
        found.append(_anchors([texts[i].as_py() for i in own], ids[own]))
    for i in np.flatnonzero(long):
        found += _anchors_of_long(texts[i].as_py(), ids[i])
    a = np.concatenate(found)
    # Strings on either side of a cut may have one anchor.
    split = np.flatnonzero((a["id"][1:] == a["id"][:-1]) & (a["at"][1:] == a["at"][:-1]) & (a["hash"][1:] == a["hash"][:-1]))
    a["last"][split] = np.minimum(a["last"][split], a["last"][split + 1])
    return np.delete(a, split + 1)


def _frequent_anchors(rows: DataFrame) -> np.ndarray:
    """Hashes of the anchors that occur about FREQUENT times or more, by a sample of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            value, n = np.unique(_anchors_of(b)["hash"], return_counts=True)
            yield pa.record_batch([pa.array(value.view(np.int64)), pa.array(n)], ["hash", "n"])

    some = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(SAMPLED)) == 0)
    found = (some.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
             .where(F.col("n") * SAMPLED > FREQUENT).collect())
    return np.array([r.hash for r in found], np.int64).view(np.uint64)


def _repeats_of_frequent(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(id, start, stop): starts of strings around ``frequent`` anchors that start earlier, too."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            a = _anchors_of(b)
            a = a[np.isin(a["hash"], frequent)]
            at = a["at"].astype(np.int64)
            yield pa.record_batch([pa.array(x) for x in (
                a["hash"].view(np.int64), a["around"].view(np.int64), a["id"], at, at - a["first"],
                at - a["last"])], ["hash", "around", "id", "at", "start", "stop"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for id_, text, spans in zip(b.column(0).to_pylist(), b.column(1).cast(pa.large_binary()).to_pylist(),
                                        b.column(2).to_pylist()):
                starts = sorted({i for x in spans for i in range(x["start"], min(x["stop"], len(text) - LONG) + 1)})
                key = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[i:i + LONG]) for i in starts), np.int64)
                yield pa.record_batch([pa.array(key[::2]), pa.array(key[1::2]), pa.array(np.full(len(starts), id_)),
                                       pa.array(starts, pa.int64())], ["hash", "around", "id", "at"])

    def later(found: DataFrame, name: str, least: int = 1) -> tuple[DataFrame, DataFrame]:
        """The first of each kind with ``least`` members, and all that stand elsewhere than
        the first of their kind."""
        place = F.struct(*[c for c in found.columns if c not in ("hash", "around")])
        first = stored(found.groupBy(F.col("hash").alias("_hash"), F.col("around").alias("_around"))
                       .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") >= least).drop("n"), name)
        several = first.where(F.col("first") != F.col("last")).drop("last")
        same = (F.col("hash") == F.col("_hash")) & (F.col("around") == F.col("_around"))
        return first.select("first.*"), found.join(several, same).where(
            (F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at")))

    found = stored(rows.mapInArrow(places, "hash long, around long, id long, at long, start long, stop long"),
                   "frequent-anchors")
    first, whole = later(found, "frequent-surroundings")
    spans = first.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = rows.join(spans, F.col("id") == F.col("_id")).select("id", "text", "spans")
    _, single = later(stored(texts.mapInArrow(strings, "hash long, around long, id long, at long"),
                             "frequent-strings"), "first-strings", least=2)
    return whole.select("id", "start", "stop").unionByName(
        single.select("id", F.col("at").alias("start"), F.col("at").alias("stop")))


def _anchor_parts(rows: DataFrame, parts: int, frequent: np.ndarray) -> DataFrame:
    """(part, anchors): anchors dealt out by their hash, many to a row, without ``frequent`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = _anchors_of(b)
            if len(frequent):
                found = found[~np.isin(found["hash"], frequent)]
            part = (found["hash"] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            found, cuts = found[order], np.searchsorted(part[order], np.arange(parts + 1))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch([pa.array(some), pa.array(
                [found[cuts[p]:cuts[p + 1]].tobytes() for p in some], pa.binary())], ["part", "anchors"])

    return rows.mapInArrow(run, "part long, anchors binary")


def _compare_anchors(table: pa.Table) -> pa.Table:
    """Anchors that repeat an earlier one with all its surroundings, and the first of
    each kind of surroundings where an anchor has several (``edge``)."""
    a = np.concatenate([np.frombuffer(x, _ANCHOR) for x in table.column("anchors").to_pylist()])
    a = a[np.lexsort((a["at"], a["id"], a["around"], a["hash"]))]
    same_hash = np.append(False, a["hash"][1:] == a["hash"][:-1])
    same = same_hash & np.append(False, a["around"][1:] == a["around"][:-1])
    # The same place twice is a repeated row, not an earlier string.
    start = np.maximum.accumulate(np.where(same, 0, np.arange(len(a))))
    full = same & ((a["id"] != a["id"][start]) | (a["at"] != a["at"][start]))
    group = np.cumsum(~same_hash) - 1
    kinds = np.bincount(group, weights=~same)
    edge = ~same & (kinds[group] > 1)
    a, edge = a[full | edge], edge[full | edge]
    at = a["at"].astype(np.int32)
    # Only edges are compared further; without the others' hashes the table is much smaller.
    return pa.table({"id": a["id"], "hash": np.where(edge, a["hash"].view(np.int64), 0), "at": at,
                     "start": at - a["first"], "stop": at - a["last"], "edge": edge})


def repeated_windows(texts: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple]:
    """For each column where strings start, the rows that have equal strings there:
    (column, rows in suffix order, group number of each).

    ``texts`` holds one text of WIDE bytes a row, given in the order in which equal ones
    count as earlier; strings start from column ``first`` to ``last`` of each."""
    n = len(texts)
    order, common = np.arange(n), np.zeros(n, np.uint8)
    for column in range(texts.shape[1] - 1, -1, -1):
        symbol = texts[order, column]  # this round's part of the Burrows-Wheeler transform
        to = np.argsort(symbol, kind="stable")
        # Least common prefix between each row and the one that now comes before it.
        tables, width = [common], 1
        while 2 * width <= n:
            tables.append(np.minimum(tables[-1][:-width], tables[-1][width:]))
            width *= 2
        lo, hi = to[:-1] + 1, to[1:] + 1
        equal = symbol[to[1:]] == symbol[to[:-1]]
        lo, hi, least = lo[equal], hi[equal], np.zeros(n, np.uint8)
        level = np.frexp(hi - lo)[1] - 1
        values = np.empty(len(lo), np.uint8)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            values[at] = np.minimum(tables[k][lo[at]], tables[k][hi[at] - (1 << int(k))])
        least[1:][equal] = np.minimum(values, LONG) + 1
        order, common = order[to], least
        if column <= REACH:
            group = np.cumsum(common < LONG)
            inside = (first[order] <= column) & (column <= last[order])
            yield column, order[inside], group[inside]


def _compare_edges(table: pa.Table) -> pa.Table:
    """(id, start, stop): starts of strings that an earlier surrounding holds too."""
    ids, at, start, stop = (table.column(c).to_numpy() for c in ("id", "at", "start", "stop"))
    order = np.lexsort((at, ids))
    ids, at, start, stop = ids[order], at[order], start[order], stop[order]
    texts = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(-1, WIDE)[order]
    found = [(np.empty(0, int), np.empty(0, int))]
    for column, rows, group in repeated_windows(texts, start - at + REACH, stop - at + REACH):
        if len(rows) > 1:
            by = np.lexsort((rows, group))
            rows, group = rows[by], group[by]
            head = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(rows)), 0))
            late = (ids[rows] != ids[rows[head]]) | (at[rows] != at[rows[head]])
            found.append((rows[late], at[rows[late]] - REACH + column))
    rows, starts = (np.concatenate(x) for x in zip(*found))
    return pa.table({"id": ids[rows], "start": starts, "stop": starts})


def _surroundings(id_: int, text: bytes, edges: list) -> list[tuple]:
    padded = bytes(REACH) + text + bytes(LONG)
    return [(e["hash"], id_, e["at"], e["start"], e["stop"], padded[e["at"]:e["at"] + WIDE]) for e in edges]


def _without(text: bytes, spans: pa.ListScalar) -> tuple[int, int, int, bytes]:
    """The text's size, how many bytes and runs of them go, and the rest, given from where
    to where strings start that repeat earlier ones."""
    if not spans.is_valid:
        return len(text), 0, 0, text
    start, stop = (f.to_numpy() for f in spans.values.flatten())
    order = np.argsort(start, kind="stable")
    start, stop = np.minimum(start[order], len(text)), np.minimum(stop[order] + LONG, len(text))
    stop = np.maximum.accumulate(stop)
    begins = np.append(True, start[1:] > stop[:-1])
    start, stop = start[begins], stop[np.append(begins[1:], True)]
    start, stop = start[start < stop], stop[start < stop]
    view = memoryview(text)
    kept = b"".join(view[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(text)]))
    return len(text), int((stop - start).sum()), len(start), kept


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row: ``kept`` is the text's
    UTF-8 bytes without those that a string of LONG bytes repeats from earlier.

    NULL text counts as empty. Rows that share an id are taken for the same document.
    Rows without an id come before all others, in an order that follows from their texts;
    each text of theirs is a document of its own."""
    key = F.coalesce(F.col("id").cast("long"), F.lit(-2 ** 63) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    given = packed(docs, id_col, text_col).select(F.col("id").cast("long").alias("doc_id"), key.alias("id"), "text")
    rows = given.select("id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size * 2 // GRAM * _ANCHOR.itemsize // 2 // PART) + 1
    frequent = _frequent_anchors(rows)
    marks = stored(_anchor_parts(rows, parts, frequent).groupBy("part").applyInArrow(
        _compare_anchors, "id long, hash long, at int, start int, stop int, edge boolean"), "repeated-anchors")

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cut = [x for i, t, e in zip(*(b.column(c).to_pylist() for c in range(3)))
                   for x in _surroundings(i, t.encode(), e)]
            columns = list(zip(*cut)) or [()] * 6
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())],
                                  ["hash", "id", "at", "start", "stop", "around"])

    edges = (marks.where("edge").groupBy(F.col("id").alias("_id"))
             .agg(F.collect_list(F.struct("hash", "at", "start", "stop")).alias("edges")))
    texts = rows.join(edges, F.col("id") == F.col("_id"))
    late = (texts.select("id", "text", "edges")
            .mapInArrow(around, "hash long, id long, at long, start long, stop long, around binary")
            .withColumn("part", F.pmod("hash", F.lit(4 * parts))).groupBy("part")
            .applyInArrow(_compare_edges, "id long, start long, stop long"))
    if len(frequent):
        late = late.unionByName(_repeats_of_frequent(rows, frequent))
    spans = (marks.where(~F.col("edge")).select("id", "start", "stop").unionByName(late)
             .groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [_without(t.as_py(), spans_) for t, spans_ in zip(b.column(1).cast(pa.large_binary()), b.column(2))]
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch([b.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]],
                                   pa.array(columns[3], pa.binary())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (given.join(stored(spans, "repeated-spans"), F.col("id") == F.col("_id"), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
