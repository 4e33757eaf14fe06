"""Find benchmark items that leaked into documents, reworded ones too.

Passages of documents and benchmark items are TF-IDF vectors over the benchmark's
words, reduced by a randomised SVD to a few latent dimensions in which texts of
like meaning lie close. Every passage is compared with every item there. Close
pairs, and those that share a run of words however far apart they lie, are checked word
by word: the longest common subsequence must cover most of the item, or about half of
it if the item's answer, its last words, is there too.

Document frequencies, the SVD and the search cover all documents. The matrix products
of the SVD are summed over the tasks, so the passages are never held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import ALPHANUMERIC, in_pieces, packed, row_key, words_of
from voucherlens.session import stored

#: Passages are two neighbouring steps of this many words, so they overlap by half.
STEP = 32
DIMENSIONS = 64
#: Items compared in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 20_000
#: Words whose vectors, and cosines of passages with items, that a task holds at once.
WORDS_AT_ONCE, COSINES_AT_ONCE = 1 << 17, 1 << 22
LEAST_COSINE = 0.38
#: Words in a larger share of the documents say nothing about a passage's subject,
#: unless an item has fewer than LEAST_WORDS others.
COMMON_SHARE, LEAST_WORDS = 0.05, 4
#: Weight of an item beside the passages when the latent dimensions are fitted: at least
#: this, and this share of the number of passages, so that items count among many too.
ITEM_WEIGHT, ITEM_SHARE = 100.0, 0.002
MOSTLY, HALF, ANSWER_WORDS = 0.8, 0.5, 5
#: Words in a run that a passage and an item share; a shorter item is one run.
RUN = 8
#: Items of fewer words, such as a name, say nothing when they stand in a text.
SHORTEST = 5


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits
    of one number."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for w in text.tolist():
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & every
    return len(item) - row.bit_count()


def _coded(docs: DataFrame, words: list[str]) -> DataFrame:
    """(id, codes): each text as the numbers of its words in ``words``, 0 for others."""
    kind = np.min_scalar_type(len(words) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(words, pa.large_string())
        for b in in_pieces(batches, 1):
            tokens, offsets = words_of(b.column(1), ALPHANUMERIC)
            codes = (pc.fill_null(pc.index_in(tokens, value_set=known), -1).to_numpy() + 1).astype(kind)
            yield pa.record_batch([b.column(0), pa.array(
                [codes[a:z].tobytes() for a, z in zip(offsets, offsets[1:])], pa.binary())], ["id", "codes"])

    return docs.select("id", "text").mapInArrow(run, "id long, codes binary")


def _steps(codes: list[np.ndarray], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of word vectors over each step of words, with its text and place there.
    Words whose vector is zero are left out of the sums."""
    n = np.array([-(-len(c) // STEP) for c in codes])
    text = np.repeat(np.arange(len(codes)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    base = np.cumsum([0, *map(len, codes)])[:-1]
    if not len(text):
        return np.zeros((0, vectors.shape[1]), np.float32), text, place
    words = np.concatenate(codes)
    at = np.flatnonzero(vectors.any(axis=1)[words])
    starts = np.searchsorted(at, base[text] + place * STEP)
    some = np.flatnonzero(np.diff(starts, append=len(at)))
    sums = np.zeros((len(text), vectors.shape[1]), vectors.dtype)
    for first in range(0, len(some), WORDS_AT_ONCE // STEP):
        part = some[first:first + WORDS_AT_ONCE // STEP]
        end = first + len(part)
        held = at[starts[part[0]]:starts[some[end]] if end < len(some) else len(at)]
        sums[part] = np.add.reduceat(vectors[words[held]], starts[part] - starts[part[0]], axis=0)
    return sums, text, place


def _passages(sums: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each step joined with the next one of its text, at unit length."""
    both = sums.copy()
    follows = np.flatnonzero(text[1:] == text[:-1])
    both[follows] += sums[follows + 1]
    norm = np.linalg.norm(both, axis=1, keepdims=True)
    return both / np.where(norm > 0, norm, 1)


def latent_words(coded: DataFrame, items: list[np.ndarray], idf: np.ndarray, kind: np.dtype,
                 item_weight: float = ITEM_WEIGHT, rounds: int = 2) -> np.ndarray:
    """Word vectors of the leading latent dimensions of the items and all passages of the
    texts (codes).

    With the passages as rows of A, each round multiplies the basis by A'A; every
    task adds up its own rows' share, a vector for each word, and Spark sums these by word."""
    n, width = len(idf), min(DIMENSIONS, max(len(idf) - 1, 1))
    basis = np.random.default_rng(7).standard_normal((n, width))
    names = [f"d{d}" for d in range(width)]

    def product(basis: np.ndarray) -> np.ndarray:
        weighted = basis * idf[:, None]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((n, width))
            for b in in_pieces(batches, 0, WORDS_AT_ONCE * kind.itemsize):
                codes = [np.frombuffer(c, kind) for c in b.column(0).to_pylist()]
                sums, text, _ = _steps(codes, weighted)
                if not len(text):
                    continue
                words = np.concatenate(codes)
                size = np.full(len(text), STEP)
                last = np.flatnonzero(np.diff(text, append=-1))
                size[last] = [(len(codes[t]) - 1) % STEP + 1 for t in text[last]]
                step = np.repeat(np.arange(len(text)), size)
                used = np.flatnonzero(idf[words])
                words, step = words[used], step[used]
                for d, column in enumerate(np.ascontiguousarray(sums.T)):
                    out[:, d] += np.bincount(words, weights=column[step], minlength=n)
            some = np.flatnonzero(out.any(axis=1))
            yield pa.record_batch([pa.array(some), *map(pa.array, out[some].T.copy())], ["word", *names])

        parts = coded.select("codes").mapInArrow(run, ", ".join(["word long", *(f"{d} double" for d in names)]))
        total = parts.groupBy("word").agg(*[F.sum(d).alias(d) for d in names]).toArrow()
        out = np.zeros((n, width))
        for item in items:
            np.add.at(out, item, item_weight * weighted[item].sum(axis=0))
        out[total["word"].to_numpy()] += np.stack([total[d].to_numpy() for d in names], axis=1)
        return out * idf[:, None]

    for _ in range(rounds):
        basis = np.linalg.qr(product(basis) + 1e-9 * basis)[0]
    return (basis * idf[:, None]).astype(np.float32)


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, by where it starts."""
    out = np.zeros(max(len(codes) - length + 1, 0), np.uint64)
    for i in range(length):
        out += codes[i:i + len(out)]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


class SharedRuns:
    """Finds where texts share a run of words with an item."""

    def __init__(self, items: list[np.ndarray]):
        self.sizes = np.array([len(c) for c in items], dtype=np.int64)
        self.tables = []
        for length in sorted({min(len(c), RUN) for c in items}):
            own = [i for i, c in enumerate(items) if min(len(c), RUN) == length]
            hashes = [_run_hashes(items[i], length) for i in own]
            item = np.repeat(own, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes])
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 22, bool)  # most runs of a text are in no item, which this tells at once
            maybe[hashes >> np.uint64(42)] = True
            self.tables.append((length, hashes[order], item[order], place[order], maybe))

    def steps(self, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(step, item), each pair once and in order: the step, counted over all texts, in
        which the middle of the item lies if it is laid over the run."""
        size = np.array([len(c) for c in codes], dtype=np.int64)
        end, steps = np.cumsum(size), -(-size // STEP)
        first, words = np.cumsum(steps) - steps, np.concatenate([np.empty(0, np.uint8), *codes])
        found, items = [np.empty(0, np.int64)], max(len(self.sizes), 1)
        for length, hashes, item, place, maybe in self.tables:
            runs = _run_hashes(words, length)
            at = np.flatnonzero(maybe[runs >> np.uint64(42)])
            text = np.searchsorted(end, at, side="right")
            inside = at + length <= end[text]
            at, text = at[inside], text[inside]
            lo, hi = (np.searchsorted(hashes, runs[at], side=side) for side in ("left", "right"))
            n = hi - lo
            entry = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            at, text = np.repeat(at - end[text] + size[text], n), np.repeat(text, n)
            middle = np.clip(at - place[entry] + self.sizes[item[entry]] // 2, 0, size[text] - 1)
            found.append(np.unique((first[text] + middle // STEP) * items + item[entry]))
        pairs = np.unique(np.concatenate(found))
        return pairs // items, pairs % items


def _search(docs: DataFrame, items: list) -> DataFrame:
    table = pa.array([i.text or "" for i in items], pa.string())
    tokens, offsets = words_of(table, ALPHANUMERIC)
    words = sorted(set(tokens.to_pylist()))
    kind = np.min_scalar_type(len(words) + 1)
    number = {w: i + 1 for i, w in enumerate(words)}
    asked = np.array([number[w] for w in tokens.to_pylist()], dtype=kind)
    asked = [(i.item_id, asked[a:z]) for i, a, z in zip(items, offsets, offsets[1:]) if z - a >= SHORTEST]
    coded = stored(_coded(docs, words), "coded-documents")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(words) + 1, np.int64), 0
        for b in batches:
            rows += b.num_rows
            for c in b.column(0).to_pylist():
                held = np.zeros(len(words) + 1, bool)
                held[np.frombuffer(c, kind)] = True
                seen += held
        yield pa.record_batch([pa.array(np.arange(len(words) + 1)), pa.array(seen),
                               pa.array(np.full(len(words) + 1, rows))], ["word", "n", "rows"])

    counts = (coded.select("codes").mapInArrow(frequencies, "word long, n long, rows long")
              .groupBy("word").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows")).collect())
    idf = np.zeros(len(words) + 1)  # number 0 stands for words that no item holds
    for r in counts:
        if r.word:
            idf[r.word] = np.log((1 + r.rows) / (1 + r.n)) + 0.01
    telling = idf >= -np.log(COMMON_SHARE)
    for _, item in asked:
        if telling[item].sum() < LEAST_WORDS:
            telling[item] = True
    idf[~telling] = 0

    steps = F.ceil(F.octet_length("codes") / (STEP * kind.itemsize))
    total = coded.agg(F.sum(steps)).first()[0] or 0
    vectors = latent_words(coded, [c for _, c in asked], idf, kind, max(ITEM_WEIGHT, ITEM_SHARE * total))
    wanted = np.stack([vectors[c].sum(axis=0) for _, c in asked]) if asked else np.zeros((0, vectors.shape[1]))
    norm = np.linalg.norm(wanted, axis=1, keepdims=True)
    wanted = (wanted / np.where(norm > 0, norm, 1)).astype(np.float32).T

    longest = max((len(c) for _, c in asked), default=0)
    shared = SharedRuns([c for _, c in asked])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(COSINES_AT_ONCE // max(len(asked), 1), 1)
        for b in in_pieces(batches, 1, WORDS_AT_ONCE * kind.itemsize):
            ids, codes = b.column(0).to_pylist(), [np.frombuffer(c, kind) for c in b.column(1).to_pylist()]
            sums, text, place = _steps(codes, vectors)
            near, found = _passages(sums, text), {}
            alike, item_there = shared.steps(codes)
            for at in range(0, len(near), at_once):
                cosine = near[at:at + at_once] @ wanted
                last, held = -1, np.zeros(len(words) + 1, bool)
                check = cosine >= LEAST_COSINE
                a, z = np.searchsorted(alike, (at, at + len(check)))
                check[alike[a:z] - at, item_there[a:z]] = True
                for p, i in zip(*np.nonzero(check)):
                    item, t, w = asked[i][1], text[at + p], place[at + p] * STEP
                    if p != last:
                        last, held[:] = p, False
                        held[codes[t][max(0, w - longest // 2):w + 2 * STEP + longest // 2]] = True
                    if np.count_nonzero(held[item]) < HALF * len(item):
                        continue  # too few of its words are there in any order
                    part = codes[t][max(0, w - len(item) // 2):w + 2 * STEP + len(item) // 2]
                    share = common_words(item, part) / len(item)
                    if share < HALF:
                        continue
                    end = item[-ANSWER_WORDS:]
                    if share >= MOSTLY or common_words(end, part) == len(end):
                        key, value = (ids[t], asked[i][0]), (share, float(cosine[p, i]))
                        found[key] = max(found.get(key, value), value)
            yield pa.record_batch([pa.array([k[0] for k in found], pa.int64()),
                                   pa.array([k[1] for k in found], pa.int64()),
                                   pa.array([v[0] for v in found.values()], pa.float64()),
                                   pa.array([v[1] for v in found.values()], pa.float64())],
                                  ["doc_id", "item_id", "common_share", "cosine"])

    return coded.mapInArrow(run, "doc_id long, item_id long, common_share double, cosine double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, common_share, cosine): documents that hold a benchmark item,
    with the share of the item's words found in order.

    NULL and empty texts match nothing, nor do items of fewer than SHORTEST words. Repeated rows are searched each;
    a pair found more than once is given once, with its best share. Empty tables
    give an empty result."""
    rows = packed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    items = stored(benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                                    F.col(item_text_col).alias("text")).distinct(), "benchmark-items")
    passes = -(-max(items.count(), 1) // ITEMS_AT_ONCE)
    parts = [_search(rows, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect())
             for i in range(passes)]
    return (reduce(DataFrame.unionByName, parts).groupBy("doc_id", "item_id")
            .agg(F.max("common_share").alias("common_share"), F.max("cosine").alias("cosine")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item. Each row is judged by its own text,
    whether it has an id, shares it or not."""
    key = row_key(id_col, text_col)
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    gone = stored(find_leaks(keyed, benchmark, "key", "text").select(F.col("doc_id").alias("_gone")).distinct(),
                  "leaking-documents")
    return docs.join(gone, key == F.col("_gone"), "left_anti")
