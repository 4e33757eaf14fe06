"""Score texts with a bigram language model held in an Elias-Fano trie.

Every word and every pair of neighbouring words of the training documents is counted,
none is left out, so the model grows with the corpus. No task could hold all of it:
texts are scored in blocks, and each block gets the corpus-wide counts of just the
words and pairs that it holds.

Of these a task builds a trie and maps it into memory. Each word points at its successors
there; both the pointers and the successors are rising numbers, stored as Elias-Fano
sequences of a few bits each. Probabilities are drawn to the frequency of the word
alone where its predecessor is rare, and quantised to a byte.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import packed, sums_between, words_of
from voucherlens.session import stored

#: A predecessor seen this often is trusted as much as the frequency of the word alone.
PRIOR = 300.0
#: Bytes of text scored together, and about as many whose counts one task adds up.
BLOCK = 8 << 20
#: Tokens looked up in the trie at once.
TOKENS = 1 << 17
#: Hash of the mark that ends every text; no word is empty.
END = xxhash.xxh64_intdigest(b"") - 2 ** 63


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, token, offsets): the different words' hashes in rising order, each
    token's place among them, and the offsets of the texts' tokens. Each text ends
    with a mark that counts as a token."""
    words, offsets = words_of(texts)
    coded = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) - 2 ** 63 for w in coded.dictionary.cast(pa.large_binary()).to_pylist()] + [END],
                      np.int64)
    token = np.insert(coded.indices.to_numpy().astype(np.int64), offsets[1:], len(hashes) - 1)
    hashes, place = np.unique(hashes, return_inverse=True)
    return hashes, place[token], offsets + np.arange(len(offsets))


class EliasFano:
    """Rising numbers: low bytes as they are, high parts as runs of zeros between ones."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.shift = 8 * low.dtype.itemsize
        zeros = np.flatnonzero(np.unpackbits(high, bitorder="little") == 0)
        self.start = np.concatenate([[0], zeros - np.arange(len(zeros))]).clip(max=size)

    @staticmethod
    def encoded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = int(values[-1]) if len(values) else 0
        gap = most // max(len(values), 1)
        kind = np.uint8 if gap < 1 << 12 else np.uint16 if gap < 1 << 20 else np.uint32
        high = values >> (8 * np.dtype(kind).itemsize)
        bits = np.zeros((int(high[-1]) if len(values) else 0) + len(values) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        return values.astype(kind), np.packbits(bits, bitorder="little")

    def at(self, place: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.start, place, side="right") - 1
        return (high << self.shift) + self.low[place]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, -1 if it isn't there: its high part gives a
        short run, in which the first successor of the low part is searched by halves."""
        high = np.minimum(wanted >> self.shift, len(self.start) - 2)
        lo, end = self.start[high], self.start[high + 1]
        hi, low = end.copy(), wanted & ((1 << self.shift) - 1)
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            less = open_ & (self.low[np.minimum(mid, self.size - 1)] < low)
            lo, hi = np.where(less, mid + 1, lo), np.where(open_ & ~less, mid, hi)
        found = (lo < end) & (self.low[np.minimum(lo, self.size - 1)] == low) & (wanted >> self.shift == high)
        return np.where(found, lo, -1)


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each value, and the 256 values that bytes stand for."""
    levels = np.quantile(values, np.linspace(0, 1, 256)) if len(values) else np.zeros(256)
    return np.abs(np.searchsorted((levels[1:] + levels[:-1]) / 2, values)).astype(np.uint8), levels


class Trie:
    """Words, by number, and pairs of them with log10 probabilities, mapped from bytes."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.back, self.levels = parts["back"], parts["levels"]
        self.pair, self.pair_levels = parts["pair"], parts["pair_levels"]
        self.pointers = EliasFano(parts["pointers_low"], parts["pointers_high"], len(parts["pointers_low"]))
        self.next = EliasFano(parts["next_low"], parts["next_high"], len(parts["next_low"]))

    @staticmethod
    def packed(single: np.ndarray, word_count: np.ndarray, first: np.ndarray, second: np.ndarray,
               pair_count: np.ndarray) -> tuple[bytes, list]:
        """The trie's bytes and where its parts lie. ``single`` is each word's probability
        alone; pairs are given in rising order."""
        n = len(single)
        back, levels = _quantised(np.log10(PRIOR / (word_count + PRIOR)))
        pair, pair_levels = _quantised(np.log10((pair_count + PRIOR * single[second]) / (word_count[first] + PRIOR)))
        pointers = EliasFano.encoded(np.searchsorted(first, np.arange(n + 1)))
        # Successors count on from their word's own start, so the whole level rises.
        successors = EliasFano.encoded(first * n + second)
        parts = {"back": back, "levels": levels, "pair": pair, "pair_levels": pair_levels,
                 "pointers_low": pointers[0], "pointers_high": pointers[1],
                 "next_low": successors[0], "next_high": successors[1]}
        data, table = b"", []
        for name, x in parts.items():
            data += bytes(-len(data) % 8)
            table.append((name, x.dtype.str, len(data), len(x)))
            data += x.tobytes()
        return data + bytes(8), table

    @classmethod
    def mapped(cls, data: bytes, table: list) -> Trie:
        with tempfile.TemporaryFile() as file:  # gone from its folder, the map stays
            file.write(data)
            file.flush()
            view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return cls({name: np.frombuffer(view, kind, size, at) for name, kind, at, size in table})

    def log10(self, before: np.ndarray, word: np.ndarray, single: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the one ``before`` it; ``single`` is that
        of the word alone."""
        out = single + self.levels[self.back[before]]
        some = np.flatnonzero(self.pointers.at(before + 1) > self.pointers.at(before))
        if len(some):
            found = self.next.find(before[some] * len(self.back) + word[some])
            out[some[found >= 0]] = self.pair_levels[self.pair[found[found >= 0]]]
        return out


class Grams:
    """The words of some texts and the pairs in which they follow each other. ``keys``
    identifies both in other texts too: words have even keys, pairs odd ones."""

    def __init__(self, texts: pa.Array):
        words, self.token, self.offsets = hashed_words(texts)
        self.before = np.roll(self.token, 1)
        self.before[self.offsets[:-1]] = np.searchsorted(words, END)  # a text begins after an end
        self.size = len(words)
        self.codes = self.before * self.size + self.token
        self.pairs = np.unique(self.codes)
        words, one = words.view(np.uint64), np.uint64(1)
        mixed = (words[self.pairs // self.size] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ words[self.pairs % self.size]) * np.uint64(0x94D049BB133111EB)
        keys = np.concatenate([words & ~one, (mixed ^ (mixed >> np.uint64(32))) | one])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs among the chosen tokens."""
        pair = np.searchsorted(self.pairs, self.codes[chosen])
        return np.concatenate([np.bincount(self.token[chosen], minlength=self.size),
                               np.bincount(pair, minlength=len(self.pairs))])[self.order]

    def split(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts given by key as those of the words and those of the pairs."""
        out = np.empty_like(counts)
        out[self.order] = counts
        return out[:self.size], out[self.size:]


def _bytes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: small numbers compress well so."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _add_up(table: pa.Table) -> pa.Table:
    """The counts of all blocks added up, given back to every block in the order of its
    keys; beside the first, the number of all words and of different ones."""
    held = [np.cumsum(_numbers(k, np.uint64), dtype=np.uint64) for k in table.column("steps").to_pylist()]
    own = np.concatenate([_numbers(n, np.int32) for n in table.column("n").to_pylist()])
    keys, place = np.unique(np.concatenate(held), return_inverse=True)
    n = np.bincount(place, own).astype(np.int64)
    words, rest = n[keys % np.uint64(2) == 0], [0] * (len(held) - 1)
    ends = np.cumsum([len(k) for k in held])
    return pa.table({"block": table.column("block"), "part": table.column("part"),
                     "n": pa.array([_bytes(n[p]) for p in np.split(place, ends[:-1])], pa.binary()),
                     "words": pa.array([int(words.sum()), *rest], pa.int64()),
                     "different": pa.array([int((words > 0).sum()), *rest], pa.int64())})


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Learns from the rows for which the column ``held_out`` is false. ``base_score`` adds
    up the smoothed log10 frequencies of the text's tokens, ``score`` the model's log10
    probabilities. NULL and empty texts are a single token, their end. Repeated rows
    count each. Without any training row all frequencies are those of unseen words."""
    rows = (packed(docs.withColumn("_held_out", held_out), id_col, text_col)
            .select(F.col("id").cast("long").alias("id"), "text", F.col("row._held_out").alias("held_out")))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def count(table: pa.Table) -> pa.Table:
        grams = Grams(table.column("text"))
        train = np.repeat(~table.column("held_out").to_numpy(), np.diff(grams.offsets))
        n = grams.counts(train).astype(np.int32)
        # Each part is a range of keys, so that parts in order hold the keys in order.
        cuts = np.searchsorted(grams.keys, np.array([(p << 64) // parts for p in range(parts)], np.uint64))
        cuts = np.append(cuts, len(n))
        some = np.flatnonzero(np.diff(cuts))
        return pa.table({"block": np.full(len(some), table.column("block")[0].as_py()), "part": some,
                         "steps": pa.array([_bytes(np.diff(grams.keys[cuts[p]:cuts[p + 1]], prepend=np.uint64(0)))
                                            for p in some], pa.binary()),  # from one key to the next
                         "n": pa.array([_bytes(n[cuts[p]:cuts[p + 1]]) for p in some], pa.binary())})

    counts = stored(blocks.groupBy("block").applyInArrow(count, "block long, part long, steps binary, n binary")
                    .groupBy("part").applyInArrow(
                        _add_up, "block long, part long, n binary, words long, different long"), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        grams = Grams(table.column("text"))
        n = known.sort_by("part").column("n").to_pylist()
        word, pair = grams.split(np.concatenate([_numbers(x, np.int64) for x in n]))
        single = (word + 1) / (total + different + 1)
        seen = pair > 0
        first, second = np.divmod(grams.pairs[seen], grams.size)
        trie = Trie.mapped(*Trie.packed(single, word, first, second, pair[seen]))
        alone, token, offsets = np.log10(single)[grams.token], grams.token, grams.offsets
        after = np.concatenate([trie.log10(grams.before[i:i + TOKENS], token[i:i + TOKENS], alone[i:i + TOKENS])
                                for i in range(0, len(token), TOKENS)])
        return pa.table({
            "doc_id": table.column("id"), "held_out": table.column("held_out"), "n_tokens": np.diff(offsets),
            "n_known": sums_between(word[token] > 0, offsets).astype(np.int64),
            "train_tokens": np.full(table.num_rows, total, np.int64),
            "base_score": sums_between(alone, offsets),
            "score": sums_between(after, offsets)})

    return blocks.groupBy("block").cogroup(counts.select("block", "part", "n").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
