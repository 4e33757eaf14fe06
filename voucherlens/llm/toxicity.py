"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the terms that tell toxic from clean
examples; document frequencies come from all documents. The examples lie in a
block-max inverted index: each term has, for every block of examples, the largest
weight that it reaches there. These bound the cosine of a whole block, so only blocks that
can still hold a nearer example are scored, and the result is exact. Nearest
examples vote by their cosine; how far few or distant votes are drawn to the
average is set by scoring the examples among themselves.

The index holds a bounded sample of labelled rows, so every task can have a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import ALPHANUMERIC, in_pieces, packed, row_key, words_of
from voucherlens.session import stored

MOST_EXAMPLES = 20_000
#: A term this unevenly spread over toxic and clean examples is hardly so by chance,
#: even the most uneven of a million terms.
LEAST_CHI2 = 30.0
NEIGHBOURS = 15
BLOCK = 64
#: Cosines and scores that agree in so many digits are equal: the rest is rounding.
DIGITS, SAME = 12, 1e-11


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms of the examples (text, label) whose presence goes with the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_pieces(batches, 0):
            words, offsets = words_of(b.column(0), ALPHANUMERIC)
            coded = words.dictionary_encode()
            label = b.column(1).to_numpy()
            row = np.repeat(np.arange(len(label)), np.diff(offsets))
            n = max(len(coded.dictionary), 1)
            pairs = np.unique(row * n + coded.indices.to_numpy())
            toxic = np.bincount(pairs % n, weights=label[pairs // n], minlength=n)
            every = np.bincount(pairs % n, minlength=n)
            yield pa.record_batch([coded.dictionary.cast(pa.string()),
                                   pa.array(toxic[:len(coded.dictionary)].astype(np.int64)),
                                   pa.array(every[:len(coded.dictionary)].astype(np.int64))],
                                  ["term", "toxic", "every"])

    n, positive = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or not positive or positive == n:
        return []
    a, df = F.col("a").cast("double"), F.col("df").cast("double")
    off = a - df * positive / n
    chi2 = off * off * n ** 3 / (df * (n - df) * float(positive) * (n - positive))
    rows = (examples.select("text", "label").mapInArrow(run, "term string, toxic long, every long")
            .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("every").alias("df"))
            .where((F.col("df") >= 5) & (F.col("df") < n)).withColumn("chi2", chi2)
            .where(F.col("chi2") >= LEAST_CHI2))
    return sorted(r.term for r in rows.collect())


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(id, terms, counts) of every row: which of ``terms`` its text holds, by number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.large_string())
        for b in in_pieces(batches, 1):
            words, offsets = words_of(b.column(1), ALPHANUMERIC)
            term = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
            at = np.flatnonzero(term >= 0)
            row = np.searchsorted(offsets, at, side="right") - 1
            pairs, counts = np.unique(row * (len(terms) + 1) + term[at], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(b.num_rows + 1) * (len(terms) + 1)), pa.int32())
            yield pa.record_batch([
                b.column(0), pa.ListArray.from_arrays(ends, pa.array(pairs % (len(terms) + 1), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["id", "terms", "counts"])

    return docs.select("id", "text").mapInArrow(run, "id long, terms array<int>, counts array<int>")


def document_frequencies(counts: DataFrame, n_terms: int) -> np.ndarray:
    """In how many rows of ``counts`` each term occurs. Every task adds up its own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_terms, np.int64)
        for b in batches:
            seen += np.bincount(b.column(0).flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(some), pa.array(seen[some])], ["term", "n"])

    out = np.zeros(n_terms)
    parts = counts.select("terms").mapInArrow(run, "term long, n long")
    for r in parts.groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r.term] = r.n
    return out


class BlockMaxIndex:
    """Examples as postings by term, with the largest weight of each term in each block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        sizes = [len(t) for t, _ in vectors]
        example = np.repeat(np.arange(len(vectors)), sizes)
        term = np.concatenate([t for t, _ in vectors]) if vectors else np.empty(0, int)
        weight = np.concatenate([w for _, w in vectors]) if vectors else np.empty(0)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.largest = np.zeros((n_terms, -(-len(vectors) // BLOCK)))
        np.maximum.at(self.largest, (term, example // BLOCK), weight)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above zero, all that are as near as the last of
        them, and their cosines."""
        bound = weights @ self.largest[terms]
        # The most promising blocks set the mark that any other block must be able to reach.
        first = bound >= np.partition(bound, -min(4, len(bound)))[-min(4, len(bound))]
        found, cosine = self._scored(terms, weights, first & (bound > 0))
        mark = np.partition(cosine, -k)[-k] - SAME if len(cosine) >= k else 0
        more = ~first & (bound >= mark) & (bound > 0)
        if more.any():
            also, cosines = self._scored(terms, weights, more)
            found, cosine = np.concatenate([found, also]), np.concatenate([cosine, cosines])
        if len(cosine) > k:
            near = cosine >= np.partition(cosine, -k)[-k] - SAME
            found, cosine = found[near], cosine[near]
        best = np.lexsort((found, -cosine.round(DIGITS)))
        return found[best], cosine[best]

    def _scored(self, terms, weights, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = [slice(self.start[t], self.start[t + 1]) for t in terms]
        example = np.concatenate([self.example[x] for x in lists])
        part = np.concatenate([w * self.weight[x] for w, x in zip(weights, lists)])
        inside = blocks[example // BLOCK]
        score = np.bincount(example[inside], part[inside])
        found = np.flatnonzero(score)
        return found, score[found]


def _vector(terms, counts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms = np.asarray(terms, dtype=int)
    weights = (1 + np.log(np.asarray(counts, dtype=float))) * idf[terms]
    return terms, weights / (np.sqrt((weights ** 2).sum()) or 1)


class NearestVotes:
    """Scores a text by its nearest examples (id, terms, counts, label)."""

    def __init__(self, examples: list, idf: np.ndarray):
        self.idf = idf
        label = np.array([e.label for e in examples], dtype=float)
        empty = np.array([not e.terms for e in examples], dtype=bool)
        self.average = float(label.mean()) if len(label) else 0.0
        # Texts without any telling term are as toxic as such examples are.
        self.without = float((label[empty].sum() + self.average) / (empty.sum() + 1))
        # Equal examples are one entry. Those with the same leading terms share blocks, which
        # keeps the bounds tight.
        equal: dict[tuple, list] = {}
        for e in sorted((e for e in examples if e.terms), key=lambda e: (list(e.terms), list(e.counts), e.id)):
            equal.setdefault((tuple(e.terms), tuple(e.counts)), []).append(e)
        vectors = [_vector(*key, idf) for key in equal]
        self.ids = [[e.id for e in same[:NEIGHBOURS]] for same in equal.values()]
        self.size = np.array([len(same) for same in equal.values()], dtype=float)
        self.toxic = np.array([sum(e.label for e in same) for same in equal.values()], dtype=float)
        self.index = BlockMaxIndex(vectors, len(idf))
        self.pull = 1.0
        votes = []
        held = [(i, label) for i, same in enumerate(equal.values()) for label in sorted(e.label for e in same)]
        for i, label in held[::max(1, len(held) // 1000)]:
            found, cosine = self._nearest(*vectors[i], NEIGHBOURS + 1)
            own = cosine[found == i].sum()  # the example itself has no vote
            votes.append((cosine @ self.toxic[found] - own * label, cosine @ self.size[found] - own, label))
        if votes:
            yes, all_, truth = np.array(votes).T

            def loss(pull):
                p = np.clip((yes + pull * self.average) / (all_ + pull), 1e-6, 1 - 1e-6)
                return -(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean()

            self.pull = min((0.1, 0.3, 1.0, 3.0, 10.0), key=loss)

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries that hold the k nearest examples and all as near as the last of them."""
        found, cosine = self.index.nearest(terms, weights, k)
        last = np.searchsorted(np.cumsum(self.size[found]), k)
        near = cosine >= (cosine[last] - SAME if last < len(cosine) else 0)
        return found[near], cosine[near]

    def score(self, terms, counts) -> tuple[float, list[int]]:
        if not len(terms):
            return self.without, []
        found, cosine = self._nearest(*_vector(terms, counts, self.idf), NEIGHBOURS)
        score = (cosine @ self.toxic[found] + self.pull * self.average) / (cosine @ self.size[found] + self.pull)
        evidence = [i for entry in found[:NEIGHBOURS] for i in self.ids[entry]][:NEIGHBOURS]
        return round(float(np.clip(score, 0, 1)), DIGITS), evidence


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """(doc_id, score, evidence) of every row: how likely its text is toxic, from 0 to
    1, and the ids of the examples that say so, nearest first. Examples that are as near
    as the last one asked for have a vote too, so that no score depends on ids.

    Learns from up to ``most_examples`` rows of ``labels`` that have a label and an
    id found in ``docs``, chosen by a hash of the id. NULL and empty texts, and
    texts without any telling term, get the share of toxic ones among such
    examples. Without labelled rows all scores are 0."""
    rows = packed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("example"))
              .agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("example"), "example").limit(most_examples))
    chosen = F.broadcast(stored(chosen, "toxicity-examples"))  # bounded by most_examples
    terms = telling_terms(rows.join(chosen, F.col("id") == F.col("example")).select("text", "label"))
    counts = stored(term_counts(rows, terms), "toxicity-terms")
    idf = np.log((1 + counts.count()) / (1 + document_frequencies(counts, len(terms)))) + 1
    examples = (counts.join(chosen, F.col("id") == F.col("example"))
                .dropDuplicates(["id"]).select("id", "terms", "counts", "label").collect())
    votes = NearestVotes(examples, idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple[float, list[int]]] = {}  # many texts hold the same few terms
        for b in batches:
            scored = []
            for key in zip(map(tuple, b.column(1).to_pylist()), map(tuple, b.column(2).to_pylist())):
                if key not in known:
                    known = known if len(known) < 100_000 else {}
                    known[key] = votes.score(*key)
                scored.append(known[key])
            yield pa.record_batch([b.column(0), pa.array([s for s, _ in scored], pa.float64()),
                                   pa.array([e for _, e in scored], pa.list_(pa.int64()))],
                                  ["doc_id", "score", "evidence"])

    return counts.mapInArrow(run, "doc_id long, score double, evidence array<long>")


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The documents whose text scores below ``least``. Each row is judged by its own text,
    whether it has an id, shares it or not."""
    key = row_key(id_col, text_col)
    keyed = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
             .join(keyed.select("key", "id"), F.col("_id") == F.col("id")).select("key", "label"))
    scores = score_toxicity(keyed, known, "key", "text", "label")
    gone = stored(scores.where(F.col("score") >= least).select(F.col("doc_id").alias("_gone")).distinct(),
                  "toxic-documents")
    return docs.join(gone, key == F.col("_gone"), "left_anti")
