"""Score texts for quality with histogram gradient-boosted trees over text statistics.

The trees are complete and stored level by level in flat arrays, so a batch of
texts walks down all at once: the children of node i are 2i + 1 and 2i + 2."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import packed, words_of
from voucherlens.session import stored

#: Labelled rows that the trees are fitted on, chosen by a hash of their id.
MOST_EXAMPLES = 20_000
TREES, DEPTH, BINS, RATE, LEAST_ROWS, SMOOTH = 80, 4, 64, 0.15, 20, 5.0


def _byte_classes() -> np.ndarray:
    """Kinds of bytes by column: upper case, lower case, digits, spaces, line ends,
    sentence marks, other marks, and bytes of characters beyond ASCII."""
    table = np.zeros((256, 8))
    for i in range(256):
        c = chr(i)
        kind = (7 if i > 127 else 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else
                4 if c == "\n" else 3 if c.isspace() else 5 if c in ".,;:?'\"()-" else 6)
        table[i, kind] = 1
    return table


BYTE_CLASSES = _byte_classes()
STATISTICS = 17


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS numbers for each text."""
    words, offsets = words_of(texts)
    n = np.diff(offsets)
    coded = words.dictionary_encode()
    codes, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary) + 1
    pairs, counts = np.unique(np.repeat(np.arange(len(n)), n) * size + codes, return_counts=True)
    most = np.zeros(len(n))
    np.maximum.at(most, pairs // size, counts)
    distinct = np.bincount(pairs // size, minlength=len(n))
    out = np.zeros((len(n), STATISTICS))
    for i, text in enumerate(texts.to_pylist()):
        raw = text.encode()
        lines = text.split("\n")
        bytes_ = np.frombuffer(raw, np.uint8)
        out[i, :8] = np.bincount(bytes_, minlength=256) @ BYTE_CLASSES / max(len(raw), 1)
        out[i, 8:12] = (np.log1p(len(raw)), len(set(lines)) / len(lines), len(raw) / len(lines),
                        (bytes_[1:] == bytes_[:-1]).mean() if len(raw) > 1 else 0)
    some = np.maximum(n, 1)
    out[:, 12:] = np.stack([np.log1p(n), distinct / some, most / some, np.expm1(out[:, 8]) / some,
                            most], axis=1)
    return out


class BoostedTrees:
    """Trees for the chance of a label 1, by logistic loss."""

    def __init__(self, rows: np.ndarray, label: np.ndarray):
        n, width = rows.shape
        inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
        self.feature = np.zeros((TREES, inner), np.int64)
        self.cut = np.full((TREES, inner), np.inf)
        self.leaf = np.zeros((TREES, leaves))
        mean = (label.sum() + 0.5) / (n + 1)
        self.start = float(np.log(mean / (1 - mean)))
        if n == 0 or label.min() == label.max():
            return
        cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], axis=1)
        flat = binned + np.arange(width) * BINS
        margin = np.full(n, self.start)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            slope, curve, node = label - p, p * (1 - p), np.zeros(n, np.int64)
            for level in range(DEPTH):
                first, m = 2 ** level - 1, 2 ** level
                place = ((node - first)[:, None] * (width * BINS) + flat).ravel()
                sums = [np.bincount(place, weights=np.repeat(w, width), minlength=m * width * BINS)
                        .reshape(m, width, BINS).cumsum(axis=2) for w in (slope, curve, np.ones(n))]
                (g, h, c), (ga, ha, ca) = sums, (s[:, :, -1:] for s in sums)
                gain = g ** 2 / (h + SMOOTH) + (ga - g) ** 2 / (ha - h + SMOOTH) - ga ** 2 / (ha + SMOOTH)
                gain[(c < LEAST_ROWS) | (ca - c < LEAST_ROWS)] = 0
                gain = gain[:, :, :-1].reshape(m, -1)
                best = gain.argmax(axis=1)
                split = gain[np.arange(m), best] > 1e-9
                feature, bin_ = best // (BINS - 1), best % (BINS - 1)
                self.feature[t, first:first + m] = feature
                self.cut[t, first:first + m] = np.where(split, cuts[bin_, feature], np.inf)
                f, c = self.feature[t, node], self.cut[t, node]
                node = 2 * node + 1 + (rows[np.arange(n), f] > c)
            at = node - inner
            self.leaf[t] = RATE * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + SMOOTH)
            margin += self.leaf[t, at]

    def score(self, rows: np.ndarray) -> np.ndarray:
        every, margin = np.arange(len(rows)), np.full(len(rows), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """(doc_id, score) of every row: how likely its text is of good quality, from 0 to 1.

    Learns from up to ``most_examples`` rows of ``labels`` with a label and an id found
    in ``docs``. NULL text counts as empty and is scored like any text. Without
    labels every score is one half; repeated rows get equal scores."""
    rows = packed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("example"))
              .agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("example"), "example").limit(most_examples))
    chosen = F.broadcast(stored(chosen, "quality-examples"))  # bounded by most_examples

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = pa.FixedSizeListArray.from_arrays(pa.array(statistics(b.column(0)).ravel()), STATISTICS)
            yield pa.record_batch([b.column(1), values.cast(pa.list_(pa.float64()))], ["label", "values"])

    examples = (rows.join(chosen, F.col("id") == F.col("example")).select("text", "label")
                .mapInArrow(measure, "label double, values array<double>").toArrow())
    label = examples.column("label").to_numpy()
    values = np.array(examples.column("values").to_pylist(), float).reshape(len(label), STATISTICS)
    order = np.lexsort(values.T)  # the order in which tasks end must not change the sums
    trees = BoostedTrees(values[order], label[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b.column(0), pa.array(trees.score(statistics(b.column(1))))],
                                  ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")
