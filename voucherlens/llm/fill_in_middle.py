"""Fill-in-the-middle training texts: a text is cut into prefix, middle and suffix at
line ends, and the parts are put in an order in which the middle comes last.

Cuts are given as numbers of lines, which can lie anywhere in a text of any length.
The text is taken as fixed blocks, and two Fenwick trees over them hold how many
lines end in a block and how many code points start there. Descending the tree by
halves finds the block of a cut; only that block is then read line by line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes in a block.
BLOCK = 4096
CUTS_TYPE = "struct<n: long, prefix_chars: long, middle_chars: long>"


class LineIndex:
    """Finds line ends in a UTF-8 text. A last line without a line break is a line too."""

    def __init__(self, data: np.ndarray, block: int = BLOCK):
        self.data, self.block = data, block
        starts = np.arange(0, len(data), block)
        self.line_tree = self._tree(data == 10, starts)
        self.char_tree = self._tree((data & 0xC0) != 0x80, starts)
        breaks = self._total(self.line_tree)
        self.breaks, self.lines = breaks, breaks + int(len(data) > 0 and data[-1] != 10)

    @staticmethod
    def _tree(flags: np.ndarray, starts: np.ndarray) -> list[int]:
        """Node i holds the sum over as many blocks, up to block i, as i's lowest bit says."""
        tree = [0, *(np.add.reduceat(flags, starts, dtype=np.int64).tolist() if len(starts) else [])]
        for i in range(1, len(tree)):
            above = i + (i & -i)
            if above < len(tree):
                tree[above] += tree[i]
        return tree

    @staticmethod
    def _total(tree: list[int]) -> int:
        i, total = len(tree) - 1, 0
        while i:
            total, i = total + tree[i], i & (i - 1)
        return total

    def chars_before(self, lines: int) -> int:
        """Code points in the first ``lines`` lines."""
        if lines > self.breaks:
            return self._total(self.char_tree)
        if lines == 0:
            return 0
        at, chars, left = 0, 0, lines
        step = 1 << (len(self.line_tree) - 1).bit_length()
        while step:
            if at + step < len(self.line_tree) and self.line_tree[at + step] < left:
                at += step
                left -= self.line_tree[at]
                chars += self.char_tree[at]
            step >>= 1
        part = self.data[at * self.block:(at + 1) * self.block]
        end = np.flatnonzero(part == 10)[left - 1] + 1
        return chars + int(np.count_nonzero((part[:end] & 0xC0) != 0x80))


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of lines, and code points in prefix and middle, of each text cut after
    ``first`` and ``second`` lines, each taken modulo the number of possible cuts."""
    found = []
    for text, a, b in zip(texts, first.to_pylist(), second.to_pylist()):
        buffer = text.as_buffer()
        index = LineIndex(np.frombuffer(buffer, np.uint8) if buffer.size else np.zeros(0, np.uint8))
        low, high = sorted((a % (index.lines + 1), b % (index.lines + 1)))
        start = index.chars_before(low)
        found.append((index.lines, start, index.chars_before(high) - start))
    columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))]
    return pa.StructArray.from_arrays(columns, ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    ``n`` is the text's number of lines. ``rate`` percent of the texts are cut, of
    these ``spm_rate`` percent in the order suffix, prefix, middle (``spm``), the others
    prefix, suffix, middle (``psm``). Cuts and order follow from ``seed`` and the id, so
    rows that share an id are cut by the same numbers, as are all rows without an id.
    Empty and NULL texts, and texts that hold one of the markers, stay as they are
    (``plain``; no prefix or middle). Other columns of the input are not read."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("digest", digest)
            .select("id", "text", *[h.alias(f"h{i + 1}") for i, h in enumerate(numbers)]))
    text = F.col("text")
    plain = ((text == "") | (F.col("h3") % 100 >= rate)
             | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE))
    cut = (rows.withColumn("form", F.when(plain, "plain").when(F.col("h4") % 100 < spm_rate, "spm")
                           .otherwise("psm"))
           .withColumn("cuts", F.arrow_udf(_cuts, CUTS_TYPE)("text", "h1", "h2")))
    start, size = F.col("cuts.prefix_chars").cast("int"), F.col("cuts.middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, size)
    suffix = F.substring(text, start + size + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm",
                    F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    is_cut = F.col("form") != "plain"
    return cut.select(F.col("id").alias("doc_id"), F.col("cuts.n").alias("n"), "form",
                      F.when(is_cut, F.col("cuts.prefix_chars")).alias("prefix_chars"),
                      F.when(is_cut, F.col("cuts.middle_chars")).alias("middle_chars"),
                      output.alias("output"))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` of, from the markers alone."""
    out = F.col(output)

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(out, start, -1), end, 1)

    middle = F.substring_index(out, MIDDLE, -1)
    return (F.when(F.col(form) == "plain", out)
            .when(F.col(form) == "psm",
                  F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
