"""Helpers shared by the text operators: reading, packing rows, and tokens in Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, row): the id and text that an operator works on, NULL text as
    empty, with all of the input's columns kept together in ``row``, so that no
    column of the input can clash with one the operator adds."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number for each row by its id and text, for rows that may lack or share an id."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


#: Bytes of text that a task takes apart at once; words and their numbers take many times that.
BYTES_AT_ONCE = 2 << 20


def in_pieces(batches: Iterator[pa.RecordBatch], column: int,
              most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``most`` bytes in ``column``, or one row if
    it is longer, so that many long texts are never held taken apart at once."""
    for b in batches:
        size = pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size, dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
        for a, z in zip(starts, [*starts[1:], b.num_rows]):
            yield b.slice(a, z - a)


def byte_table(separators: str = "") -> np.ndarray:
    """What each byte of a text becomes: A-Z in lower case, ``separators`` a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[ord(c) for c in separators]] = 32
    return table


#: Words are runs of anything but ASCII white space.
ANY_WORD = byte_table()
#: Words are runs of letters and digits; all characters beyond ASCII count as letters.
ALPHANUMERIC = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def words_of(texts: pa.Array, table: np.ndarray = ANY_WORD) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the offsets at which each text's words start and
    end. A-Z are lower-cased; other letters stay. Texts must not hold NULL."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    changed = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(ends - ends[0]), pa.py_buffer(table[data])])
    lists = pc.ascii_split_whitespace(changed)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    # White space at either end of a text leaves an empty piece there.
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not full.all():
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        words = words.filter(pa.array(full))
    return words, offsets


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets, 0 where there are none."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(owner, weights=values, minlength=len(sizes))
