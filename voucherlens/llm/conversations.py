"""Repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns by
turns. A turn can be kept, given the other role or deleted, and an empty turn can be
inserted; each edit has a price. Every conversation's turns lie together in one sorted
stream, from the last turn to the first. For each point that the roles can have
reached, the stream carries the least price of all that follows, across the Arrow
batches, and notes two bytes for each turn: the best edit at each such point. At the first
turn the notes are followed back. They go to a file where a conversation is very long,
so that memory stays bounded.

Equally cheap edits are told apart by their initials, the first in ASCII order.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlens.session import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

# What the roles so far amount to: nothing, a system turn, up to a user's or up to an
# assistant's turn. A conversation may end at the first and the last of these.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The point after each role that may follow.
AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an inserted or changed turn gets at each point.
NEW_ROLE = ("user", "user", "assistant", "user")
OPS = "DIKR"
#: Prices at the end of a conversation, with the turns still to be inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Set in the note on a system turn.
SYSTEM_TURN = 1 << 8
#: Notes kept in memory, and edits given out at a time.
NOTES, BATCH = 1 << 24, 1 << 14


@lru_cache(maxsize=1 << 16)
def _before(later: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """Least prices from each point before a turn, less the smallest of them, given those
    after it; and the best edit at each point, two bits each."""
    price = []
    for point in range(4):
        edits = {"D": DELETE + later[point]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            if initial in AFTER[point]:
                edits["K"] = KEEP + extra + later[AFTER[point][initial]]
            edits["R"] = REROLE + extra + later[AFTER[point][NEW_ROLE[point][0]]]
        price.append(edits)
    least = [min(edits.values()) for edits in price]
    for _ in range(3):  # a turn inserted first may be followed by more
        for point in range(4):
            through = INSERT + least[AFTER[point][NEW_ROLE[point][0]]]
            price[point]["I"] = through
            least[point] = min(least[point], through)
    best = 0
    for point in range(4):
        op = min(op for op, cost in price[point].items() if cost == least[point])
        best |= OPS.index(op) << 2 * point
    return tuple(cost - min(least) for cost in least), best


class Notes:
    """Small numbers that are written forward and read backward, in a file once there
    are many."""

    def __init__(self, in_memory: int = NOTES):
        self.file, self.recent, self.in_memory = None, array("H"), in_memory

    def add(self, note: int) -> None:
        self.recent.append(note)
        if len(self.recent) >= self.in_memory:
            self.file = self.file or tempfile.TemporaryFile()
            self.recent.tofile(self.file)
            self.recent = array("H")

    def backward(self) -> Iterator[int]:
        yield from reversed(self.recent)
        if self.file is not None:
            size = self.in_memory * self.recent.itemsize
            for start in range(self.file.tell() - size, -1, -size):
                self.file.seek(start)
                yield from reversed(array("H", self.file.read(size)))
            self.file.close()


def _edits(notes: Notes) -> Iterator[tuple[int, int, str, str | None]]:
    """(turn's number, place, edit, new role) in order. An inserted turn has the number
    of the one it stands before, and a smaller place."""
    point, at = START, 0
    for note in notes.backward():
        at, place, op = at + 1, 0, "I"
        while op == "I":
            op = OPS[note >> 2 * point & 3]
            yield at, place, op, NEW_ROLE[point] if op in "IR" else None
            if op != "D":
                is_system = op == "K" and note & SYSTEM_TURN
                point = SYSTEM if is_system else AFTER[point][NEW_ROLE[point][0]]
            place += 1
    place = 0
    while AT_END[point]:
        yield at + 1, place, "I", NEW_ROLE[point]
        point, place = AFTER[point][NEW_ROLE[point][0]], place + 1


def _numbered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with their number, fault and what precedes them. Turns of one number
    stand in order of role and text, so that equal ones are neighbours."""
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    return (rows.select("*", F.row_number().over(in_order).cast("long").alias("at"),
                        F.substring("role", 1, 1).alias("initial"),
                        F.lag(F.substring("role", 1, 1)).over(in_order).alias("initial_before"),
                        F.lag("turn").over(in_order).alias("turn_before"))
            .withColumn("fault", F.when(last == "", "blank")
                        .when(F.row_number().over(alike) > 1, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated")))


def _cheapest_edits(numbered: DataFrame) -> DataFrame:
    """(conv_id, at, place, edit, role) of every conversation's cheapest edits."""
    id_type = numbered.schema["conv_id"].dataType
    schema = f"conv_id {id_type.simpleString()}, at long, place int, edit string, role string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []

        def full_batches(conversation: object, notes: Notes | None, least: int) -> Iterator[pa.RecordBatch]:
            for edit in _edits(notes) if notes else ():
                found.append((conversation, *edit))
                if len(found) >= least:
                    yield given()

        def given() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
            found.clear()
            return pa.record_batch(columns, ["conv_id", "at", "place", "edit", "role"])

        current, notes, later = None, None, AT_END
        types = None
        for batch in batches:
            types = types or [batch.schema.types[0], pa.int64(), pa.int32(), pa.string(), pa.string()]
            for conversation, initial, fault in zip(*(c.to_pylist() for c in batch.columns[:3])):
                if notes is None or conversation != current:
                    yield from full_batches(current, notes, BATCH)
                    current, notes, later = conversation, Notes(), AT_END
                later, best = _before(later, initial, fault)
                notes.add(best | (SYSTEM_TURN if initial == "s" else 0))
        yield from full_batches(current, notes, BATCH)
        if found:
            yield given()

    return (numbered.select("conv_id", "initial", "fault", "at").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("at").desc()).mapInArrow(run, schema))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, at, place, edit, role, text, price): the edited turns of every
    conversation, ordered by ``at`` and ``place``. Deleted turns are listed too, with the
    edit ``D``; without them the rest is the repaired conversation.

    Blank turns, and turns whose role and text stood earlier in the conversation, are
    always deleted. A turn that doesn't end in a full stop, exclamation or question mark
    is truncated; keeping it costs extra, and its text stays as it is. NULL roles and texts
    count as one space. Turns without a number come first; turns with equal numbers stand in
    order of role and text. Turns without a conversation form one conversation."""
    return _repaired(stored(_numbered(turns, id_col, turn_col, role_col, text_col), "numbered-turns"))


def _repaired(numbered: DataFrame) -> DataFrame:
    turns = numbered.select(F.col("conv_id").alias("_conv"), F.col("at").alias("_at"),
                            F.col("role").alias("_role"), F.col("text").alias("_text"), "fault")
    price = F.create_map(*[F.lit(x) for pair in zip(OPS, (DELETE, INSERT, KEEP, REROLE)) for x in pair])
    inserted = F.col("edit") == "I"
    truncated = (F.col("fault") == "truncated") & F.col("edit").isin("K", "R")
    return (_cheapest_edits(numbered)
            .join(turns, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at"))
                  & ~inserted, "left")
            .select("conv_id", "at", "place", "edit", F.coalesce("role", "_role").alias("role"),
                    F.coalesce("_text", F.lit("")).alias("text"),
                    (price[F.col("edit")] + F.when(truncated, TRUNCATED).otherwise(0)).alias("price")))


def _digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256): the edits' initials, and a hash of the repaired
    turns, taken turn by turn."""
    id_type = repaired.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, digest, is_first = None, None, None, True

        def given(id_arrow: pa.DataType) -> pa.RecordBatch:
            return pa.record_batch([pa.array([current], id_arrow), pa.array([audit.decode()]),
                                    pa.array([digest.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

        for batch in batches:
            id_arrow = batch.schema.types[0]
            for conversation, edit, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if audit is None or conversation != current:
                    if audit is not None:
                        yield given(id_arrow)
                    current, audit, digest, is_first = conversation, bytearray(), hashlib.sha256(), True
                audit += edit.encode()
                if edit != "D":
                    digest.update(f"{'' if is_first else chr(10)}{role}:{text}".encode())
                    is_first = False
        if audit is not None:
            yield given(id_arrow)

    return (repaired.select("conv_id", "edit", "role", "text", "at", "place").repartition("conv_id")
            .sortWithinPartitions("conv_id", "at", "place")
            .mapInArrow(run, f"conv_id {id_type.simpleString()}, audit string, repaired_sha256 string"))


def conversation_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                        turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and its repair.

    ``gaps`` counts the numbers missing between the first and the last turn; ``blank``,
    ``duplicate`` and ``truncated`` the turns with that fault, each turn by the first that
    holds; ``illegal`` the neighbours whose roles can't follow each other. ``cost`` is the
    price of the cheapest edits, ``audit`` their initials, ``repaired_sha256`` the hash
    of the repaired turns as ``role:text`` lines. ``conversations`` may name
    conversations that have no turns left; they get zeros and the hash of no text."""
    numbered = stored(_numbered(turns, id_col, turn_col, role_col, text_col), "numbered-turns")
    repaired = stored(_repaired(numbered), "repaired-turns")
    is_new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    follows = F.concat("initial_before", "initial").isin("su", "ua", "au")

    def count(condition: F.Column) -> F.Column:
        return F.count(F.when(condition, True))

    faults = numbered.groupBy(F.col("conv_id").alias("_faults")).agg(
        (F.max("turn") - F.min("turn") + 1 - count(is_new_turn)).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(~follows).alias("illegal"))
    costs = repaired.groupBy(F.col("conv_id").alias("_costs")).agg(F.sum("price").alias("cost"))
    digests = _digests(repaired).withColumnRenamed("conv_id", "_digests")
    out = (numbered.select("conv_id") if conversations is None
           else conversations.select(F.col(id_col).alias("conv_id"))).distinct()
    for part, key in ((faults, "_faults"), (costs, "_costs"), (digests, "_digests")):
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col(key)), "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select("conv_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
