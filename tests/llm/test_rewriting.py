"""Near duplicates by MinHash, conversation repair and fill-in-the-middle texts against
plain versions, on small made-up rows with NULLs, empty texts, repeated rows, rows without
an id and clashing column names."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import combinations

import numpy as np
import pytest

from voucherlens.llm.conversations import Notes, conversation_report, repair_conversations
from voucherlens.llm.fill_in_middle import LineIndex, fill_in_middle, original_text
from voucherlens.llm.minhash import minhash_duplicates

DOCS = "doc_id long, text string, n long, value string, key string, output string"
TURNS = "conv_id long, turn long, role string, text string, at string, fault string"


def doc_rows(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "x", "x") for i, t in rows], DOCS)


# ------------------------------------------------------------------ near duplicates

def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(rows, percent=85):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        union = len(sets[a] | sets[b])
        if union and 100 * len(sets[a] & sets[b]) >= percent * union:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.fixture(scope="module")
def copies():
    """Groups of copies with a few words changed, near the limit on either side."""
    rng, rows = random.Random(3), []
    words = [f"{a}{b}" for a in ("ka", "Lé", "mi", "so") for b in range(90)]
    for group in range(3):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(40):
            changed = list(base)
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(120)] = rng.choice(words)
            rows.append(" ".join(changed))
    rows += [None, "", " \t", "one two", "ONE  two", "one two three", rows[0].upper().replace("É", "é")]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_minhash_groups_equal_all_pairs(spark, copies):
    expected = groups_by_all_pairs(copies)
    # Groups of more than about ten documents are split over tasks.
    got = minhash_duplicates(doc_rows(spark, copies), part=11_000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected
    assert len({c for _, c, _ in expected.values()}) < len(copies) - 30


def test_minhash_rows_without_or_with_equal_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "x y"), (7, "A b c d e f"), (None, "alone"), (None, "")]
    got = minhash_duplicates(doc_rows(spark, rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (None, 2, 4, False), (4, 2, 4, True), (4, 1, 4, True), (7, 2, 4, False), (None, 1, None, True),
        (None, 0, None, True)}
    assert minhash_duplicates(doc_rows(spark, [])).isEmpty()


# ------------------------------------------------------------------ conversations

def cheapest_repair(rows):
    """Search all edits by price, then by their initials."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        price, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return price, audit, "\n".join(out), faults, rows
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        steps = [("I", 3, i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            steps.append(("D", 4, i + 1, None, ""))
            if faults[i] not in ("blank", "duplicate"):
                extra, text = 3 * (faults[i] == "truncated"), rows[i][2]
                steps.append(("K", extra, i + 1, rows[i][1], text))
                steps += [("R", 3 + extra, i + 1, role, text) for role in ("user", "assistant")]
        for op, cost, at, role, text in steps:
            after = roles if role is None else roles + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", after):
                kept = out if role is None else (*out, f"{role}:{text}")
                heapq.heappush(queue, (price + cost, audit + op, at, after, kept))


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns with faults of every kind."""
    rng = random.Random(1)
    roles = ["user", "user", "assistant", "assistant", "system", None, "", "tool"]
    texts = ["a.", "b!", "c?", "d", "é", " ", "", None, "f. \n", "g.", "h.", "i."]
    return [(c or None, rng.choice([None, 0, 1, 2, 3, 4, 5, 6, 9]), rng.choice(roles), rng.choice(texts))
            for c in range(150) for _ in range(rng.randrange(1, 9))]


def turn_rows(spark, rows):
    return spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS)


def test_conversation_repair_is_the_cheapest(spark, turns):
    got = {r.conv_id: r for r in conversation_report(turn_rows(spark, turns)).collect()}
    for conversation in {t[0] for t in turns}:
        price, audit, text, faults, rows = cheapest_repair([t[1:] for t in turns if t[0] == conversation])
        r, numbers = got[conversation], {t for t, _, _ in rows if t is not None}
        assert (r.cost, r.audit, r.repaired_sha256) == (price, audit, hashlib.sha256(text.encode()).hexdigest())
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repaired_turns_and_lost_conversations(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes.")]
    repaired = repair_conversations(turn_rows(spark, rows)).orderBy("at", "place").collect()
    assert [(r.at, r.edit, r.role, r.text, r.price) for r in repaired] == [
        (1, "K", "user", "Hello there.", 0), (2, "I", "assistant", "", 3), (2, "K", "user", "Anyone?", 0),
        (3, "K", "assistant", "Yes.", 0)]
    named = conversation_report(turn_rows(spark, rows), turn_rows(spark, [(1, 0, "", ""), (8, 0, "", "")])).collect()
    lost = next(r for r in named if r.conv_id == 8)
    assert tuple(lost) == (8, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversation_report(turn_rows(spark, [])).isEmpty()


def test_notes_of_long_conversations_go_to_a_file():
    notes = Notes(in_memory=4)
    for i in range(11):
        notes.add(i)
    assert notes.file is not None and list(notes.backward()) == list(range(10, -1, -1))


# ------------------------------------------------------------------ fill in the middle

def test_lines_found_through_blocks():
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choice("ab\n\né日😀") for _ in range(rng.randrange(60)))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        index = LineIndex(np.frombuffer(text.encode(), np.uint8), block=rng.choice([1, 3, 8, 64]))
        assert index.lines == len(lines)
        assert [index.chars_before(k) for k in range(len(lines) + 1)] == [
            len("".join(lines[:k])) for k in range(len(lines) + 1)]


def test_fill_in_middle_and_back(spark):
    rng = random.Random(5)
    texts = ["", None, "one line", "\n", "\n\n\n", "holds <S> already\nsecond\n", "ends in <\n<P\nS>\n", "x\r\ny" * 9000]
    texts += ["".join(rng.choice("ab \n\né😀<>PSM") for _ in range(rng.randrange(200))) for _ in range(80)]
    rows = [*enumerate(texts), (None, "no\nid\n"), (3, "again\n3")]
    got = fill_in_middle(doc_rows(spark, rows), seed=7, rate=90, spm_rate=50)
    got = got.select("*", original_text("output", "form").alias("back")).collect()
    expected = []
    for i, text in rows:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)]
        low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        p, m, s = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
        if not text or h[2] % 100 >= 90 or any(marker in text for marker in ("<P>", "<S>", "<M>")):
            expected.append((i, len(lines), "plain", None, None, text, text))
        elif h[3] % 100 < 50:
            expected.append((i, len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
        else:
            expected.append((i, len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert {e[2] for e in expected} == {"plain", "spm", "psm"}
    assert fill_in_middle(doc_rows(spark, [])).isEmpty()
