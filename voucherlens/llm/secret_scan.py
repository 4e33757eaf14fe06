"""Find credentials in texts with a trigram inverted index.

A regular expression is slow to run over every text. From each rule's expression
a Boolean query over trigrams is derived: a text that matches must hold, for
every clause, all trigrams of one of its alternatives. The index lists the
documents in which each of the queried trigrams occurs; intersecting those
postings leaves the few documents on which the expression is run. A rule whose
expression has no mandatory trigram, such as a run of hexadecimal digits, is run
on every text.

Only DataFrame functions are used on the data; the expressions themselves are
analysed once, before the job starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import packed
from voucherlens.session import stored


@dataclass(frozen=True)
class Rule:
    """Text matching ``pattern`` is a secret of this ``kind`` if the part caught by
    ``group`` has at least ``least`` characters. A shorter match is dropped and the
    search goes on behind it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run of 24 or more is matched whole, so shorter runs need not be caught first.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_web", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

MOST_ALTERNATIVES = 8


def _spelled(node) -> set[str] | None:
    """All strings that one element of an expression can match, or None if it can't
    be spelled out in a few."""
    op, arg = node
    if op is sre.LITERAL:
        return {chr(arg).lower()}
    if op is sre.IN and all(k is sre.LITERAL for k, _ in arg):
        return {chr(v).lower() for _, v in arg}
    if op is sre.SUBPATTERN:
        return _spelled_all(arg[3])
    if op is sre.BRANCH:
        parts = [_spelled_all(branch) for branch in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is sre.MAX_REPEAT and arg[:2] == (0, 1):
        inner = _spelled_all(arg[2])
        return None if inner is None else inner | {""}
    return None


def _spelled_all(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        more = _spelled(node)
        if more is None or len(out) * len(more) > MOST_ALTERNATIVES:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Clauses that must all hold for a text to match: each is a list of
    alternatives, each a set of trigrams that must all occur. Empty when the
    expression forces no trigram. Trigrams are in lower case."""
    clauses, run = [], {""}

    def close() -> None:
        grams = [{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(run)]
        if all(grams):
            clauses.append(grams)

    def walk(nodes) -> None:
        nonlocal run
        for node in nodes:
            more = _spelled(node)
            if more is not None and len(run) * len(more) <= MOST_ALTERNATIVES:
                run = {a + b for a in run for b in more}
                continue
            close()
            run = more if more is not None and len(more) <= MOST_ALTERNATIVES else {""}
            if more is None and node[0] is sre.SUBPATTERN:
                walk(node[1][3])
                close()
                run = {""}

    walk(sre_parser.parse(pattern))
    close()
    return clauses


def _postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """(trigram, id): the inverted index over the trigrams that queries ask for."""
    # Bound to a lambda's variable, the text is put into lower case once, not once a trigram.
    held = F.transform(F.array(F.lower("text")), lambda low: F.array_compact(
        F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams])))
    return docs.select("id", F.explode(held[0]).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(id, kinds): per document, the rules whose trigram query its postings meet."""
    terms = [(r.kind, c, a, t) for r in rules for c, clause in enumerate(trigram_query(r.pattern))
             for a, grams in enumerate(clause) for t in sorted(grams)]
    sizes = {r.kind: len(trigram_query(r.pattern)) for r in rules}
    spark = docs.sparkSession
    asked = spark.createDataFrame(terms, "kind string, clause int, alternative int, trigram string")
    need = asked.groupBy("kind", "clause", "alternative").agg(F.count(F.lit(1)).alias("need"))
    clauses = spark.createDataFrame(list(sizes.items()), "kind string, clauses int")
    asked = asked.join(need, ["kind", "clause", "alternative"]).join(clauses, "kind")
    # One row per trigram of the rules: bounded by the rules, not by the data.
    met = (_postings(docs, sorted({t for *_, t in terms})).distinct()
           .join(F.broadcast(asked), "trigram")
           .groupBy("id", "kind", "clauses", "clause", "alternative", "need")
           .agg(F.count(F.lit(1)).alias("met")).where(F.col("met") == F.col("need"))
           .groupBy("id", "kind", "clauses").agg(F.count_distinct("clause").alias("held"))
           .where(F.col("held") == F.col("clauses")))
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, order: int) -> Column:
    """Spans of a rule's matches: the text is split at the matches, and adding up the
    lengths of the pieces and matches gives each place in code points."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    pieces = F.split(text, rule.pattern, -1)
    matches = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                         lambda m, v: F.struct(F.char_length(m).alias("long"),
                                               F.char_length(v).alias("part")))
    steps = F.zip_with(pieces, matches, lambda p, m: F.struct(F.char_length(p).alias("gap"),
                                                              m.alias("hit")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(acc, x):
        start = acc["at"] + x["gap"]
        end = start + F.coalesce(x["hit"]["long"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(
            x["hit"].isNotNull() & (x["hit"]["part"] >= rule.least),
            F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                        lambda acc: acc["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, text, row, spans): every document with its secrets' spans, ordered by
    start, then by the order of the rules. Ends are exclusive; places count code
    points. ``row`` holds the input's columns.

    NULL text counts as empty and has no spans. Rows with a NULL or repeated id
    are each searched on their own text. An empty table gives an empty result."""
    rows = packed(docs, id_col, text_col)
    indexed = [r for r in rules if trigram_query(r.pattern)]
    if indexed:
        # Written out, so that Spark knows the candidates' size when it plans the join.
        found = stored(candidates(rows.select("id", "text"), indexed), "secret-candidates")
        rows = (rows.join(found.select(F.col("id").alias("candidate"), "kinds"),
                          F.col("id").eqNullSafe(F.col("candidate")), "left").drop("candidate"))
    lists = []
    for i, rule in enumerate(rules):
        spans = _spans(rule, i)
        lists.append(F.when(F.array_contains("kinds", rule.kind), spans)
                     .otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
                     if rule in indexed else spans)
    return rows.select("id", "text", "row", F.array_sort(F.concat(*lists)).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(acc, s):
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark)))
            .otherwise(acc["out"]).alias("out"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1,
                                                                     F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents with their secrets masked; texts without any, NULL ones too,
    and all other columns stay as they are."""
    found = find_secrets(docs, rules, id_col, text_col)
    return found.select(*[
        F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans")))
        .otherwise(F.col(f"row.`{c}`")).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
        for c in docs.columns])


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the base kinds, the SHA-256 of their spans as text, and
    all spans as text, each span written kind:start:end."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                     s["end"])), ",")

    def kind(name):
        return F.filter("spans", lambda s: s["kind"] == name)

    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return find_secrets(docs, RULES, id_col, text_col).select(
        F.col("id").alias("doc_id"),
        *[F.size(kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
