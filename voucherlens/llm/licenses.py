"""Find licence texts by an exact set-similarity join with short templates.

A block of text meets a template when it holds at least the template's threshold
of the template's different words, in no more words than the template has. The template's
words are ordered by how often they occur in all documents. A block that leaves
out only as many words as allowed must hold one of the few rarest, the prefix, so
only places around prefix words are looked at. There, blocks with too few template words
(length) or with too few left to reach the threshold (position) are passed over.

Phrases are templates that must be met in full; a last check asks for their words to
stand one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import ALPHANUMERIC, packed, words_of


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    threshold: float = 0.8
    in_order: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
)
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in "
                       "compliance with the license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms "
                    "of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
)


def _word_counts(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of ``words`` occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(words, pa.large_string()), np.zeros(len(words), np.int64)
        for b in batches:
            tokens, _ = words_of(b.column(0), ALPHANUMERIC)
            total += np.bincount(pc.drop_null(pc.index_in(tokens, value_set=known)).to_numpy(),
                                 minlength=len(words))
        yield pa.record_batch([pa.array(words), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in rows.collect()}


class _Matcher:
    """One template against the template words of a text."""

    def __init__(self, template: Template, number: dict[str, int], counts: dict[str, int]):
        self.template = template
        self.words = [number[w] for w in template.text.split()]
        rare_first = sorted(set(template.text.split()), key=lambda w: (counts.get(w, 0), w))
        self.need = ceil(template.threshold * len(rare_first) - 1e-9)
        self.prefix = np.array([number[w] for w in rare_first[:len(rare_first) - self.need + 1]])
        self.all = np.array([number[w] for w in rare_first])

    def blocks(self, at: np.ndarray, word: np.ndarray) -> list[tuple[int, float]]:
        """(start, containment) of each block that meets the template and starts with one
        of its words; ``at`` are the places of template words in the text."""
        rare = at[np.isin(word, self.prefix)]
        if not len(rare):
            return []
        own = np.isin(word, self.all)
        at, word, long = at[own], word[own], len(self.words)
        ends = np.searchsorted(at, at + long)
        near = np.searchsorted(rare, at + long) > np.searchsorted(rare, at)
        out = []
        for i in np.flatnonzero(near & (ends - np.arange(len(at)) >= self.need)):
            held = len(set(word[i:ends[i]].tolist()))
            if held >= self.need and (not self.template.in_order or (
                    word[i:i + long].tolist() == self.words and at[i + long - 1] - at[i] == long - 1)):
                out.append((int(at[i]), held / len(self.all)))
        return out


def find_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES,
                  notices: Sequence[Template] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words; n_base, first_word and last_word, the
    number of places where a phrase stands and their smallest and largest start;
    base_labels of the phrases and labels of everything found, comma-joined; and
    score, the largest containment found.

    Words are runs of letters and digits. NULL and empty texts have no words and no
    labels; repeated rows are searched each."""
    templates = [*phrases, *notices]
    words = sorted({w for t in templates for w in t.text.split()})
    number = {w: i for i, w in enumerate(words)}
    rows = packed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    counts = _word_counts(rows, words)
    matchers = [_Matcher(t, number, counts) for t in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(words, pa.large_string())
        rare = np.unique(np.concatenate([m.prefix for m in matchers]))
        for b in batches:
            tokens, offsets = words_of(b.column(1), ALPHANUMERIC)
            code = pc.fill_null(pc.index_in(tokens, value_set=known), -1).to_numpy()
            places = np.flatnonzero(code >= 0)
            bounds = np.searchsorted(places, offsets)
            hopeful = np.unique(np.searchsorted(offsets, np.flatnonzero(np.isin(code, rare)), side="right") - 1)
            found = [(0, None, None, "", "", 0.0)] * b.num_rows
            for r in hopeful.tolist():
                at = places[bounds[r]:bounds[r + 1]]
                hits = [(m.template, *x) for m in matchers for x in m.blocks(at - offsets[r], code[at])]
                if hits:
                    base = [h for h in hits if h[0].in_order]
                    starts = [h[1] for h in base]
                    found[r] = (len(base), min(starts, default=None), max(starts, default=None),
                                ",".join(sorted({h[0].label for h in base})),
                                ",".join(sorted({h[0].label for h in hits})), max(h[2] for h in hits))
            columns = list(zip(*found)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([b.column(0), pa.array(np.diff(offsets)),
                                   *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                  ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                   "labels", "score"])

    return rows.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                "base_labels string, labels string, score double")
