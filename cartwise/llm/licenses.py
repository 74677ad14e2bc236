"""License notices in texts, by a set-similarity join with templates.

A block of text matches a template if it holds at least a given share of the
template's distinct words. Words are ordered by how many documents hold them,
rarest first. A block that matches must hold one of the template's first few
words (prefix filter), enough of its words in all (length filter), and enough
words from that place in the order on (positional filter); only blocks that
pass all three are compared in full. Templates are few, so they travel to the
texts, and one pass over the corpus counts their words.

Two kinds of template: *notices* are compared with stretches of consecutive
words about as long as the template, wherever lines break; *phrases* are
compared with the whole text, must be there in full, and their places are
then counted word by word.

Some notices differ in a word or two, such as those of CC BY and CC BY-NC, so
that one text matches both. Of their stretches that overlap, the one with most
pairs of neighbouring words in common with its template counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences by which works commonly state their license.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-2.0-notice",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-permission",
    "licensed under cc by 4 0": "cc-by-4.0-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0-notice",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0-notice",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4.0-notice",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd-4.0-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
}

CONTAINMENT = 0.8
STRETCH = 1.5   # words of a stretch for each word of the template: room for words put in between
RESULT = ("doc_id long, n_words long, n_phrases long, first_word long, last_word long, "
          "phrase_labels string, labels string, score double")

# Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class Template:
    """The distinct words of a template, rarest first, and what a matching block needs."""

    def __init__(self, text: str, label: str, share: float, rank: Mapping[bytes, int]):
        in_order = words_of(text)
        self.label, self.phrase = label, b" " + b" ".join(in_order) + b" "
        self.pairs, self.reach = set(zip(in_order, in_order[1:])), int(STRETCH * len(in_order))
        self.words = sorted(set(in_order), key=lambda w: (rank.get(w, 0), w))
        self.needed = math.ceil(share * len(self.words) - 1e-9)
        self.prefix = self.words[:len(self.words) - self.needed + 1]

    def containment(self, block: set[bytes]) -> float:
        """The share of the template's words in ``block``, or 0 if a filter rules out a match."""
        if len(block) < self.needed:
            return 0.0
        at = next((k for k, w in enumerate(self.prefix) if w in block), None)
        if at is None or len(self.words) - at < self.needed:
            return 0.0
        found = sum(w in block for w in self.words[at:])
        return found / len(self.words) if found >= self.needed else 0.0

    def stretches(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Begin, end and containment of the shortest stretches of ``words`` that match, one for each last word."""
        own, inside, first = set(self.words), {}, 0
        at = [k for k, w in enumerate(words) if w in own]
        for last in at:
            inside[words[last]] = inside.get(words[last], 0) + 1
            while last - at[first] >= self.reach or inside[words[at[first]]] > 1:
                w = words[at[first]]
                inside[w] -= 1
                if not inside[w]:
                    del inside[w]
                first += 1
            if len(inside) >= self.needed:
                yield at[first], last + 1, len(inside) / len(own)

    def alike(self, other: Template) -> bool:
        """Whether one of the two can match a notice worded like the other."""
        common = len(set(self.words).intersection(other.words))
        return common >= self.needed or common >= other.needed


def alike_templates(templates: Iterable[Template]) -> list[list[Template]]:
    """The templates, those together that are connected by being alike."""
    groups: list[list[Template]] = []
    for t in templates:
        joined = [g for g in groups if any(t.alike(u) for u in g)]
        groups = [g for g in groups if g not in joined] + [[u for g in joined for u in g] + [t]]
    return groups


def notices_in(words: list[bytes], templates: list[Template]) -> dict[str, float]:
    """Labels of those of some alike ``templates`` that ``words`` match, with the greatest containment of each."""
    found = []
    for t in templates:
        for begin, end, share in t.stretches(words):
            pairs = sum(p in t.pairs for p in zip(words[begin:end], words[begin + 1:end]))
            found.append((-pairs, -share, begin, end, t.label))
    labels, taken = {}, {}
    for _, share, begin, end, label in sorted(found):
        holders = {taken[k] for k in range(begin, end) if k in taken}
        if holders <= {label}:
            labels[label] = max(labels.get(label, 0.0), -share)
            if not holders:
                taken.update(dict.fromkeys(range(begin, end), label))
    return labels


def template_word_counts(docs: DataFrame, templates: Mapping[str, str]) -> dict[bytes, int]:
    """How many rows of ``docs(text)`` hold each word of the templates. The result is as small as the templates."""
    vocabulary = frozenset(w for text in templates for w in words_of(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for w in vocabulary.intersection(words_of(text or "")):
                    totals[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


def phrase_places(padded: bytes, phrase: bytes) -> list[int]:
    """The word numbers at which ``phrase`` begins; both have one space before, between and after their words."""
    places, at, words, counted = [], padded.find(phrase), 0, 0
    while at >= 0:
        words += padded.count(b" ", counted, at)
        counted = at
        places.append(words)
        at = padded.find(phrase, at + 1)
    return places


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices in each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_phrases`` (all places of all phrases),
    ``first_word`` and ``last_word`` (the smallest and largest place, words
    counted from 0; null without any), ``phrase_labels``, ``labels`` (those of
    notices too; distinct, sorted, joined by commas) and ``score`` (the greatest
    containment found). Null texts have no words. Other columns are ignored.
    """
    rank = template_word_counts(docs, {**phrases, **notices})
    whole = [Template(text, label, 1.0, rank) for text, label in phrases.items()]
    groups = alike_templates(Template(text, label, containment, rank) for text, label in notices.items())

    def scan_text(text: str | None) -> tuple:
        words = words_of(text or "")
        distinct, places, labels, notices_found, score = set(words), [], set(), set(), 0.0
        padded = None
        for t in whole:
            if t.containment(distinct):
                padded = padded or b" " + b" ".join(words) + b" "
                if own := phrase_places(padded, t.phrase):
                    places += own
                    labels.add(t.label)
                    score = 1.0
        for group in groups:
            if near := [t for t in group if t.containment(distinct)]:
                for label, share in notices_in(words, near).items():
                    notices_found.add(label)
                    score = max(score, share)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(labels)), ",".join(sorted(labels | notices_found)), score)

    names = [part.split()[0] for part in RESULT.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(scan_text(t) for t in batch.column(1).to_pylist())) if batch.num_rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, RESULT)
