"""Whole Arrow columns of texts encoded word by word.

Each distinct word of a batch is encoded once and its ids are copied to every
place where it occurs. What counts as a word is up to the encoder: a part of
the text whose ids do not depend on what stands around it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

_SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(1).integers(0, 2 ** 64, 256, np.uint64)


class WordEncoder:
    """Encodes Arrow string columns; subclasses say where words begin and encode the distinct ones."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """For each byte of a run of texts, whether a word begins there. Texts always begin with a word."""
        raise NotImplementedError

    def encode_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:stop]`` one after the other, and where each word's ids begin (the end last)."""
        raise NotImplementedError

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (with the end last). Null is empty."""
        texts = texts.fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        if ends[-1] == ends[0]:
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        starts, codes = self._words(data, ends)
        which, _ = pd.factorize(codes)  # numbered by first appearance
        first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
        stops = np.append(starts[1:], len(data))
        ids, begins = self.encode_words(data, starts[first], stops[first])
        counts = np.diff(begins)[which]
        places = np.concatenate([[0], np.cumsum(counts)])
        out = ids[np.repeat(begins[which] - places[:-1], counts) + np.arange(places[-1])]
        return out, places[np.searchsorted(starts, ends)]

    def _words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the words and a 64-bit code of each word's bytes."""
        starts, codes, at = [], [], 0
        while at < len(ends) - 1:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + _SLICE_BYTES, "right")) - 1)
            part = data[ends[at]:ends[to]]
            if len(part):
                cut = np.append(self.word_starts(part), True)
                cut[ends[at:to + 1] - ends[at]] = True
                s = np.flatnonzero(cut[:-1])
                self._grow(len(part))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[part] * self.powers[:len(part)], dtype=np.uint64)])
                e = np.append(s[1:], len(part))
                code = (sums[e] - sums[s]) * self.inverses[s]
                codes.append((code ^ (code >> np.uint64(31))) * np.uint64(_BASE) + (e - s).astype(np.uint64))
                starts.append(s + ends[at])
            at = to
        return np.concatenate(starts), np.concatenate(codes)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, _SLICE_BYTES)
            with np.errstate(over="ignore"):
                self.powers = np.cumprod(np.append(np.uint64(1), np.full(n - 1, _BASE, np.uint64)), dtype=np.uint64)
                self.inverses = np.cumprod(np.append(np.uint64(1), np.full(n - 1, pow(_BASE, -1, 2 ** 64), np.uint64)), dtype=np.uint64)
