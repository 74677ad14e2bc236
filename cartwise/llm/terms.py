"""Runs of letters in whole Arrow columns of texts, with a code for each."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from cartwise.llm.places import RollingCodes, byte_codes, text_bytes

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ASCII_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


@dataclass
class Terms:
    """The terms of some texts in order: bytes with A-Z in lower case, text number, place in the bytes, and code."""
    data: np.ndarray
    of: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    codes: np.ndarray

    def text(self, k: int) -> str:
        return self.data[self.starts[k]:self.stops[k]].tobytes().decode()


def any_letters(data: np.ndarray) -> np.ndarray:
    """ASCII letters and every character beyond ASCII."""
    return _ASCII_LETTER[data] | (data >= 0x80)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """ASCII letters and the characters U+00C0 to U+00FF, which UTF-8 writes as C3 and one more byte."""
    lead = data == 0xC3
    return _ASCII_LETTER[data] | lead | np.append(False, lead[:-1])


def find_terms(texts: pa.StringArray, letters, rolling: RollingCodes, min_bytes: int = 1) -> Terms:
    """The maximal runs of ``letters`` of at least ``min_bytes`` bytes; none reaches over the end of a text."""
    data, begins = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Terms(data, none, none, none, none.astype(np.uint64))
    inside, data = letters(data), _LOWER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    long = stops - starts >= min_bytes
    starts, stops = starts[long], stops[long]
    return Terms(data, np.searchsorted(begins, starts, "right") - 1, starts, stops, rolling(byte_codes(data), starts, stops))


def first_of_each(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value its number by first appearance, and where each distinct value first stands."""
    which, _ = pd.factorize(codes)
    return which, np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)) if len(which) else which
