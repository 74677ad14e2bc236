"""Byte-level BPE token ids for whole Arrow columns of texts.

White space starts a new token, so a word with its leading space has the same
ids wherever it stands.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from cartwise.llm.words import WordEncoder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# First bytes of wider characters, some of which are spaces too.
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


@dataclass
class Vocabulary:
    """Byte strings with their ids, and markers that are one token wherever a text holds them."""
    tokens: dict[bytes, int]
    markers: dict[str, int]

    @property
    def size(self) -> int:
        return max([*self.tokens.values(), *self.markers.values()]) + 1


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` file of the byte-level BPE kind (a local file of the caller)."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    # Such files write every byte as a printable character: itself, or the next free one from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    markers = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return Vocabulary({bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in markers}, markers)


class TokenEncoder(WordEncoder):
    """Encodes Arrow string columns with a vocabulary from :func:`read_vocabulary`."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        tokens, self.markers = vocabulary.tokens, vocabulary.markers
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.n_bytes = np.zeros(vocabulary.size, np.int64)
        self.n_bytes[list(tokens.values())] = [len(b) for b in tokens]
        # Of markers that begin alike the longest counts.
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.markers, key=len, reverse=True))) + ")")

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        marked = np.zeros(len(texts), bool)
        for marker in self.markers:
            marked |= pc.match_substring(texts, marker).fill_null(False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return super().encode(texts)
        # Texts with markers are cut there and their parts encoded alone; these are few.
        ids, counts = [], []
        edges = np.unique(np.concatenate([[0], np.flatnonzero(marked), np.flatnonzero(marked) + 1, [len(texts)]]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if not marked[a]:
                own, begins = super().encode(texts.slice(a, b - a))
                counts += np.diff(begins).tolist()
            else:
                parts = self.cut.split(texts[a].as_py())
                plain, begins = super().encode(pa.array(parts[::2], pa.string()))
                own = np.insert(plain, begins[1:-1], [self.markers[m] for m in parts[1::2]])
                counts.append(len(own))
            ids.append(own)
        return np.concatenate(ids), np.append(0, np.cumsum(counts))

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """White space with none beside it; several in a row are split by where they stand."""
        space, wide, cut = _IS_SPACE[data], _MAY_BE_SPACE[data], np.zeros(len(data), bool)
        cut[3:-1] = space[3:-1] & ~(space[2:-2] | space[4:] | wide[4:] | wide[1:-3] | wide[:-4])
        return cut

    def encode_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = stops - starts
        ends = np.cumsum(lengths)
        joined = data[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])].tobytes()
        begins, ids, done = np.zeros(len(starts) + 1, np.int64), [], 0
        # Words that lack a space in front, or have more of them at an end, would run into
        # their neighbours here, so they are encoded one by one.
        second, last = data[np.minimum(starts + 1, len(data) - 1)], data[stops - 1]
        alone = (~_IS_SPACE[data[starts]] | _IS_SPACE[second] | _IS_SPACE[last] | _MAY_BE_SPACE[second]
                 | _MAY_BE_SPACE[data[np.maximum(stops - 2, 0)]] | _MAY_BE_SPACE[data[np.maximum(stops - 3, 0)]])
        edges = np.unique(np.concatenate([[0], np.flatnonzero(alone), np.flatnonzero(alone) + 1,
                                          np.arange(0, len(starts), 20000), [len(starts)]]))
        for a, b in zip(edges[:-1], edges[1:]):
            lo = ends[a] - lengths[a]
            part = np.array(self.encoding.encode_ordinary(joined[lo:ends[b - 1]].decode()), np.uint32)
            token_ends = np.cumsum(self.n_bytes[part])
            begins[a + 1:b + 1] = done + np.searchsorted(token_ends, ends[a:b] - lo) + 1
            ids.append(part)
            done += len(part)
        return np.concatenate(ids), begins
