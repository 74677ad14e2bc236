"""SentencePiece encoding and decoding: the best split of a text into scored pieces.

A piece costs the logarithm of its probability, and a text is split so that
the sum is greatest (the Viterbi algorithm). Candidate pieces come from a
double-array trie, walked from every character at once. Characters without a
piece fall back to one piece per byte. A space is written as the marker U+2581
and one is put in front of every text; decoding undoes both, so every text
comes back exactly, one that holds the marker itself included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from cartwise.llm.places import text_slices
from cartwise.llm.words import WordEncoder

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
_AT_ONCE = 1 << 20


@dataclass
class PieceVocabulary:
    """Pieces as bytes (a space for the marker), their log scores, and the piece of each single byte."""
    pieces: list[bytes]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray


def read_pieces(path: str, ranked: bool = True) -> PieceVocabulary:
    """Read a SentencePiece model file (a local file of the caller) with byte fallback.

    Files of the BPE kind hold ranks instead of log scores (``ranked``); the
    rank r then stands for a frequency in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = np.full(256, -1, np.int32)
    for n in ids:
        if model.is_byte(n):
            byte_ids[int(model.id_to_piece(n)[1:-1], 16)] = n
    if (byte_ids < 0).any():
        raise ValueError(f"{path} has no byte fallback")
    usable = np.array([not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n)) for n in ids])
    scores = np.array([model.get_score(n) for n in ids])
    if ranked:
        scores = np.where(usable, -np.log1p(-np.minimum(scores, 0)), 0)
    pieces = [bytes([int(model.id_to_piece(n)[1:-1], 16)]) if model.is_byte(n) else
              model.id_to_piece(n).replace(MARKER, " ").encode() if usable[n] else b"" for n in ids]
    return PieceVocabulary(pieces, scores, usable, byte_ids)


@dataclass
class DoubleArray:
    """A trie as two arrays: from state s the byte b leads to t = base[s] + b if check[t] is s."""
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_trie(keys: dict[bytes, int]) -> DoubleArray:
    """Place the children of each state at the first offset where they all fit."""
    children: dict[bytes, list[int]] = defaultdict(list)
    for prefix in sorted({key[:k] for key in keys for k in range(1, len(key) + 1)}):
        children[prefix[:-1]].append(prefix[-1])
    size = 1024 + 4 * (len(children) + len(keys))
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    state_of, first_free = {b"": 0}, 256
    check[0] = 0
    for prefix in sorted(children, key=lambda p: (len(p), -len(children[p]), p)):
        own = np.array(children[prefix])
        while check[first_free] >= 0:
            first_free += 1
        if first_free + 1024 > len(check):
            base, check, value = (np.append(a, np.full(len(a), f, np.int32)) for a, f in ((base, 0), (check, -1), (value, -1)))
        start, fits, offsets = first_free, np.array([len(own) == 1]), np.array([first_free - own[0]])
        while not fits.any():
            offsets = start + np.flatnonzero(check[start:start + 64] < 0) - own[0]
            if start + 1024 > len(check):
                base, check, value = (np.append(a, np.full(len(a), f, np.int32)) for a, f in ((base, 0), (check, -1), (value, -1)))
            fits = (check[offsets[:, None] + own] < 0).all(axis=1)
            start += 64
        at = int(offsets[fits.argmax()])
        state = state_of[prefix]
        base[state] = at
        check[at + own] = state
        for b in own.tolist():
            key = prefix + bytes([b])
            state_of[key] = at + b
            value[at + b] = keys.get(key, -1)
    return DoubleArray(base, np.append(check, np.full(256, -1, np.int32)), value)


class PieceEncoder(WordEncoder):
    """Splits words by :class:`PieceVocabulary`; no piece reaches over the start of a word."""

    def __init__(self, vocabulary: PieceVocabulary, trie: DoubleArray):
        super().__init__()
        self.vocabulary, self.trie = vocabulary, trie
        self.unknown = vocabulary.scores[vocabulary.usable].min() - UNKNOWN_PENALTY

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        space = data == 32
        return space & ~np.concatenate([[False], space[:-1]])

    def encode_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, counts, ends, at = [], [], np.cumsum(stops - starts), 0
        while at < len(starts):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + _AT_ONCE, "right")))
            lengths = stops[at:to] - starts[at:to]
            begins = np.concatenate([[0], np.cumsum(lengths)])
            part = data[np.repeat(starts[at:to] - begins[:-1], lengths) + np.arange(begins[-1])]
            labels = self._split(part, begins)
            ids.append(labels[labels >= 0])
            counts.append(np.add.reduceat(labels >= 0, begins[:-1], dtype=np.int64))
            at = to
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def _candidates(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece that fits somewhere; -1 for a character without a piece."""
        character = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(character, len(data)))
        stop = np.repeat(begins[1:], np.diff(begins))
        at, state, depth = character, np.zeros(len(character), np.int32), 0
        found, alone = [], np.ones(len(data), bool)
        width_at = np.zeros(len(data), np.int64)
        width_at[character] = width
        while len(at):
            following = self.trie.base[state] + data[at + depth]
            fits = self.trie.check[following] == state
            at, state, depth = at[fits], following[fits], depth + 1
            piece = self.trie.value[state]
            hit = piece >= 0
            found.append((at[hit], at[hit] + depth, piece[hit]))
            alone[at[hit][width_at[at[hit]] == depth]] = False
            more = at + depth < stop[at]
            at, state = at[more], state[more]
        lonely = character[alone[character]]
        found.append((lonely, lonely + width_at[lonely], np.full(len(lonely), -1, np.int32)))
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        return start, end, piece

    def _split(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The id of the piece that begins at each byte on the best path, -1 where none does."""
        start, end, piece = self._candidates(data, begins)
        score = np.where(piece >= 0, self.vocabulary.scores[piece], self.unknown)
        word_begin = np.repeat(begins[:-1], np.diff(begins))
        reach = end - word_begin[start]
        order = np.lexsort((start, end, reach))
        start, end, piece, score, reach = start[order], end[order], piece[order], score[order], reach[order]
        # best[p]: the greatest sum of a path that ends before byte p of its word; words keep apart by one place.
        word = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[start]
        best, chosen = np.zeros(len(data) + len(begins)), np.zeros(len(data) + len(begins), np.int64)
        edges = np.flatnonzero(np.diff(reach, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            total = best[start[a:b] + word[a:b]] + score[a:b]
            heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            top = np.maximum.reduceat(total, heads)
            winners = np.flatnonzero(total == np.repeat(top, np.diff(np.append(heads, b - a))))
            winners = winners[np.diff(end[a:b][winners], prepend=-1) != 0]  # the first of equals
            best[end[a:b][winners] + word[a:b][winners]] = top
            chosen[end[a:b][winners] + word[a:b][winners]] = winners + a
        labels, place, of = np.full(len(data), -1, np.int32), begins[1:], np.arange(len(begins) - 1)
        while len(place):
            step = chosen[place + of]
            known = piece[step] >= 0
            labels[start[step[known]]] = piece[step[known]]
            for k in range(4):
                byte = start[step[~known]] + k
                byte = byte[byte < end[step[~known]]]
                labels[byte] = self.vocabulary.byte_ids[data[byte]]
            more = start[step] > begins[of]
            place, of = start[step[more]], of[more]
        return labels


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of the whole text, for each row of ``docs(doc_id, text)``.

    Null and empty texts have no pieces. Rows are not moved; other columns are ignored.
    """
    trie = build_trie({p: n for n, p in enumerate(vocabulary.pieces) if vocabulary.usable[n] and p})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary, trie)
        for batch in text_slices(batches, 1):
            texts = batch.column(1).fill_null("")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            ids, begins = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _piece_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about as many ids at once as make a few megabytes of text."""
    for batch in batches:
        counts = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(counts, dtype=np.int64), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - counts[at] + _AT_ONCE // 2, "right")))
            yield batch.slice(at, to - at)
            at = to


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to ``encoded(doc_id, ids)``. Null ids give an empty text."""
    length = np.array([len(p) for p in vocabulary.pieces], np.int64)
    flat, begin = np.frombuffer(b"".join(vocabulary.pieces), np.uint8), np.cumsum(length) - length

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _piece_slices(batches):
            ids = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            counts = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(length[ids])
            total = int(ends[-1]) if len(ends) else 0
            data = flat[np.repeat(begin[ids] - (ends - length[ids]), length[ids]) + np.arange(total)]
            stops = np.append(0, ends)[np.append(0, np.cumsum(counts))]
            # The space in front of each text goes.
            data = np.delete(data, stops[:-1][counts > 0])
            stops = stops - np.append(0, np.cumsum(counts > 0))
            texts = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
