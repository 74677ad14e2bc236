"""Packing documents into training sequences of bounded length, in order.

Documents are laid end to end and cut into windows of at most ``length``
tokens. The cuts are chosen by dynamic programming over the ends of documents
and sentences, so that padding plus the penalties for cut documents is least.
The best predecessor of a cut is the minimum over a sliding window, kept in a
monotone queue, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cartwise.llm.tokens import TokenEncoder, Vocabulary

LENGTH = 1024
END_ID = 0
SENTENCE_PENALTY = 4    # padding tokens that keeping a document whole is worth
WORD_PENALTY = 8        # the same for a sentence; such cuts are offered in long sentences only
WORD_CUT_EVERY = 16

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


@dataclass
class Stream:
    """Documents laid end to end; the first may lack tokens that earlier windows hold."""
    ids: np.ndarray         # token ids
    begins: np.ndarray      # where each document begins in ``ids``
    doc_ids: pa.Array
    totals: np.ndarray      # tokens of each whole document
    taken: np.ndarray       # tokens of each document before those in ``ids``

    def after(self, cut: int) -> Stream:
        k = int(np.searchsorted(self.begins, cut, "right")) - 1
        begins = np.maximum(self.begins[k:] - cut, 0)
        taken = self.taken[k:].copy()
        taken[0] += max(0, cut - self.begins[k])
        return Stream(self.ids[cut:], begins, self.doc_ids[k:], self.totals[k:], taken)

    def followed_by(self, other: Stream) -> Stream:
        join = np.concatenate
        return Stream(join([self.ids, other.ids]), join([self.begins, other.begins + len(self.ids)]),
                      pa.concat_arrays([self.doc_ids, other.doc_ids]),
                      join([self.totals, other.totals]), join([self.taken, other.taken]))


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The ends of the windows that cost least.

    ``places`` are the possible cuts in rising order, at most ``length`` apart,
    the last being the end; the first window starts at 0. A window costs its
    padding to ``length`` plus the penalty of the cut that ends it.
    """
    before = [0] * (len(places) + 1)
    queue = deque([(0, 0, 0)])  # (cost + place, place, number), costs rising from the left
    for k, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist()), 1):
        while queue[0][1] < place - length:
            queue.popleft()
        cost, _, before[k] = queue[0]
        cost += length + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, place, k))
    ends, k = [], len(places)
    while k:
        ends.append(int(places[k - 1]))
        k = before[k]
    return ends[::-1]


def window_ends(stream: Stream, ends_sentence: np.ndarray, length: int) -> np.ndarray:
    """Where the windows of ``stream`` end."""
    size = len(stream.ids)
    penalty = np.full(size + 1, -1, np.int32)
    penalty[1:][ends_sentence[stream.ids]] = SENTENCE_PENALTY
    penalty[np.append(stream.begins[1:], size)] = 0
    penalty[0] = -1
    every = max(1, min(WORD_CUT_EVERY, length))
    places = np.flatnonzero(penalty >= 0)
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > every)
    if len(wide):
        n = (gaps[wide] - 1) // every
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
        penalty[np.repeat(places[wide] - gaps[wide], n) + step * every] = WORD_PENALTY
        places = np.flatnonzero(penalty >= 0)
    return np.array(best_cuts(places, penalty[places], length), np.int64)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``length`` tokens, in the order of the rows.

    A document is the token ids of its whole text followed by ``END_ID``; a
    null text has that id alone. Returns one row per piece: ``doc_id``,
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit; null unless ``with_ids``). Every token lies
    in exactly one piece. Each input partition is packed by itself, without a
    shuffle, and ends with one sequence that may be short. Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    ends_sentence = np.zeros(vocabulary.size, bool)
    ends_sentence[[n for token, n in vocabulary.tokens.items() if token.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?", b"\n")]] = True

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rest, sequence = TokenEncoder(vocabulary), None, TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                stream = _documents(encoder, batch.column(0), batch.column(1))
                stream = rest.followed_by(stream) if rest else stream
                ends = window_ends(stream, ends_sentence, length)
                # The last window may be short here, so it waits for the next batch.
                if len(ends) > 1:
                    yield _pieces(stream, ends[:-1], sequence, with_ids)
                    sequence += len(ends) - 1
                    stream = stream.after(int(ends[-2]))
                rest = stream
        if rest:
            yield _pieces(rest, np.array([len(rest.ids)]), sequence, with_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def _documents(encoder: TokenEncoder, doc_ids: pa.Array, texts: pa.StringArray) -> Stream:
    ids, begins = encoder.encode(texts)
    totals = np.diff(begins) + 1
    ids = np.insert(ids, begins[1:], END_ID)
    return Stream(ids, np.cumsum(totals) - totals, doc_ids, totals, np.zeros(len(totals), np.int64))


def _pieces(stream: Stream, ends: np.ndarray, sequence: int, with_ids: bool) -> pa.RecordBatch:
    """The parts of documents in the windows that end at ``ends``."""
    starts = np.unique(np.concatenate([[0], ends[:-1], stream.begins[stream.begins < ends[-1]]]))
    stops = np.append(starts[1:], ends[-1])
    doc = np.searchsorted(stream.begins, starts, "right") - 1
    window = np.searchsorted(ends, starts, "right")
    raw = stream.ids.astype("<u4", copy=False)
    crc = [zlib.crc32(raw[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
    if with_ids:
        edges = pa.py_buffer((np.append(starts, stops[-1]) * 4).astype(np.int32))
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, edges, pa.py_buffer(np.ascontiguousarray(raw[:stops[-1]]))])
    else:
        ids = pa.nulls(len(starts), pa.binary())
    return pa.RecordBatch.from_arrays([
        stream.doc_ids.take(pa.array(doc)), pa.array(starts - stream.begins[doc] + stream.taken[doc]),
        pa.array(stops - starts), pa.array(crc, pa.int64()), pa.array(stream.totals[doc]),
        pa.array(sequence + window), pa.array(starts - np.append(0, ends)[window]), ids,
    ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
