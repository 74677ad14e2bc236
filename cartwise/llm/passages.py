"""Removing passages that occur more than once, found through shared anchors.

A passage counts as repeated if a window of ``window`` consecutive words also
starts anywhere else. Hashing every window of a corpus would be costly. Instead
shorter anchors are hashed, only at positions that modulo a period belong to a
difference cover: whatever the positions of two equal windows, some shift
within the period brings both onto the cover, so they share an anchor there.
Only windows around repeated anchors are then hashed in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cartwise.llm.places import PLACES, RollingCodes, byte_codes, place_rows, repeated, row_key, text_bytes

WINDOW = 35

# Perfect difference covers: every residue of the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 6, 8, 18)}
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least 0.4 of the window, and its cover."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    return period, COVERS[period]


def word_bounds(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words, and the number of the first word of each text (the total last)."""
    inside = np.append(~_IS_SPACE[data], False)
    new = inside & ~np.append(False, inside[:-1])
    new[begins[:-1]] |= inside[begins[:-1]]
    over = np.append(inside[:-1] & ~inside[1:], False)
    last = begins[1:][begins[1:] > begins[:-1]] - 1
    over[last] |= inside[last]
    starts = np.flatnonzero(new[:len(data)])
    return starts, np.flatnonzero(over) + 1, np.searchsorted(starts, begins)


def _word_codes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, rolling: RollingCodes) -> np.ndarray:
    """A code per word; worked out in slices, so that memory does not follow the batch."""
    codes, step = [], 20_000
    for k in range(0, len(starts), step):
        s, e = starts[k:k + step], stops[k:k + step]
        codes.append(rolling(byte_codes(data[s[0]:e[-1]]), s - s[0], e - s[0]))
    return np.concatenate(codes) if codes else np.empty(0, np.uint64)


def _marked(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` as ``row`` with a ``doc`` code and ``places``, the words at which repeated windows start."""
    period, cover = cover_for(window)
    anchor = window - period + 1
    on_cover = np.isin(np.arange(period), cover)
    key = row_key(docs).alias("doc")
    rows = docs.select(key, F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    text_at, rolling, checking = docs.columns.index("text"), RollingCodes(), RollingCodes(0xD1342543DE82EF95)

    def strings(batch: pa.RecordBatch, length: int, anchors: bool) -> pa.RecordBatch | None:
        data, begins = text_bytes(batch.column(1) if anchors else batch.column(1).field(text_at))
        starts, stops, first = word_bounds(data, begins)
        of = np.repeat(np.arange(len(begins) - 1), np.diff(first))
        place = np.arange(len(starts)) - first[of]
        wanted = place + length <= np.diff(first)[of]
        if anchors:
            wanted &= on_cover[place % period]
        else:
            # A window may repeat only if it holds a repeated anchor less than a period after its start.
            near = np.zeros(len(starts) + 1, np.int32)
            lists = batch.column(2)
            at = lists.flatten().to_numpy() + np.repeat(first[:-1], lists.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(near, np.maximum(at - period + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            wanted &= np.cumsum(near[:-1]) > 0
        at = np.flatnonzero(wanted)
        if not len(at):
            return None
        codes = _word_codes(data, starts, stops, rolling)
        doc = batch.column(0).to_numpy()[of[at]]
        code = rolling(codes, at, at + length)
        check = np.zeros(len(at), np.uint64) if anchors else checking(codes, at, at + length)
        return place_rows(code, (check >> np.uint64(47)).astype(np.int32), doc, place[at])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from filter(None, (strings(b, anchor, True) for b in batches if b.num_rows))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from filter(None, (strings(b, window, False) for b in batches if b.num_rows))

    shared = repeated(docs.select(key, "text").mapInArrow(anchors, PLACES))
    # Both joins take the same columns of the documents, so Spark shuffles these once.
    near = rows.join(shared, "doc").select("doc", "row", "places")
    return rows.join(repeated(near.mapInArrow(windows, PLACES)), "doc", "left")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, with_counts: bool = False) -> DataFrame:
    """``docs`` with every word removed that a repeated window covers.

    A window is ``window`` consecutive words (separated by ASCII white space) of
    one text; it is repeated if the same words also start anywhere else, in the
    same text included. All copies go. Windows are judged on the input, not on
    what is left. The white space after a removed word goes with it; texts
    without repeated windows, null ones included, stay as they are. Rows are
    separate documents even if they repeat each other. ``with_counts`` returns
    ``doc_id, text, n_words, n_removed`` instead of the columns of ``docs``.
    """
    marked = _marked(docs.select("doc_id", "text") if with_counts else docs, window)
    text_at = 1 if with_counts else docs.columns.index("text")
    schema = StructType([StructField("row", marked.schema["row"].dataType),
                         StructField("n_words", IntegerType()), StructField("n_removed", IntegerType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, lists = batch.column(0), batch.column(1)
            texts = row.field(text_at)
            data, begins = text_bytes(texts)
            starts, _, first = word_bounds(data, begins)
            change = np.zeros(len(starts) + 1, np.int32)
            at = lists.flatten().to_numpy() + np.repeat(first[:-1], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            # A word owns the bytes up to the next word of its text.
            edges = np.zeros(len(data) + 1, np.int8)
            of = np.searchsorted(first, np.arange(len(starts)), "right") - 1
            stops = np.minimum(np.append(starts[1:], len(data)), begins[of + 1])
            np.add.at(edges, starts[gone], 1)
            np.add.at(edges, stops[gone], -1)
            keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
            left = np.append(0, np.cumsum(keep))[begins]
            kept = pa.StringArray.from_buffers(len(texts), pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[keep]))
            fields = [row.field(k) for k in range(row.type.num_fields)]
            fields[text_at] = pa.compute.if_else(texts.is_null(), pa.scalar(None, pa.string()), kept)
            totals = np.append(0, np.cumsum(gone))[first]
            yield pa.RecordBatch.from_arrays([
                pa.StructArray.from_arrays(fields, fields=list(row.type)), pa.array(np.diff(first), pa.int32()),
                pa.array(np.diff(totals), pa.int32())], ["row", "n_words", "n_removed"])

    result = marked.select("row", "places").mapInArrow(remove, schema)
    return result.select("row.doc_id", "row.text", "n_words", "n_removed") if with_counts else result.select("row.*")
