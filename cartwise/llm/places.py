"""Finding which strings of a corpus occur more than once, by their codes.

Executors turn texts into rows ``(code, check, doc, place)``, one per string.
:func:`repeated` keeps the places whose string also occurs elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

PLACES = "code long, check int, doc long, place int"
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_BYTE_CODES = np.random.default_rng(7).integers(0, 2 ** 64, 256, np.uint64)


class RollingCodes:
    """64-bit codes of the stretches of a sequence, from running sums."""

    def __init__(self, base: int = _BASES[0]):
        self.base, self.powers, self.inverses = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The code of ``values[start:stop]`` for each pair; equal stretches have equal codes."""
        if len(self.powers) < len(values):
            n = max(len(values), 1 << 16)
            self.powers, self.inverses = (np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64)), dtype=np.uint64)
                                          for b in (self.base, pow(self.base, -1, 2 ** 64)))
        sums = np.append(np.uint64(0), np.cumsum(values * self.powers[:len(values)], dtype=np.uint64))
        return mixed((sums[stops] - sums[starts]) * self.inverses[starts])


def mixed(code: np.ndarray) -> np.ndarray:
    """Spread the differences of codes over all their bits."""
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column, and where each text begins (the end last)."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: int, n_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about ``n_bytes`` of whole texts in ``column``.

    What a step holds at once then follows this size and the longest text, not
    how many rows Spark puts into a batch.
    """
    for batch in batches:
        texts = batch.column(column)
        ends = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)[texts.offset:texts.offset + len(texts) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, int(ends[at]) + n_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def place_rows(code: np.ndarray, check: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows for :func:`repeated`.

    Strings that repeat within the batch are known to repeat: the first of them
    still goes to meet those of other batches, the others only report their
    place. So a very common string sends one row per batch to its meeting point.
    The place p of a string known to repeat is written as -1 - p.
    """
    which, _ = pd.factorize(code)
    known = np.bincount(which)[which] > 1 if len(which) else np.zeros(0, bool)
    first = np.zeros(len(code), bool)
    first[np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))] = True
    alone = known & ~first
    code = np.where(alone, doc.view(np.uint64), code)
    return pa.RecordBatch.from_arrays(
        [pa.array(code.view(np.int64)), pa.array(np.where(alone, 0, check.astype(np.int32) | 1).astype(np.int32)), pa.array(doc),
         pa.array(np.where(known, -1 - place, place).astype(np.int32))], ["code", "check", "doc", "place"])


def repeated(places: DataFrame) -> DataFrame:
    """Per ``doc`` the sorted array ``places`` of those strings that occur at least twice."""
    same = Window.partitionBy("code", "check")
    return (places.withColumn("n", F.count(F.lit(1)).over(same)).filter("place < 0 or n > 1")
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.expr("if(place < 0, -1 - place, place)"))).alias("places")))


def row_key(docs: DataFrame) -> Column:
    """A key by which the places of a row find back to it: its id, or a code of id and text if ids are not unique.

    Short ids make the many rows of places smaller than codes would.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        # Never null, so that no join filters it and all joins share one shuffle of the rows.
        return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return F.xxhash64("doc_id", "text", F.lit(1))
