"""Removing byte strings that occur more than once, by suffix sorting.

Any ``length``-byte string holds a shorter string with the smallest code in it.
Neighbouring strings mostly share theirs, which cuts each text into overlapping
segments; equal strings have equal smallest codes, so they lie in segments that
carry the same one. Segments whose code occurs once need no further look. The
others are brought together by code, and each such shard is sorted by its
suffixes (see :mod:`cartwise.llm.suffixes`): strings that repeat are neighbours
there. Equal segments are collapsed before they are sent, and their places stay
behind, so a hot passage costs one segment per task.

A short passage that stands in many different surroundings gives as many distinct
segments with one code. A group of them too large for a shard is not sorted: its
segments are cut again by the smallest code of longer strings, which reach beyond
the passage and so tell its surroundings apart. In the end these strings have the
full length, and a group holds copies of one string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwise.llm.places import PLACES, RollingCodes, byte_codes, place_rows, repeated, row_key, text_bytes
from cartwise.llm.suffixes import SuffixSorter
from cartwise.llm.tables import written

LENGTH = 200
SHARD_BYTES = 4 << 20   # whole groups of segments are sorted together up to about this size, and groups over twice of it are cut again
_SLICE_BYTES = 1 << 20


class Segmenter:
    """Cuts the texts of an Arrow column into segments that share their smallest code of ``short`` bytes."""

    def __init__(self, length: int, short: int):
        self.length, self.short = length, short
        self.rolling = RollingCodes()

    def slices(self, texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The number of the first text, the bytes and the begins of runs of whole texts of about a megabyte."""
        data, begins = text_bytes(texts)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(begins, begins[at] + _SLICE_BYTES, "right")) - 1)
            yield at, data[begins[at]:begins[to]], begins[at:to + 1] - begins[at]
            at = to

    def segments(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, code, first byte and number of strings of every segment."""
        n = len(data) - self.length + 1
        empty = np.empty(0, np.int64)
        if n <= 0:
            return empty, empty.astype(np.uint64), empty, empty
        at = np.arange(len(data) - self.short + 1)
        codes = self.rolling(byte_codes(data), at, at + self.short)
        window, least, step = self.length - self.short + 1, codes, 1
        while 2 * step <= window:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        least = np.minimum(least[:n], least[window - step:window - step + n])
        of = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[:n]
        whole = np.arange(n) + self.length <= begins[of + 1]
        # A segment ends where the least code changes, or where its place falls out of the string.
        new = np.append(True, (least[1:] != least[:-1]) | (codes[:n - 1] == least[:-1]) | (of[1:] != of[:-1]))
        first = np.flatnonzero(new & whole)
        ends = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole) + 1
        return of[first], least[first], first, ends - first


def _segment_strings(docs: DataFrame, length: int, segmenter: Segmenter) -> tuple[DataFrame, DataFrame]:
    """Distinct segments with their bytes, and the places of all segments, for ``docs(doc, text, places)``.

    Without the column ``places`` every segment is taken, not only those that begin there.
    """
    def chosen(batch: pa.RecordBatch) -> Iterator[tuple]:
        if batch.num_columns == 2:
            for at, data, begins in segmenter.slices(batch.column(1)):
                of, code, first, size = segmenter.segments(data, begins)
                if len(of):
                    yield named(at, data, begins, of, code, first, size)
            return
        lists = batch.column(2)
        flat = lists.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        for at, data, begins in segmenter.slices(batch.column(1)):
            of, code, first, size = segmenter.segments(data, begins)
            own = slice(offsets[at], offsets[at + len(begins) - 1])
            wanted = flat[own] + np.repeat(begins[:-1], np.diff(offsets[at:at + len(begins)]))
            pick = np.isin(first, wanted)
            of, code, first, size = of[pick], code[pick], first[pick], size[pick]
            if len(of):
                yield named(at, data, begins, of, code, first, size)

    def named(at: int, data: np.ndarray, begins: np.ndarray, of: np.ndarray, code: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple:
        name = segmenter.rolling(byte_codes(data), first, first + size + length - 1) ^ size.astype(np.uint64)
        return at + of, code, first - begins[of], name, data, first, size

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, code, _, name, data, first, size in chosen(batch):
                which, _ = pd.factorize(name)
                copies = np.bincount(which)
                one = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(code[one].view(np.int64)), pa.array(name[one].view(np.int64)), pa.array(copies),
                    pa.array([data[a:b].tobytes() for a, b in zip(first[one], first[one] + size[one] + length - 1)], pa.binary())],
                    ["code", "name", "copies", "bytes"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for of, _, place, name, *_ in chosen(batch):
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(docs[of]), pa.array(place.astype(np.int32))],
                                                 ["name", "doc", "place"])

    return (docs.mapInArrow(strings, "code long, name long, copies long, bytes binary"),
            docs.mapInArrow(places, "name long, doc long, place int"))


def _one_each(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby("name", sort=False).agg({"code": "first", "copies": "sum", "bytes": "first"}).reset_index()


def _run_rows(names: list, starts: list, stops: list, rest: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(rest, pa.binary())],
                                      ["name", "start", "stop", "rest"])


def _settled(rows: pd.DataFrame, length: int) -> pa.RecordBatch:
    """The repeated runs of whole groups of segments."""
    rows = _one_each(rows)
    # Nothing is left to find where a code has one segment, or where all its segments repeat as a whole.
    by_code = rows.groupby("code")["copies"]
    alone = (by_code.transform("size").to_numpy() == 1) | (by_code.transform("min").to_numpy() > 1)
    out = []
    for name, text in rows.loc[rows["copies"] > 1, ["name", "bytes"]].itertuples(index=False):
        out.append((name, 0, len(text)))
    rest = rows[~alone]
    if len(rest):
        sorter = SuffixSorter(list(rest["bytes"]), length)
        starts = sorter.repeated_starts()
        edges = np.diff(np.append(starts, False).astype(np.int8), prepend=0)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        of = np.searchsorted(sorter.begins, first, "right") - 1
        out += zip(rest["name"].to_numpy()[of].tolist(), (first - sorter.begins[of]).tolist(), (last - sorter.begins[of] + length - 1).tolist())
    return _run_rows(*(list(zip(*out)) or [[], [], []]), [None] * len(out))


def _left_over(rows: pd.DataFrame) -> pa.RecordBatch:
    """Segments to be cut again, with their bytes. Those known to repeat as a whole are also reported as such."""
    rows = _one_each(rows)
    known = rows[rows["copies"] > 1]
    return _run_rows([*rows["name"], *known["name"]], [0] * (len(rows) + len(known)), [*rows["bytes"].str.len(), *known["bytes"].str.len()],
                     [*rows["bytes"], *[None] * len(known)])


def sort_groups(batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int, divisible: bool) -> Iterator[pa.RecordBatch]:
    """Runs ``(name, start, stop)`` that repeat within groups of segments; ``batches`` are sorted by code.

    Groups over twice ``shard_bytes`` are passed on unsorted if they are
    ``divisible``: their rows have the segment's bytes in ``rest``. So no more
    than a few times ``shard_bytes`` are ever held.
    """
    groups, size, too_large = [], 0, None
    for batch in batches:
        for part in np.array_split(np.arange(batch.num_rows), max(1, batch.nbytes // shard_bytes)):
            if not len(part):
                continue
            rows = batch.slice(part[0], len(part)).to_pandas()
            if too_large is not None:
                own = (rows["code"] == too_large).to_numpy()
                if own.any():
                    yield _left_over(rows[own])
                    rows = rows[~own]
                if not len(rows):
                    continue
                too_large = None
            groups.append(rows)
            size += int(rows["bytes"].str.len().sum())
            if size > shard_bytes:
                # The last code may go on, so its rows wait for the others.
                ready, last = pd.concat(groups), rows["code"].iloc[-1]
                going_on = (ready["code"] == last).to_numpy()
                if not going_on.all():
                    yield _settled(ready[~going_on], length)
                groups = [_one_each(ready[going_on])]
                size = int(groups[0]["bytes"].str.len().sum())
                if divisible and size > 2 * shard_bytes:
                    yield _left_over(groups[0])
                    groups, size, too_large = [], 0, last
    if groups:
        yield _settled(pd.concat(groups), length)


def _repeated_runs(strings: DataFrame, segmenter: Segmenter, shard_bytes: int) -> DataFrame:
    """For each segment ``name``, the runs ``(start, stop)`` of bytes that repeated strings cover."""
    length, short = segmenter.length, segmenter.short
    found = written(strings.repartition("code").sortWithinPartitions("code").mapInArrow(
        lambda batches: sort_groups(batches, length, shard_bytes, short < length), "name long, start int, stop int, rest binary"), "repeated-runs")
    runs, rest = found.filter("rest is null").drop("rest"), found.filter("rest is not null")
    if short == length or rest.isEmpty():
        return runs
    # Half the way to the full length, so that few strings remain whose code can lie in the same passage.
    longer = Segmenter(length, (short + length + 1) // 2)
    pieces, places = _segment_strings(rest.select(F.col("name").alias("doc"), F.col("rest").alias("text")), length, longer)
    within = places.join(_repeated_runs(pieces, longer, shard_bytes), "name").select(
        F.col("doc").alias("name"), (F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("stop")).alias("stop"))
    return runs.unionByName(within).distinct()


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove from each text of ``docs(doc_id, text)`` every byte that a repeated string covers.

    Texts are taken as UTF-8. A string of ``length`` bytes is repeated if it also
    starts anywhere else, in the same text included; none reaches over the end
    of a text. All copies go, and strings are judged on the input. Returns one
    row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which may cut a character. A null
    text is empty. Rows are separate documents even if they repeat each other;
    other columns are ignored.
    """
    segmenter = Segmenter(length, max(1, length // 5))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_of = batch.column(0).to_numpy()
            found = [(docs_of[at + s[0]], s[1], s[2] - begins[s[0]]) for at, data, begins in segmenter.slices(batch.column(1))
                     for s in [segmenter.segments(data, begins)]]
            if found:
                doc, code, place = (np.concatenate(x) for x in zip(*found))
                yield place_rows(code, np.zeros(len(code), np.int32), doc, place)

    rows = docs.select(row_key(docs).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = repeated(rows.select("doc", "text").mapInArrow(codes, PLACES))
    # Read by both steps below, so it is found once.
    near = rows.join(written(shared, "shared-segments"), "doc").select("doc", "text", "places")
    strings, places = _segment_strings(near, length, segmenter)
    runs = places.join(_repeated_runs(strings, segmenter, shard_bytes), "name").groupBy("doc").agg(
        F.collect_set(F.struct((F.col("place") + F.col("start")).alias("a"), (F.col("place") + F.col("stop")).alias("b"))).alias("runs"))
    marked = rows.join(runs, "doc", "left").select("doc_id", "text", "runs.a", "runs.b")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, begins = text_bytes(batch.column(1))
            counts = batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            base = np.repeat(begins[:-1], counts)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, base + batch.column(2).flatten().to_numpy(), 1)
            np.add.at(change, base + batch.column(3).flatten().to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone & ~np.append(False, gone[:-1])
            inner = begins[:-1][np.diff(begins) > 0]
            opens[inner] |= gone[inner]  # runs end with their text
            total = lambda mask: np.diff(np.append(0, np.cumsum(mask))[begins])
            left = np.append(0, np.cumsum(~gone))[begins]
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(begins)), pa.array(total(gone)), pa.array(total(opens)), kept],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
