"""Suffix sorting of byte strings by induction, with common-prefix values.

Some suffixes (those that start where a string turns from falling to rising)
are sorted first; the order of all others follows from them in two sweeps over
one queue per first byte. Each queue entry carries the suffix and the length of
the prefix it shares with the entry before it, and passes both on to the suffix
one byte longer. Queues beyond ``MEMORY_ENTRIES`` entries are kept in a file.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable

import numpy as np

from cartwise.llm.places import RollingCodes, byte_codes, mixed

MEMORY_ENTRIES = 20_000_000


class Queues:
    """First-in first-out queues of ``(suffix, common prefix)`` runs, in memory up to a limit and then on disk."""

    def __init__(self, limit: int):
        self.runs: list[list] = [[] for _ in range(257)]
        self.free, self.file = limit, None

    def append(self, symbol: int, suffixes: np.ndarray, shared: np.ndarray) -> None:
        if len(suffixes) <= self.free:
            self.free -= len(suffixes)
            self.runs[symbol].append((suffixes, shared))
            return
        # An unnamed file of this task alone, gone with the task.
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        self.file.write(suffixes.tobytes() + shared.tobytes())
        self.runs[symbol].append((at, len(suffixes)))

    def run(self, symbol: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.runs[symbol][k]
        if isinstance(first, np.ndarray):
            return first, second
        self.file.seek(first)
        return np.frombuffer(self.file.read(4 * second), np.int32), np.frombuffer(self.file.read(second), np.uint8)

    def all(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        runs = [self.run(symbol, k) for k in range(len(self.runs[symbol]))]
        return (np.concatenate([r[0] for r in runs]), np.concatenate([r[1] for r in runs])) if runs else (
            np.empty(0, np.int32), np.empty(0, np.uint8))


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair, by runs of doubling length."""
    out, level, length = np.empty(len(first), values.dtype), values, 1
    size = last - first + 1
    while len(first) and length <= size.max():
        own = (size >= length) & (size < 2 * length)
        out[own] = np.minimum(level[first[own]], level[last[own] - length + 1])
        level = np.minimum(level[:-length], level[length:]) if len(level) > length else level
        length *= 2
    return out


class SuffixSorter:
    """Sorts the suffixes of several strings; common prefixes are counted up to ``depth`` and end with the string."""

    def __init__(self, strings: Iterable[bytes], depth: int, memory_entries: int = MEMORY_ENTRIES):
        data = np.frombuffer(b"\0" + b"\0".join(strings) + b"\0", np.uint8)
        lengths = np.array([len(s) for s in strings], np.int64)
        self.begins = np.cumsum(lengths + 1) - lengths
        self.depth, self.memory_entries = depth, memory_entries
        # Symbol 0 ends a string; bytes follow from 1 on.
        self.symbols = data.astype(np.int16) + 1
        ends = np.append(0, self.begins + lengths)
        self.symbols[ends] = 0
        codes = byte_codes(data).copy()
        codes[ends] = mixed(np.arange(1, len(ends) + 1, dtype=np.uint64))
        self.codes, self.rolling = codes, RollingCodes()
        self.sums = np.append(np.uint64(0), np.cumsum(codes * self._powers(len(codes)), dtype=np.uint64))
        s = self.symbols
        differs = np.append(s[1:] != s[:-1], True)
        turn = np.minimum.accumulate(np.where(differs, np.arange(len(s)), len(s))[::-1])[::-1]
        self.falls = s[turn] > np.append(s, 0)[turn + 1]
        self.falls[ends] = False
        self.seeds = np.flatnonzero(~self.falls & np.append(True, self.falls[:-1])).astype(np.int32)

    def _powers(self, n: int) -> np.ndarray:
        self.rolling(np.zeros(n, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64))
        return self.rolling.powers[:n]

    def _same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of ``length`` symbols at ``a`` and ``b`` are equal."""
        end = len(self.codes)
        fits = np.maximum(a, b) + length <= end
        code = lambda p: (self.sums[np.minimum(p + length, end)] - self.sums[p]) * self.rolling.inverses[p]
        return fits & (code(a) == code(b))

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``depth``."""
        shared, step = np.zeros(len(a), np.int64), 1 << (self.depth.bit_length() - 1)
        while step:
            shared += step * self._same(a + shared, b + shared, step)
            step //= 2
        return np.minimum(shared, self.depth).astype(np.uint8)

    def _sweep(self, falling: bool, given: Queues, measured: bool = True) -> Queues:
        """Sort the falling (or the rising) suffixes, from those already ``given`` in the order of the sweep.

        Common prefixes are only worked out if they are to be ``measured``.
        """
        queues, s = Queues(self.memory_entries), self.symbols
        filled, least = np.zeros(257, bool), np.zeros(257, np.uint8)
        for symbol in range(257) if falling else range(256, -1, -1):
            least[:] = 0  # suffixes that begin with different symbols share nothing
            k, before = 0, None
            while True:
                if k < len(queues.runs[symbol]):
                    suffixes, shared = queues.run(symbol, k)
                elif k == len(queues.runs[symbol]):
                    suffixes, shared = given.all(symbol)
                    if measured and before is not None and len(suffixes):
                        shared = shared.copy()
                        shared[0] = self.common_prefix(np.array([before], np.int64), suffixes[:1].astype(np.int64))[0]
                else:
                    break
                k += 1
                if len(suffixes):
                    before = suffixes[-1]
                    self._pass_on(queues, suffixes, shared, falling, filled, least if measured else None)
        return queues

    def _pass_on(self, queues: Queues, suffixes: np.ndarray, shared: np.ndarray, falling: bool,
                 filled: np.ndarray, least: np.ndarray | None) -> None:
        """Queue the suffixes one symbol longer. ``least``: the least value since a queue last got an entry; None without values."""
        longer = np.maximum(suffixes - 1, 0)
        symbol = self.symbols[longer]
        from_ = np.flatnonzero((suffixes > 0) & (self.falls[longer] == falling) & (symbol > 0))
        if not len(from_):
            if least is not None:
                np.minimum(least, shared.min(), out=least)
            return
        order = np.argsort(symbol[from_], kind="stable")
        from_ = from_[order]
        target = symbol[from_]
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        tails = np.append(heads[1:], len(from_)) - 1
        out = longer[from_]
        if least is None:
            for a, b in zip(heads.tolist(), (tails + 1).tolist()):
                queues.append(int(target[a]), out[a:b], shared[:b - a])
            return
        first = np.append(0, from_[:-1] + 1)
        first[heads] = 0
        value = _range_minimum(shared, first, from_)
        value[heads] = np.minimum(value[heads], least[target[heads]])
        value = np.minimum(value.astype(np.int16) + 1, self.depth).astype(np.uint8)
        value[heads[~filled[target[heads]]]] = 0
        np.minimum(least, shared.min(), out=least)
        after = np.minimum.accumulate(shared[::-1])[::-1]
        least[target[heads]] = np.append(after, 255)[from_[tails] + 1]
        filled[target[heads]] = True
        for a, b in zip(heads.tolist(), (tails + 1).tolist()):
            queues.append(int(target[a]), out[a:b], value[a:b])

    def _as_given(self, suffixes: np.ndarray, shared: np.ndarray) -> Queues:
        given, symbol = Queues(self.memory_entries), self.symbols[suffixes]
        edges = np.flatnonzero(np.diff(symbol, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            given.append(int(symbol[a]), suffixes[a:b], shared[a:b])
        return given

    def _turned(self, queues: Queues) -> Queues:
        """The same suffixes for a sweep in the other direction."""
        turned = Queues(self.memory_entries)
        for symbol in range(257):
            suffixes, shared = queues.all(symbol)
            if len(suffixes):
                turned.append(symbol, suffixes[::-1], np.append(np.uint8(0), shared[:0:-1]))
        return turned

    def _sorted_seeds(self) -> np.ndarray:
        """Order the seeds: by the stretch up to the next seed, found by a first induction, then by what follows."""
        seeds = self.seeds
        rough = seeds[np.argsort(self.symbols[seeds], kind="stable")]
        rising = self._sweep(False, self._turned(self._sweep(True, self._as_given(rough, np.zeros(len(rough), np.uint8)), False)), False)
        is_seed = np.zeros(len(self.symbols), bool)
        is_seed[seeds] = True
        order = np.concatenate([rough[self.symbols[rough] == 0], *(
            own[is_seed[own]][::-1] for own in (rising.all(symbol)[0] for symbol in range(1, 257)))])
        length = np.zeros(len(self.symbols), np.int64)
        length[seeds] = np.diff(np.append(seeds, len(self.symbols) - 1)) + 1
        a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
        new = (length[a] != length[b]) | ~self._same(a, b, length[a])
        rank = np.empty(len(seeds), np.int64)
        rank[(np.cumsum(is_seed) - 1)[order]] = np.append(0, np.cumsum(new))
        step = 1
        while rank.max() < len(rank) - 1:
            key = rank * (len(rank) + 1) + np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
            by_key = np.argsort(key, kind="stable")
            rank[by_key] = np.append(0, np.cumsum(np.diff(key[by_key]) != 0))
            step *= 2
        ordered = np.empty_like(seeds)
        ordered[rank] = seeds
        return ordered

    def repeated_starts(self) -> np.ndarray:
        """For each symbol of the strings laid end to end, whether ``depth`` bytes from there also start elsewhere."""
        seeds = self._sorted_seeds()
        shared = np.append(np.uint8(0), self.common_prefix(seeds[:-1].astype(np.int64), seeds[1:].astype(np.int64)))
        falling = self._sweep(True, self._as_given(seeds, shared))
        rising = self._sweep(False, self._turned(falling))
        out = np.zeros(len(self.symbols), bool)
        for symbol in range(1, 257):
            down, up = falling.all(symbol), rising.all(symbol)
            for suffixes, shared in (down, up):
                equal = np.flatnonzero(shared[1:] >= self.depth)
                out[suffixes[equal]] = out[suffixes[equal + 1]] = True
            if len(down[0]) and len(up[0]):  # the greatest falling suffix stands next to the least rising one
                pair = np.array([down[0][-1], up[0][-1]], np.int64)
                if self.common_prefix(pair[:1], pair[1:])[0] >= self.depth:
                    out[pair] = True
        return out
