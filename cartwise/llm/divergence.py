"""How far the sources of a language differ in the terms they use, and by which terms.

Every source has a segment tree over the terms of its language: a leaf is the
count of one term, a node stands for the terms below it. Nodes are hash-consed:
equal stretches of counts are one node, whichever source they belong to and
wherever they stand. Two sources are compared by walking down both trees at once.
Pairs of nodes that were met before are only counted, so each is priced once.

The terms are dealt into subtrees of bounded size. Each task builds one subtree
of all sources (or of two blocks of them, if there are many), so neither a
frequent term nor a large source makes a large task.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwise.llm.places import RollingCodes, text_slices
from cartwise.llm.tables import written
from cartwise.llm.terms import any_letters, find_terms, first_of_each

MIN_DOCS = 10
TOP_TERMS = 10
SUBTREE_TERMS = 4096
BLOCK_SOURCES = 128
SCALE = 1_000_000_000
_FLUSH = 1 << 20        # distinct (source, term) pairs that a task gathers before it passes their counts on
_NO_TERM = -1           # fills a subtree up to a power of two


def reference_sql() -> str:
    """A plain SQL statement of :func:`source_divergence` over the view ``documents``."""
    return Path(__file__).with_name("source_divergence.sql").read_text()


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term, n, by_source`` for each term in at least ``min_docs`` documents of a language of ``docs(text, lang, source)``.

    ``by_source`` is an array of ``(source, n)`` without zeros. A term is a longest
    run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, gathered = RollingCodes(), _Gathered()
        for batch in text_slices(batches, 0):
            gathered.add(find_terms(batch.column(0), any_letters, rolling), batch.column(1).to_pylist(), batch.column(2).to_pylist())
            if gathered.size > _FLUSH:
                yield from gathered.rows()
                gathered = _Gathered()
        yield from gathered.rows()

    counted = docs.select("text", *_groups()).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves both sums.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
            .filter(F.col("docs") >= min_docs).drop("docs"))


def _groups() -> list[Column]:
    return [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]


class _Gathered:
    """Counts of terms by group, summed over slices of texts."""

    def __init__(self):
        self.groups: dict[tuple[str, str], int] = {}
        self.terms: dict[int, str] = {}
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = self.summed = 0

    def add(self, found, langs: list[str], sources: list[str]) -> None:
        group_of = np.array([self.groups.setdefault(g, len(self.groups)) for g in zip(langs, sources)], np.int64)
        which, first = first_of_each(found.codes)
        for k, code in zip(first.tolist(), found.codes[first].tolist()):
            if code not in self.terms:
                self.terms[code] = found.text(k)
        # Once per document, then once per group.
        pair, n = np.unique(found.of * max(1, len(first)) + which, return_counts=True)
        doc, term = np.divmod(pair, max(1, len(first)))
        self.parts.append((group_of[doc], found.codes[first][term], n, np.ones(len(n), np.int64)))
        self.size += len(n)
        if self.size > 2 * self.summed + _FLUSH // 4:
            self._sum()

    def _sum(self) -> None:
        if self.parts:
            group, code, n, docs = (np.concatenate(x) for x in zip(*self.parts))
            order = np.lexsort((code, group))
            group, code = group[order], code[order]
            first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (code[1:] != code[:-1]))[:len(group)])
            self.parts = [(group[first], code[first], *(np.add.reduceat(x[order], first) if len(first) else x for x in (n, docs)))]
            self.size = self.summed = len(first)

    def rows(self) -> Iterator[pa.RecordBatch]:
        self._sum()
        names = list(self.groups)
        for group, code, n, docs in self.parts:
            for at in range(0, len(group), 100_000):
                part = slice(at, at + 100_000)
                own = [names[g] for g in group[part].tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([g[0] for g in own], pa.string()), pa.array([g[1] for g in own], pa.string()),
                    pa.array([self.terms[c] for c in code[part].tolist()], pa.string()), pa.array(n[part], pa.int64()), pa.array(docs[part], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])


def frequency(n: str, total: str) -> Column:
    """The smoothed share of a count, in billionths and at least 1; exact for any count."""
    return F.expr(f"1 + ({SCALE}BD * ({n} + 2)) div cast({total} as decimal(20, 0))")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """:func:`frequency` of an array of counts."""
    if len(counts) and SCALE * (int(counts.max()) + 2) >= 2 ** 63:
        return np.array([1 + SCALE * (int(c) + 2) // total for c in counts], np.int64)
    return 1 + SCALE * (counts + 2) // total


class Subtrees:
    """Segment trees of several sources over the same terms, with equal nodes shared.

    ``counts`` has a row per source. A node of a level is a number; ``left`` and
    ``right`` of that level give its children in the level below. The leaves are
    numbers of the distinct ``values``.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        counts = np.hstack([counts, np.full((len(counts), width - counts.shape[1]), _NO_TERM, np.int64)])
        self.values, nodes = np.unique(counts, return_inverse=True)
        nodes, self.levels = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            made, numbers = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((made // size, made % size))
            nodes = numbers.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def meetings(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which counts meet in the pairs of sources ``(a, b)``: pair number, both counts, and for how many terms."""
        pair, x, y, times = np.arange(len(a)), self.roots[a], self.roots[b], np.ones(len(a), np.int64)
        for left, right in reversed(self.levels):
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            x, y = np.append(left[x], right[x]), np.append(left[y], right[y])
            size = int(max(x.max(), y.max())) + 1
            order = np.argsort(key := (pair * size + x) * size + y, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            pair, x, y, times = pair[order][first], x[order][first], y[order][first], np.add.reduceat(times[order], first)
        return pair, self.values[x], self.values[y], times


def source_distances(terms: DataFrame, sources: DataFrame, subtree_terms: int = SUBTREE_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """``lang, source, other, value`` for any two sources of a language, in both directions.

    ``terms(lang, term, n, by_source)`` are counts, ``sources(lang, source, total,
    n_terms)`` all sources with the denominator of their shares and the number of
    terms of the language.
    """
    sizes = sources.groupBy("lang").agg(F.max("n_terms").alias("n_terms"), F.ceil(F.count(F.lit(1)) / block_sources).cast("int").alias("blocks"))
    subtrees = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / subtree_terms)).cast("int")
    dealt = terms.join(sizes, "lang").withColumn("subtree", F.pmod(F.xxhash64("term"), subtrees).cast("int"))
    # Terms of like frequency lie side by side, so that more stretches are equal.
    slot = F.row_number().over(Window.partitionBy("lang", "subtree").orderBy(F.desc("n"), "term")) - 1
    counts = dealt.withColumn("slot", slot).select("lang", "subtree", "slot", "blocks", F.explode("by_source").alias("own")).select(
        "lang", "subtree", "blocks", "own.source", "slot", "own.n", F.lit(None).cast("long").alias("total"))
    # Every source takes part in every subtree, with or without terms there; its row says how many terms there are.
    per_subtree = dealt.groupBy("lang", "subtree").count()
    present = (sources.join(sizes.drop("n_terms"), "lang").withColumn("subtree", F.explode(F.sequence(F.lit(0), subtrees - 1)))
               .join(per_subtree, ["lang", "subtree"], "left")
               .select("lang", "subtree", "blocks", "source", F.lit(None).cast("int").alias("slot"), F.coalesce("count", F.lit(0)).alias("n"), "total"))
    own = F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int")
    rows = (counts.unionByName(present).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("lang", "subtree", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "source", "slot", "n", "total"))

    def compare(group: pa.Table) -> pa.Table:
        whole = group.filter(pa.compute.is_null(group.column("slot")))
        names, totals = whole.column("source").to_pylist(), whole.column("total").to_pylist()
        side, n_terms = whole.column("own").to_numpy(), whole.column("n")[0].as_py()
        lang, i, j = (group.column(c)[0].as_py() for c in ("lang", "i", "j"))
        a, b = np.nonzero((side[:, None] == i) & (side[None, :] == j))
        if i == j:
            a, b = a[a < b], b[a < b]
        value = np.zeros(len(a), np.int64)
        if len(a) and n_terms:
            filled = group.filter(pa.compute.is_valid(group.column("slot")))
            number = {name: k for k, name in enumerate(names)}
            counts = np.zeros((len(names), n_terms), np.int64)
            counts[[number[s] for s in filled.column("source").to_pylist()], filled.column("slot").to_numpy()] = filled.column("n").to_numpy()
            trees = Subtrees(counts)
            share = np.stack([shares(trees.values, total) for total in totals])
            # A few pairs at a time, so that memory does not follow their number.
            for k in range(0, len(a), 500):
                pair, x, y, times = trees.meetings(a[k:k + 500], b[k:k + 500])
                real = x != _NO_TERM
                pair, x, y, times = pair[real], x[real], y[real], times[real]
                x, y = (np.searchsorted(trees.values, v) for v in (x, y))
                p, q = share[a[k + pair], x], share[b[k + pair], y]
                np.add.at(value, k + pair, (p - q) ** 2 // (p + q) * times)
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": pa.array([names[k] for k in a], pa.string()),
                         "b": pa.array([names[k] for k in b], pa.string()), "value": value})

    parts = rows.groupBy("lang", "subtree", "i", "j").applyInArrow(compare, "lang string, a string, b string, value long")
    whole = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.expr("array(struct(a as source, b as other), struct(b as source, a as other))"))
    return whole.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.other", "value")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language of ``docs(text, lang, source)`` by their terms.

    Returns ``lang, source, part, item, value, rank``. With ``part`` ``pair``,
    ``item`` is another source and ``value`` their distance over all terms of the
    language; with ``term`` it is one of the ``top_terms`` terms that the source
    uses most above the language's average. Ranks go from 1 by falling value, then
    by item. Terms count that lie in at least ``min_docs`` documents of the language.

    A count n becomes the share ``p = 1 + floor(10^9 (n + 2) / (N + 2 V))``, with
    N the sum of all counts and V the number of terms; two shares differ by
    ``floor((p - q)^2 / (p + q))``. Null texts, languages and sources are empty
    text. Sources without terms still take part; a language without terms gives
    the value 0. Repeated rows count each; other columns are ignored.
    """
    terms = written(term_counts(docs, min_docs), "source-terms")
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count(F.lit(1)).alias("n_terms"))
    used = terms.select("lang", "term", F.col("n").alias("lang_count"), F.explode("by_source").alias("own")).select(
        "lang", "term", "lang_count", "own.source", "own.n")
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    v = F.coalesce("n_terms", F.lit(0))
    sources = written(docs.select(*_groups()).distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", v.alias("n_terms"), (F.coalesce("source_n", F.lit(0)) + 2 * v).alias("total"),
        (F.coalesce("lang_n", F.lit(0)) + 2 * v).alias("lang_total")), "sources")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(terms, sources).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    above = (used.join(sources, ["lang", "source"]).withColumn("p", frequency("n", "total")).withColumn("q", frequency("lang_count", "lang_total"))
             .filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value")))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return ranked(pairs).unionByName(ranked(above).filter(F.col("rank") <= top_terms))
