"""Grouping the spelling variants of a corpus: frequent words that differ by one letter.

All words are written into two tries, one read forwards and one backwards, and
the nodes of both are numbered. A pair (node of the letters before a place, node
of the letters behind it) then stands for a word with one letter left out there,
or for a whole word cut there. Two words that share the pair of a left-out
letter differ by a replaced letter; a word whose pair with a left-out letter is
that of a whole word has one letter more. So equal pairs of integers give exactly
the words at distance one.

Each node must have one number, although the words are spread over tasks. Some
words (pivots) cut the sorted words into ranges: a node that is no beginning of a
pivot has all its words in one range, whose task numbers it, and the few others
are numbered alike everywhere.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwise.llm.places import RollingCodes, text_slices
from cartwise.llm.tables import written
from cartwise.llm.terms import find_terms, first_of_each, latin_letters

MIN_LETTERS = 5
MIN_COUNT = 3
PIVOTS = 2000       # ranges of words that are numbered together; any number gives the same result
_RANGE_BITS = 40    # node numbers within a range


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for each word of ``docs(text)`` with enough letters that occurs often enough.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF; only
    A-Z become lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingCodes()
        for batch in text_slices(batches, 0):
            found = find_terms(batch.column(0), latin_letters, rolling, min_letters)
            which, first = first_of_each(found.codes)
            yield pa.RecordBatch.from_arrays([pa.array([found.text(k) for k in first], pa.string()),
                                              pa.array(np.bincount(which, minlength=len(first)), pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long").filter(F.length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def common_length(a: str, b: str) -> int:
    """How many letters two words share at their beginning."""
    if b.startswith(a):
        return len(a)
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class TrieNumbers:
    """Numbers the nodes on the way to each word of a range; words come in sorted order."""

    def __init__(self, pivots: list[str]):
        self.pivots, self.paths, made = pivots, [], 1
        last, path = "", [0]
        for word in pivots:
            shared = common_length(last, word)
            path = path[:shared + 1] + list(range(made, made + len(word) - shared))
            made += len(word) - shared
            self.paths.append(path)
            last = word
        self.range, self.last, self.path, self.made = None, "", [0], 0

    def range_of(self, word: str) -> int:
        return bisect_right(self.pivots, word)

    def nodes(self, word: str) -> list[int]:
        """The number of the node after 0, 1, 2, ... letters of ``word``."""
        k = self.range_of(word)
        if k != self.range:
            self.range, self.last, self.path, self.made = k, "", [0], (k + 1) << _RANGE_BITS
        known, path = common_length(self.last, word), self.path
        for near in (k - 1, k):
            if 0 <= near < len(self.pivots):
                shared = common_length(self.pivots[near], word)
                if shared > known:
                    known, path = shared, self.paths[near]
        fresh = len(word) - known
        self.last, self.path = word, path[:known + 1] + list(range(self.made, self.made + fresh))
        self.made += fresh
        return self.path


def numbered_words(words: DataFrame) -> DataFrame:
    """``word, before, behind`` for distinct ``words(word)``.

    At each place of a word, from in front of it to its end, ``before`` has the
    trie node of the letters before the place and ``behind`` that of the letters
    behind it, read backwards. The last node of ``before`` belongs to this word alone.
    """
    pivots = [r["word"] for r in words.orderBy(F.xxhash64("word"), "word").limit(PIVOTS).select("word").collect()]
    sides = {False: sorted(pivots), True: sorted(w[::-1] for w in pivots)}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            for backwards, ends in sides.items():
                keys = [w[::-1] for w in own] if backwards else own
                yield pa.RecordBatch.from_arrays([pa.array([backwards] * len(own), pa.bool_()), pa.array([bisect_right(ends, k) for k in keys], pa.int32()),
                                                  pa.array(keys, pa.string())], ["backwards", "range", "key"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = {side: TrieNumbers(ends) for side, ends in sides.items()}
        for batch in batches:
            sides_of, keys = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            paths = [tries[side].nodes(key) for side, key in zip(sides_of, keys)]
            words = [key[::-1] if side else key for side, key in zip(sides_of, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), batch.column(0), pa.array(
                [path[::-1] if side else path for side, path in zip(sides_of, paths)], pa.list_(pa.int64()))], ["word", "backwards", "nodes"])

    ranged = words.select("word").mapInArrow(spread, "backwards boolean, range int, key string")
    nodes = (ranged.repartition("backwards", "range").sortWithinPartitions("backwards", "range", "key")
             .mapInArrow(number, "word string, backwards boolean, nodes array<long>"))
    return nodes.groupBy("word").agg(F.first(F.expr("if(backwards, null, nodes)"), True).alias("before"),
                                     F.first(F.expr("if(backwards, nodes, null)"), True).alias("behind"))


def _pair_dictionary(numbered: DataFrame) -> DataFrame:
    """``before, behind, id, left_out, once`` for every place of each word of ``numbered(word, before, behind)``.

    ``left_out`` says whether the letter at the place is skipped. The same word
    results from skipping any of several equal letters in a row; ``once`` marks the last of them.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                before, behind = (part.column(k).flatten().to_numpy() for k in (1, 2))
                counts = part.column(1).value_lengths().to_numpy()
                last = np.cumsum(counts) - 1
                letters = np.frombuffer("\0".join([*part.column(0).to_pylist(), ""]).encode("utf-32-le"), np.uint32)
                skipped = np.ones(len(before), bool)
                skipped[last] = False
                skipped = np.flatnonzero(skipped)
                ids = np.repeat(before[last], counts)
                n = len(before)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(before, before[skipped])), pa.array(np.append(behind, behind[skipped + 1])), pa.array(np.append(ids, ids[skipped])),
                    pa.array(np.append(np.zeros(n, bool), np.ones(len(skipped), bool))),
                    pa.array(np.append(np.zeros(n, bool), letters[skipped] != letters[skipped + 1]))],
                    ["before", "behind", "id", "left_out", "once"])

    return numbered.select("word", "before", "behind").mapInArrow(places, "before long, behind long, id long, left_out boolean, once boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Both ``word, near`` and its reverse for any two of the distinct ``words(word)`` that differ by one inserted, deleted or replaced letter.

    Words with the same letter left out differ in that letter alone, so no more
    of them meet than there are letters.
    """
    numbered = written(numbered_words(words), "trie-nodes")
    pairs = written(_pair_dictionary(numbered), "trie-pairs")
    other = pairs.select("before", "behind", F.col("id").alias("near"), F.col("left_out").alias("replaced"))
    met = (pairs.filter("left_out").join(other, ["before", "behind"]).filter("if(replaced, id != near, once)")
           .select(F.explode(F.expr("if(replaced, array(struct(id, near)), array(struct(id, near), struct(near as id, id as near)))")).alias("pair"))
           .select("pair.id", "pair.near"))
    names = numbered.select(F.element_at("before", -1).alias("id"), "word")
    return (met.join(names, "id").join(names.select(F.col("id").alias("near"), F.col("word").alias("other")), "near")
            .select("word", F.col("other").alias("near")))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Tie each frequent word of ``docs(text)`` to the spelling it is probably a variant of.

    Returns ``word, form, root, n, n_near, form_n``: of the words that differ from
    it by one letter (``n_near`` of them), ``form`` is the most frequent, the first
    in code-point order among equals, if it occurs at least twice as often;
    otherwise ``form`` and ``form_n`` are null. ``root`` is where following forms
    ends. See :func:`word_counts` for what a word is. Null and empty texts have no
    words; repeated rows count each; other columns are ignored.
    """
    words = written(word_counts(docs, min_letters, min_count), "word-counts")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _followed(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """``word, root`` with each root replaced by its own until none has one. Each pass doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "word-roots")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")
