"""Near-duplicate texts by a Jaccard join of their word shingles.

Two texts link if their sets of ``size``-word shingles are similar enough. Under
any fixed order of shingles, such sets share one of their first few (the
prefix). Texts with equal sets are one class. Classes with the same prefix and
set size form a group; only groups that share enough prefix shingles are paired,
and the pairs are expanded to their members and verified in full.

A cluster of many alike texts would make a pair of every two. So each group is
first compared with the first group of its shingles alone; what these links
connect needs no more links, and only pairs across components are looked at.
Those are found by what their sets differ in from a set in their middle, as
edited copies of one text share nearly everything else.

Any order gives the same links. Here the most frequent shingles come last, so
that a passage found in many texts rarely makes candidates, and the rest
follow by code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cartwise.llm.passages import _word_codes, word_bounds
from cartwise.llm.places import RollingCodes, mixed, text_bytes, text_slices
from cartwise.llm.tables import components, last_table_stays, written

SIZE = 5
PERCENT = 80
FREQUENT = 200_000      # shingles placed last; bounds what every task is sent, not the result
BROADCAST_IDS = 500_000
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SETS = "doc_id long, n long, set_code long, prefix_code long, prefix array<long>, parities array<long>"


def shingle_codes(texts: pa.StringArray, size: int, rolling: RollingCodes) -> tuple[np.ndarray, np.ndarray]:
    """The text number and code of every shingle; a shorter text is one shingle, one without words has none."""
    data, begins = text_bytes(texts)
    data = _LOWER[data]
    starts, stops, first = word_bounds(data, begins)
    n_words = np.diff(first)
    of = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(starts)) - first[of]
    at = np.flatnonzero((place + size <= n_words[of]) | ((place == 0) & (n_words[of] < size)))
    return of[at], rolling(_word_codes(data, starts, stops, rolling), at, at + np.minimum(size, n_words[of[at]]))


def shingle_sets(texts: pa.StringArray, size: int, rolling: RollingCodes, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingles in the global order, text by text, and where each text's begin."""
    of, code = shingle_codes(texts, size, rolling)
    key = code >> np.uint64(1)
    if len(last):
        key[last[np.minimum(np.searchsorted(last, key), len(last) - 1)] == key] |= np.uint64(1 << 63)
    order = np.lexsort((key, of))
    of, key = of[order], key[order]
    new = np.append(True, (of[1:] != of[:-1]) | (key[1:] != key[:-1]))[:len(of)]
    return key[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def shingle_parities(codes: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    """Two to four bits per shingle of each set: whether an odd number of its shingles fall on a bit.

    Sets with the same shingles have the same bits, and each shingle that only one of
    two sets has changes one bit at most. So the bits in which they differ are never
    more than the shingles in which they do, at a small part of the size.
    """
    n = np.diff(begins)
    words = np.left_shift(1, np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64))
    first = np.append(0, np.cumsum(words))
    of = np.repeat(np.arange(len(n)), n)
    bit = 64 * first[of] + (codes & (64 * words[of] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(bit, minlength=64 * first[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)))


def often_repeated(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes that occur at least four times, and how often; ``codes`` are sorted in place.

    A table of all codes would take several times their size.
    """
    codes.sort()
    often = np.unique(codes[3:][codes[3:] == codes[:-3]])
    return often, np.searchsorted(codes, often, "right") - np.searchsorted(codes, often)


def frequent_shingles(docs: DataFrame, size: int = SIZE, at_most: int = FREQUENT) -> np.ndarray:
    """Order keys of up to ``at_most`` of the most frequent shingles, counted over all texts.

    Shingles that occur fewer than four times in a batch of rows are left out
    of its counts; this only affects how fast the join is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingCodes()
        for batch in batches:
            codes = np.concatenate([np.empty(0, np.uint64), *(shingle_codes(part.column(0), size, rolling)[1] for part in text_slices(iter([batch]), 0))])
            codes >>= np.uint64(1)
            often, n = often_repeated(codes)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    counts = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "key").limit(at_most).select("key").toArrow().column(0).to_numpy()
    return np.sort(top.view(np.uint64))


def near_duplicate_texts(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Connect the rows of ``docs(doc_id, text)`` whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id``, the
    smallest ``doc_id`` reachable by links, itself included. Words are separated
    by ASCII white space and compared with A-Z in lower case. A text with fewer
    than ``size`` words is one shingle; null texts and texts without words link
    with nothing. A row without ``doc_id`` links through others that have its
    set. Other columns are ignored.
    """
    with last_table_stays(docs.sparkSession):
        return written(_components_of_texts(docs, size, percent), "shingle-components")


def _components_of_texts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    last = frequent_shingles(docs, size)
    needed = lambda n: -(-percent * n // 100)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingCodes()
        for batch in text_slices(batches, 1):
            keys, begins = shingle_sets(batch.column(1), size, rolling, last)
            n = np.diff(begins)
            length = np.where(n > 0, n - needed(n) + 1, 0)
            of = np.repeat(np.arange(len(n)), n)
            in_prefix = np.arange(len(keys)) - begins[of] < length[of]
            sums = lambda x: np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64))
            codes = mixed(keys)
            whole, front = sums(codes), sums(np.where(in_prefix, codes, np.uint64(0)))
            code = lambda s: pa.array(mixed(s[begins[1:]] - s[begins[:-1]]).view(np.int64))
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(keys[in_prefix].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), code(whole), code(front), prefix, shingle_parities(codes, begins)],
                                             ["doc_id", "n", "set_code", "prefix_code", "prefix", "parities"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = written(texts.mapInArrow(sets, SETS), "shingle-sets")
    classes = written(rows.filter("n > 0").groupBy("n", "set_code", "prefix_code").agg(F.min("doc_id").alias("id")), "shingle-classes")
    shared = written(_shared_shingles(rows, classes), "shared-shingles")
    stars = written(_star_pairs(shared, classes), "shingle-stars")
    links = _verified(_whole_sets(texts, stars.select(F.explode(F.array("id_a", "id_b")).alias("id")), size, last), stars, percent)
    connected = components(links, "id_a", "id_b")
    near = written(_neighbourhoods(shared, classes, connected, percent), "shingle-neighbourhoods")
    close = written(near.filter("close").select("id", "component", "centre").distinct(), "shingle-close")
    apart = written(_pairs_apart(near, percent), "shingle-apart")
    apart = written(_with_like_parities(apart, rows, percent), "shingle-alike")
    ids = close.select(F.explode(F.array("id", "centre")).alias("id")).unionByName(apart.select(F.explode(F.array("id_a", "id_b")).alias("id")))
    sets = _whole_sets(texts, ids, size, last)
    differences = written(_differences(close, sets, percent), "shingle-differences")
    pairs = written(_pairs_across(differences, percent).unionByName(apart).distinct(), "shingle-candidates")
    across = _verified(sets, pairs, percent)
    rest = differences.filter("linked").select(F.col("centre").alias("id_a"), F.col("id").alias("id_b")).unionByName(across)
    if not rest.isEmpty():
        connected = components(links.unionByName(rest), "id_a", "id_b")

    labels = classes.join(connected, "id", "left").select("n", "set_code", F.coalesce("component", "id").alias("component_id"))
    return rows.join(labels, ["n", "set_code"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _shared_shingles(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """The prefix shingles of each group (``n, prefix_code``, with prefix length ``p``) that at least two classes have.

    ``all`` is how many classes have the ``token``, ``after`` how many shingles of
    the set follow it in the global order, and ``before`` how many shared ones
    precede it.
    """
    groups = rows.filter("n > 0").groupBy("n", "prefix_code").agg(F.first("prefix").alias("prefix"))
    groups = groups.join(classes.groupBy("n", "prefix_code").agg(F.count(F.lit(1)).alias("members")), ["n", "prefix_code"])
    tokens = groups.select("n", "prefix_code", "members", F.size("prefix").alias("p"), F.posexplode("prefix").alias("at", "token"))
    shared = tokens.withColumn("all", F.sum("members").over(Window.partitionBy("token"))).filter("all > 1")
    before = F.row_number().over(Window.partitionBy("n", "prefix_code").orderBy("at")) - 1
    return shared.select("token", "n", "prefix_code", "p", "all", before.alias("before"), (F.col("n") - F.col("at") - 1).alias("after"))


def _star_pairs(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Each class with the first of its group, and each group's first with that of the group that leads most of its shingles.

    A shingle is led by the group whose prefix is shared most. Among copies with
    various edits that is one with few edits, which links with more of them than
    any other. These pairs only save work later: none has to be here.
    """
    own = F.struct("n", "prefix_code")
    first = classes.filter("id is not null").groupBy("n", "prefix_code").agg(F.min("id").alias("id_a"))
    within = classes.join(first, ["n", "prefix_code"]).filter("id != id_a").select("id_a", F.col("id").alias("id_b"))
    by_group = Window.partitionBy("n", "prefix_code")
    leaders = (shared.withColumn("standing", F.sum("all").over(by_group) / F.col("p"))
               .groupBy("token").agg(F.max(F.struct("standing", own.alias("group"))).alias("most")).select("token", F.col("most.group").alias("lead")))
    led = (shared.join(leaders, "token").filter(own != F.col("lead")).groupBy("n", "prefix_code", "p", "lead").count()
           .filter("4 * count >= p").select("n", "prefix_code", "lead"))
    across = (led.join(first.withColumnRenamed("id_a", "id_b"), ["n", "prefix_code"]).select("id_b", "lead.n", "lead.prefix_code")
              .join(first, ["n", "prefix_code"]).select("id_a", "id_b"))
    return within.unionByName(across)


def _neighbourhoods(shared: DataFrame, classes: DataFrame, connected: DataFrame, percent: int) -> DataFrame:
    """A ``centre`` for all classes that share a prefix shingle (``token``) and are of like size.

    Similar sets are in the same or in adjacent size bands, so each class is
    in the slots of its own band and of the next. The class whose prefix is
    shared most is the centre of a slot; copies of one text mostly have one
    centre in common. Slots within one component hold nothing to look for.
    A class is ``close`` to a centre that it meets in a quarter of its prefix.
    """
    members = classes.join(connected, "id", "left").filter("id is not null").select(
        "n", "prefix_code", "id", F.coalesce("component", "id").alias("component"))
    standing = F.sum("all").over(Window.partitionBy("n", "prefix_code")) / F.col("p")
    held = shared.withColumn("standing", standing).join(members, ["n", "prefix_code"])
    # Wider than the sizes of similar sets can differ, so that rounding never puts them two bands apart.
    band = F.floor(F.log(F.col("n")) / math.log(1.05 * 100 / percent))
    held = held.select("token", F.explode(F.array(band, band + 1)).alias("slot"), "id", "n", "p", "before", "after", "component", "standing")
    slots = (held.groupBy("token", "slot").agg(F.max(F.struct("standing", "id")).alias("most"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("token", "slot", F.col("most.id").alias("centre")))
    held = written(held.join(slots, ["token", "slot"]).drop("standing"), "shingle-slots")
    close = held.groupBy("id", "centre").agg((4 * F.count(F.lit(1)) >= F.max("p")).alias("close"))
    return held.join(close, ["id", "centre"])


def _pairs_apart(near: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different components that share a prefix shingle but are not both close to its centre.

    Before the shingle no more can be shared than either set has shared ones
    there, and after it no more than follow in either set. So a text with many
    shingles of its own does not meet a cluster it cannot belong to.
    """
    side = lambda df, s: df.select("token", "slot", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "before", "after", "component", "close")])
    met = side(near.filter("not close"), "a").join(side(near, "b"), ["token", "slot"]).filter(
        f"component_a != component_b and (close_b or id_a < id_b) "
        f"and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) "
        f"and (100 + {percent}) * (least(before_a, before_b) + 1 + least(after_a, after_b)) >= {percent} * (n_a + n_b)")
    return met.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()


def _with_like_parities(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar by the parities of their sets; few others need to have their whole sets compared."""
    def side(s: str) -> DataFrame:
        sets = _with_ids(rows.select(F.col("doc_id").alias("id"), "n", "parities"), pairs.select(F.col(f"id_{s}").alias("id")))
        return sets.select(*[F.col(c).alias(f"{c}_{s}") for c in sets.columns])

    # Of two sets with a different number of bits, the larger number is folded onto the smaller.
    half = lambda x: f"zip_with(slice({x}, 1, size({x}) div 2), slice({x}, size({x}) div 2 + 1, size({x}) div 2), (p, q) -> p ^ q)"
    like = lambda x, y: f"if(size({x}) > size({y}), {half(x)}, {x})"
    both = pairs.join(side("a"), "id_a").join(side("b"), "id_b").select(
        "id_a", "id_b", (F.col("n_a") + F.col("n_b")).alias("n"), F.expr(like("parities_a", "parities_b")).alias("a"), F.expr(like("parities_b", "parities_a")).alias("b"))
    unlike = "aggregate(zip_with(a, b, (p, q) -> bit_count(p ^ q)), 0, (sum, bits) -> sum + bits)"
    return both.filter(f"size(a) != size(b) or {100 + percent} * {unlike} <= {100 - percent} * n").select("id_a", "id_b").distinct()


def _differences(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each set differs from its centre's: ``d`` shingles, those that many sets of the centre differ in last.

    ``linked`` tells whether the two are similar.
    """
    near = near.filter("id != centre")
    centres = _with_ids(sets, near.select(F.col("centre").alias("id"))).select(F.col("id").alias("centre"), F.col("sum").alias("centre_sum"), F.col("keys").alias("centre_keys"))
    both = near.join(centres, "centre").join(_with_ids(sets, near.select("id")).drop("sum"), "id")
    found = both.select("id", "component", "centre", "centre_sum", F.size("keys").alias("n"), F.size("centre_keys").alias("centre_n"),
                        F.concat(F.array_except("keys", "centre_keys"), F.array_except("centre_keys", "keys")).alias("differs"))
    found = written(found.withColumn("d", F.size("differs")).withColumn(
        "linked", F.expr(f"{100 + percent} * d <= {100 - percent} * (n + centre_n)")), "shingle-centres")
    key = ["centre", "centre_sum"]
    # At least a tenth of the sets hold each of these, so there are at most ten times as many as an average set has.
    often = (found.select(*key, F.explode("differs").alias("shingle")).groupBy(*key, "shingle").count().filter("count > 1")
             .join(found.groupBy(*key).agg(F.count(F.lit(1)).alias("sets")), key).filter("10 * count >= sets")
             .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("count", "shingle")))["shingle"].alias("often")))
    return found.join(often, key, "left").withColumn("differs", F.when(F.col("often").isNull(), F.col("differs")).otherwise(
        F.concat(F.array_except("differs", "often"), F.array_intersect("often", "differs")))).drop("often")


def _pairs_across(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different components that could be similar, by what they differ in from a common centre.

    What two sets do not share is what their differences from a third set do not
    share. So a set that is not similar to the centre can only be similar to one
    that differs from the centre in some of the same shingles, and copies with
    edits of their own never meet, however many there are. Two sets that are both
    similar to the centre are connected through it.

    As in any prefix join, only the first differences are looked up: the place of
    the first common one bounds how many there can be.
    """
    apart, alike = 100 + percent, 100 - percent
    # With a partner at most 100 / percent times as large; a linked set only looks for partners that are not.
    far = F.col("n") * (alike * (100 + percent) / (apart * percent))
    close = (F.col("d") + (F.col("n") - F.col("centre_n")) * (alike / apart)) / 2
    first = F.slice("differs", 1, (F.floor(F.when(F.col("linked"), close).otherwise(far)) + 2).cast("int"))
    held = written(differences.select("centre", "centre_sum", "id", "component", "n", "d", "linked", F.posexplode(first).alias("at", "shingle")), "shingle-first-differences")
    key = ["centre", "centre_sum", "shingle"]
    # In each shingle's largest component nobody looks for partners: all pairs across have a member outside it.
    main = (held.groupBy(*key, "component").count().groupBy(*key)
            .agg(F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("components"))
            .filter("components > 1").select(*key, F.col("most.component").alias("main")))
    held = held.join(main, key).withColumn("outside", F.col("component") != F.col("main")).drop("main")
    side = lambda df, s: df.select(*key, *[F.col(c).alias(f"{c}_{s}") for c in df.columns if c not in key])
    met = side(held.filter("outside"), "a").join(side(held, "b"), key).filter(
        f"component_a != component_b and (not outside_b or id_a < id_b) and not (linked_a and linked_b) "
        f"and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) "
        f"and {apart} * (d_a + d_b - 2 * least(d_a - at_a, d_b - at_b)) <= {alike} * (n_a + n_b)")
    return met.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the given ``id``; few ids are sent to the rows, so that no others are shuffled."""
    involved = written(ids.distinct(), "shingle-involved")
    return rows.join(F.broadcast(involved) if involved.count() <= BROADCAST_IDS else involved, "id", "left_semi")


def _whole_sets(texts: DataFrame, ids: DataFrame, size: int, last: np.ndarray) -> DataFrame:
    """The whole sets of the texts with the given ``id``, in the global order.

    Rows that repeat an id hold one set per distinct text; each is compared.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingCodes()
        for batch in text_slices(batches, 1):
            keys, begins = shingle_sets(batch.column(1), size, rolling, last)
            sums = np.append(np.uint64(0), np.cumsum(keys, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)), pa.ListArray.from_arrays(
                pa.array(begins, pa.int32()), pa.array(keys.view(np.int64)))], ["id", "sum", "keys"])

    return written(_with_ids(texts.withColumnRenamed("doc_id", "id"), ids).select("id", "text")
                   .mapInArrow(whole, "id long, sum long, keys array<long>").dropDuplicates(["id", "sum"]), "shingle-verify")


def _verified(sets: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The candidates whose whole sets are similar enough."""
    side = lambda s: _with_ids(sets, candidates.select(F.col(f"id_{s}").alias("id"))).select(F.col("id").alias(f"id_{s}"), F.col("keys").alias(f"keys_{s}"))
    both = candidates.join(side("a"), "id_a").join(side("b"), "id_b")
    common = F.size(F.array_intersect("keys_a", "keys_b"))
    union = F.size("keys_a") + F.size("keys_b") - common
    return written(both.filter(100 * common >= percent * union).select("id_a", "id_b"), "shingle-links")


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` left when one text of each group of near duplicates stays: that of the smallest ``doc_id``.

    Rows without ``doc_id`` stay. Rows that repeat an id are told apart by their texts.
    """
    if not docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        key = F.xxhash64("doc_id", "text")
        rows = docs.filter("doc_id is not null").select(key.alias("key"), "doc_id", "text").dropDuplicates(["key"])
        found = near_duplicate_texts(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
        found = written(rows.select("key", "doc_id").join(found, "key"), "near-duplicate-rows")
        stay = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select(F.col("first.key").alias("key"))
        gone = found.join(stay, "key", "left_anti").select(F.col("key").alias("gone_key"))
        return docs.join(gone, F.col("doc_id").isNotNull() & (key == F.col("gone_key")), "left_anti")
    gone = near_duplicate_texts(docs).filter("component_id != doc_id").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
