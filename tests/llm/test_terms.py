"""Spelling variants, source divergence and top-k search against plain versions, on made-up rows and the given tables."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cartwise.llm import divergence, spelling, terms, topk
from cartwise.llm.places import RollingCodes

DOCS = "doc_id long, text string, lang string, source string, term string, n int"


def edits(word, letters):
    """Every string at distance one."""
    yield from (word[:i] + word[i + 1:] for i in range(len(word)))
    yield from (word[:i] + a + word[i + 1:] for i in range(len(word)) for a in letters)
    yield from (word[:i] + a + word[i:] for i in range(len(word) + 1) for a in letters)


@pytest.mark.parametrize("pivots", [3, 2000])
def test_spelling_variants(spark, monkeypatch, pivots):
    monkeypatch.setattr(spelling, "PIVOTS", pivots)
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(2, 7))) for _ in range(400)] + ["zzzzz" * 400, "zzzzz" * 400 + "z"]
    words = [w for w in words for _ in range(int(rng.paretovariate(0.7)) % 60 + 1)]
    rng.shuffle(words)
    texts = [rng.choice(["1", " ", "_", "ł"]).join(words[k:k + 50]) for k in range(0, len(words), 50)] + [None, "", "12", "ABABA ababa Éaaaa"]
    counts = Counter()
    for text in texts:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update("".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in plain).split())
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    expected, form = [], {}
    near = {w: {v for v in edits(w, "abézÉ") if v in counts and v != w} if len(w) < 99 else {v for v in counts if len(v) > 99 and v != w} for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    frame = spark.createDataFrame([(k, t, "x", "y", "z", 1) for k, t in enumerate(texts)], DOCS)
    got = [tuple(r) for r in spelling.spelling_variants(frame, 3, 2).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(root != w and form[w] != root for w, _, root, *_ in expected)
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def test_terms_end_with_their_text():
    found = terms.find_terms(pa.array(["Ab", "cd", None, "", "é-x", "y"]), terms.any_letters, RollingCodes())
    assert [(int(found.of[k]), found.text(k)) for k in range(len(found.of))] == [(0, "ab"), (1, "cd"), (4, "é"), (4, "x"), (5, "y")]


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", docs) if isinstance(docs, pa.Table) else con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{docs}')")
    return con.execute(divergence.reference_sql()).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_divergence_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}/documents.parquet"
    got = [tuple(r) for r in divergence.source_divergence(spark.read.parquet(path)).collect()]
    assert sorted(got) == sorted(by_sql(path))


def test_source_divergence_over_many_subtrees_and_sources(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(k, " ".join("w" + "abcdefghij"[min(9, int(rng.expovariate(0.4)))] + rng.choice("xyzé") for _ in range(30)),
             rng.choice(["en", "en", None]), rng.choice(["s1", "s2", "s3", "s4", "s5", None]), "x", 1) for k in range(300)]
    rows += [(900, None, "en", "silent", "x", 1), (901, "rare words", "de", "a", "x", 1), (902, None, "de", "b", "x", 1)]
    frame = spark.createDataFrame(rows, DOCS)
    expected = sorted(by_sql(frame.toArrow()))
    assert sorted(tuple(r) for r in divergence.source_divergence(frame).collect()) == expected
    counted = divergence.term_counts(frame).persist()
    sources = divergence.source_divergence(frame).filter("part = 'pair'").select("lang", "source").distinct()
    v = counted.groupBy("lang").count()
    sums = counted.selectExpr("lang", "explode(by_source) own").groupBy("lang", "own.source").agg({"own.n": "sum"}).toDF("lang", "source", "s")
    sources = (sources.join(v, "lang", "left").join(sums, ["lang", "source"], "left")
               .selectExpr("lang", "source", "coalesce(s, 0) + 2 * coalesce(count, 0) total", "coalesce(count, 0) n_terms"))
    split = divergence.source_distances(counted, sources, subtree_terms=5, block_sources=2).collect()
    assert sorted(map(tuple, split)) == sorted((a, b, i, x) for a, b, part, i, x, _ in expected if part == "pair")
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    counts, total = np.array([0, 7, 10 ** 12]), 3 * 10 ** 12 + 1
    exact = [1 + 10 ** 9 * (c + 2) // total for c in counts.tolist()]
    assert divergence.shares(counts, total).tolist() == exact
    frame = spark.createDataFrame([(c, total) for c in counts.tolist()], "n long, total long")
    assert [r[0] for r in frame.select(divergence.frequency("n", "total")).collect()] == exact


def plain_search(rows, k):
    whole = {}
    for vec_id, v in rows:
        if vec_id is not None and v and all(x is not None and np.isfinite(x) for x in v):
            whole.setdefault(vec_id, []).append([int(np.floor(256 * x)) for x in v])
    out = []
    for query_id in whole:
        if query_id % 5 == 0:
            for q in whole[query_id][:1]:
                scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, vs in whole.items() if i != query_id for v in vs if len(v) == len(q))
                out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows,block_queries", [(1 << 15, 1 << 11), (60, 7)])
def test_greatest_products(spark, shard_rows, block_queries):
    rng = np.random.default_rng(8)
    x = (rng.standard_normal((250, 12)) / 3).astype(np.float32)
    x[50:90] = x[10]  # equal vectors: ties
    x[90:95] = 0
    x[95] = -np.abs(x[95])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    # Invented vectors that take no part, and two of another length.
    rows += [(300, None), (305, [float("nan")] * 12), (310, [None] + [1.0] * 11), (315, []), (None, [1.0] * 12), (320, [1.0, 2.0]), (321, [-0.5, 0.001])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    got = topk.greatest_products(frame, frame["vec_id"] % 5 == 0, 4, shard_rows=shard_rows, block_queries=block_queries).collect()
    assert sorted(map(tuple, got)) == plain_search(rows, 4)
    assert topk.greatest_products(frame.limit(0), frame["vec_id"] % 5 == 0).count() == 0


def test_search_looks_at_few_rows_in_full():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    x = np.floor(40 * (centres[np.arange(4000) % 40] + 0.1 * rng.standard_normal((4000, 32)))).astype(np.int64)
    index = topk.ImpactIndex(np.arange(4000), x)
    scored = []

    class Counting(np.ndarray):
        def __getitem__(self, rows):
            scored.append(len(rows))
            return np.asarray(super().__getitem__(rows))

    index.values = x.view(Counting)
    index.best(0, x[0], 5)
    assert sum(scored) < 1000
