"""Text operators against plain versions, on made-up rows with nulls, repeats and clashing column names."""

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwise.llm import exact, language, licenses, packing, passages, pieces, places, shingles, substrings, tokens
from tests.llm.brute import DOCS, by_id, shingle_components, without_repeats


def words(rng, alphabet, most, sep=" "):
    return sep.join(rng.choice(alphabet) for _ in range(rng.randint(0, most)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [words(rng, ["a", "b", "C", "é", "x.\n"], 40, rng.choice([" ", "  ", "\t"])) for _ in range(60)]
    texts += texts[:5] + [None, None, "", " ", "a" * 300, "ab " * 100]
    return [(None if k == 7 else k // 2 if k < 6 else k, t) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "other", 1) for r in rows], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("block_chars,code_bits", [(16384, 64), (20, 3)])
def test_exact_duplicates(docs, rows, none, block_chars, code_bits):
    groups = defaultdict(list)
    plain = lambda t: "".join((t or "").encode().decode().translate({c: None for c in (9, 10, 11, 12, 13, 32)}))
    for doc, text in rows:
        groups[plain(text)].append((-len(text or ""), doc is None, doc or 0, doc))
    expected = []
    for doc, text in rows:
        best = min(groups[plain(text)])
        expected.append((doc, best[3], len(groups[plain(text)]), hashlib.sha256(plain(text).encode()).hexdigest()))
    got = exact.exact_duplicates(docs, block_chars, code_bits).collect()
    assert by_id([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got]) == by_id(expected)
    assert sum(r.kept for r in got) == len(groups)
    assert exact.exact_duplicates(none).count() == 0


def test_drop_exact_duplicates_keeps_columns(docs, rows):
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == exact.exact_duplicates(docs).filter("kept").count()


@pytest.mark.parametrize("window", [2, 5, 9])
def test_repeated_passages(docs, rows, none, window):
    split = [(t or "").encode().split() for _, t in rows]
    expected = [(d, len(w), sum(g), b" ".join(x for x, y in zip(w, g) if not y).decode())
                for (d, _), w, g in zip(rows, split, without_repeats(split, window))]
    got = passages.drop_repeated_passages(docs, window, with_counts=True).collect()
    assert by_id([(r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode()) for r in got]) == by_id(expected)
    assert passages.drop_repeated_passages(docs, window).columns == docs.columns
    assert passages.drop_repeated_passages(none).count() == 0


@pytest.mark.parametrize("length,shard_bytes", [(5, 400), (12, 4 << 20)])
def test_repeated_bytes(docs, rows, none, length, shard_bytes):
    texts = [(t or "").encode() for _, t in rows]
    expected = []
    for (d, _), t, gone in zip(rows, texts, without_repeats(texts, length)):
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected.append((d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    got = substrings.drop_repeated_bytes(docs, length, shard_bytes).collect()
    assert by_id([(r[0], r[1], r[2], r[3], bytes(r[4])) for r in got]) == by_id(expected)
    assert substrings.drop_repeated_bytes(none).count() == 0


def test_repeated_bytes_around_a_common_passage(spark):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    short, whole = some(14), some(30)
    texts = [some(25) + (short if k % 2 else whole) + some(25) for k in range(80)]
    texts += [texts[3][5:50] + some(9), some(9) + texts[8][20:70], texts[5]]
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS)
    got = sorted(substrings.drop_repeated_bytes(frame, 20, 300).collect())
    expected = without_repeats([t.encode() for t in texts], 20)
    assert [bytes(r.kept).decode() for r in got] == ["".join(c for c, g in zip(t, gone) if not g) for t, gone in zip(texts, expected)]


def test_large_groups_of_segments_are_not_sorted_at_once(monkeypatch):
    sorted_bytes = []

    class Recorder(substrings.SuffixSorter):
        def __init__(self, strings, depth):
            sorted_bytes.append(sum(map(len, strings)))
            super().__init__(strings, depth)

    monkeypatch.setattr(substrings, "SuffixSorter", Recorder)
    rng = random.Random(1)
    # Code 2 has far more segments than fit, the others have a few each.
    segments = [(code, k, 1, rng.randbytes(30)) for k, code in enumerate([1] * 5 + [2] * 500 + [3] * 5)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(["code", "name", "copies", "bytes"], s)) for s in segments[k:k + 50]]) for k in range(0, 510, 50)]
    out = [r for b in substrings.sort_groups(iter(batches), 20, 1000, True) for r in b.to_pylist()]
    assert sorted(r["name"] for r in out if r["rest"]) == list(range(5, 505))
    assert sorted_bytes and max(sorted_bytes) <= 4000


def test_near_duplicates(spark, none):
    rng = random.Random(2)
    rows = []
    for k in range(240):
        text = words(rng, "aAbcdefgh", 60)
        if k % 3 and rows:  # an edited copy
            copy = (rng.choice(rows)[1] or "").split(" ")
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
            text = " ".join(copy)
        rows.append((k, text if k % 50 else None))
    expected = shingle_components(rows)
    frame = spark.createDataFrame([(*r, "other", 1) for r in rows], DOCS)
    assert by_id([tuple(r) for r in shingles.near_duplicate_texts(frame).collect()]) == expected
    assert any(component != doc for doc, _, component in expected)
    assert shingles.keep_one_per_component(frame).count() == sum(doc == component for doc, _, component in expected)
    assert shingles.near_duplicate_texts(none).count() == 0


def test_near_duplicates_around_a_common_text(spark):
    # Copies with up to five edits: many are similar to other copies only, and some to none.
    rng = random.Random(3)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for k in range(150):
        copy = list(base)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(20) * 5] = rng.choice("xy")
        rows.append((k, " ".join(copy)))
    expected = shingle_components(rows)
    frame = spark.createDataFrame([(*r, "other", 1) for r in rows], DOCS)
    assert by_id([tuple(r) for r in shingles.near_duplicate_texts(frame).collect()]) == expected
    assert len({component for _, _, component in expected}) > 1


def test_frequent_codes_are_counted_in_place():
    codes = np.random.default_rng(3).permutation(np.append(np.arange(10, 1_000_000), np.repeat([1, 2, 3], [4, 3, 9]))).astype(np.uint64)
    tracemalloc.start()
    often, n = shingles.often_repeated(codes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (often.tolist(), n.tolist()) == ([1, 3], [4, 9])
    assert peak < codes.nbytes


def test_unlike_pairs_are_told_by_parities(spark):
    # Sets of made-up codes: 0 and 1 are similar, 2 shares a third with them, 3 is larger and similar to 0 and 1, 4 shares nothing.
    codes = np.random.default_rng(4).integers(0, 2 ** 64, 9000, np.uint64)
    sets = [codes[:1000], codes[40:1040], codes[600:1600], codes[:1100], codes[5000:6000]]
    begins = np.append(0, np.cumsum([len(s) for s in sets]))
    parities = shingles.shingle_parities(np.concatenate(sets), begins).to_pylist()
    assert len(parities[3]) == 2 * len(parities[0])
    rows = spark.createDataFrame([(k, len(s), parities[k]) for k, s in enumerate(sets)], "doc_id long, n long, parities array<long>")
    pairs = spark.createDataFrame(list(itertools.combinations(range(5), 2)), "id_a long, id_b long")
    assert sorted(map(tuple, shingles._with_like_parities(pairs, rows, 80).collect())) == [(0, 1), (0, 3), (1, 3)]


def test_near_duplicates_with_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (5, text + " end"), (5, "a text of its own that nothing else is like"), (7, text + " stop"), (None, text)]
    kept = shingles.keep_one_per_component(spark.createDataFrame([(*r, "other", 1) for r in rows], DOCS))
    assert by_id([(r.doc_id, r.text) for r in kept.collect()]) == by_id([rows[0], rows[2], rows[4]])


def test_packing_places_every_token_once(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, vocabulary = Tokenizer.from_file(path), tokens.read_vocabulary(path)
    pieces_of, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.filter("doc_id > 5"), vocabulary, length=64).collect():
        pieces_of[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in rows:
        if doc is not None and doc > 5:
            own = sorted(pieces_of[doc], key=lambda r: r.start)
            assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == sum(x.length for x in own) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 64
    assert packing.pack_documents(none, vocabulary).count() == 0


def test_best_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(50):
        places = np.cumsum([rng.randint(1, 10) for _ in range(12)])
        penalties = np.array([rng.randint(0, 9) for _ in places])
        cost = {0: 0}
        for place, penalty in zip(places.tolist(), penalties.tolist()):
            cost[place] = min(c + 10 - (place - p) + penalty for p, c in cost.items() if place - p <= 10)
        ends = packing.best_cuts(places, penalties, 10)
        of = dict(zip(places.tolist(), penalties.tolist()))
        assert sum(10 - (b - a) + of[b] for a, b in zip([0, *ends], ends)) == cost[int(places[-1])]


def test_pieces_round_trip(docs, rows, none):
    vocabulary = pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary)
    assert by_id([(r.doc_id, r.decoded) for r in decoded.collect()]) == by_id([(d, t or "") for d, t in rows])
    assert pieces.encode_pieces(none, vocabulary).count() == 0


def best_score(text, vocabulary, unknown):
    """The greatest sum of piece scores over all ways to split ``text``, by trying every piece at every place."""
    data = (" " + text).encode() if text else b""
    scores = {p: vocabulary.scores[n] for n, p in enumerate(vocabulary.pieces) if vocabulary.usable[n]}
    best = [0.0] + [-np.inf] * len(data)
    for at in range(len(data)):
        if data[at] & 0xC0 == 0x80:
            continue
        width = len(data[at:].decode("utf-8")[0].encode())
        for end in range(at + 1, min(len(data), at + 64) + 1):
            piece = data[at:end]
            # No piece reaches over the start of a word.
            if piece in scores and b" " not in piece.lstrip(b" "):
                best[end] = max(best[end], best[at] + scores[piece])
        if data[at:at + width] not in scores:
            best[at + width] = max(best[at + width], best[at] + unknown)
    return best[-1]


def test_pieces_have_the_best_score():
    vocabulary = pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.PieceEncoder(vocabulary, pieces.build_trie({p: n for n, p in enumerate(vocabulary.pieces) if vocabulary.usable[n] and p}))
    texts = ["the unbelievable story", "internationalization  of   things", "é x", "aaaaaaaaaa", "Zürich 12345", "日本 語 ☃", ""]
    ids, begins = encoder.encode(pa.array([" " + t if t else "" for t in texts]))
    for k, text in enumerate(texts):
        own = ids[begins[k]:begins[k + 1]]
        single = ~vocabulary.usable[own]
        # Bytes that stand for one character cost what an unknown character costs, once.
        raw = np.array([vocabulary.pieces[i][0] for i in own[single]], np.uint8)
        total = vocabulary.scores[own[~single]].sum() + encoder.unknown * ((raw & 0xC0) != 0x80).sum()
        assert np.isclose(total, best_score(text, vocabulary, encoder.unknown)), text


def test_markers_are_one_token():
    # Invented texts with an end marker, whole and broken off.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), tokens.TokenEncoder(tokens.read_vocabulary(path))
    texts = ["a <|endoftext|> b", None, "plain words", "<|endoftext|><|endoftext|> x  ", "", " <|endoftext|", "é <|endoftext|>\n\n z"]
    ids, begins = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[begins[k]:begins[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_slices_hold_whole_texts_of_bounded_size():
    texts = ["x" * n for n in [10, 20, 500, 0, 30, 30, 30, 30]] + [None] * 3
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
    parts = list(places.text_slices(iter([batch.slice(1), batch.slice(0, 0)]), 1, 70))
    assert [t for p in parts for t in p.column(1).to_pylist()] == texts[1:]
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p.column(1).to_pylist()) <= 70 for p in parts)


def test_license_scan(spark, none):
    # Invented notices.
    texts = ["Under the MIT License.\nCC BY CC-BY", "Released under the MIT  License!", "license mit", None, "Licensed under CC BY-NC 4.0."]
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS)
    got = [tuple(r)[1:7] for r in sorted(licenses.scan_licenses(frame).collect())]
    assert got[0][:5] == (8, 3, 2, 6, "cc-by,mit")
    assert got[1] == (5, 1, 3, 3, "mit", "mit,mit-notice")
    assert got[2][1:] == (0, None, None, "", "")
    assert got[3] == (0, 0, None, None, "", "")
    assert got[4][4:] == ("cc-by", "cc-by,cc-by-nc-4.0-notice")
    assert licenses.scan_licenses(none).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("""# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation.""", "gpl,gpl-notice"),
    (""" * Redistribution and use in source and binary forms, with or without
         * modification, are permitted provided that the following conditions""", "bsd-notice"),
    ("Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0.", "cc-by,cc-by-4.0-notice,cc-by-nc-4.0-notice"),
    ("Licensed under CC BY-NC 4.0.\n" * 3, "cc-by,cc-by-nc-4.0-notice"),
    ("Licensed under CC BY-NC 4.0.\nLicensed under CC BY-SA 4.0.", "cc-by,cc-by-nc-4.0-notice,cc-by-sa-4.0-notice"),
    ("Licensed under the Apache License, Version 2.0, or\nreleased under the MIT license", "apache,apache-2.0-notice,mit,mit-notice"),
    ("Released in May. " + "One more word. " * 9 + "Under the bridge, a license.", ""),
])
def test_notices_over_several_lines(spark, text, labels):
    # Invented files with notices in their usual layout.
    frame = spark.createDataFrame([(1, text, "x", 1)], DOCS)
    assert licenses.scan_licenses(frame).first().labels == labels


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(docs.filter("doc_id % 5 != 0"))
    got = language.predict_languages(docs.filter("doc_id % 5 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert language.classify(model, [None, "", "12 .", "½ ²", "a"])[0][:4] == ["und"] * 4
    untrained = language.fit_languages(docs.filter("lang = 'none'"))
    assert language.classify(untrained, ["text"]) == (["und"], [0.0])


def test_documents_without_any_language_label_stay(spark):
    texts = ["Some words.", None, "", "12 .", "é"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = language.drop_undetermined(docs, language.fit_languages(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4]
