"""Web archives and embeddings, on made-up rows."""

import gzip

import numpy as np
import pytest
from pyarrow import fs

from cartwise.llm import vectors, warc


def test_archive_round_trip(spark, scratch):
    # Invented pages: two equal ones, an empty one and a null one.
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://b/\r\n4", ""), (5, "http://b/5", "x" * 9000)]
    warc.write_warc(warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")), scratch)
    got = {int(r.record_id.rsplit(":")[-1]): r for r in warc.read_warc(spark, scratch).collect()}
    assert {k: r.record_type for k, r in got.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert got[1].refers_to == "urn:page:2" and got[1].payload_bytes == len("<p>é</p>".encode())
    assert bytes(got[5].payload) == b"x" * 9000 and got[5].payload_digest == warc.payload_digest(b"x" * 9000)
    chosen = warc.read_warc(spark, scratch, with_payload=False).filter("record_type = 'response' and target_uri like 'http://b/%'")
    assert sorted(r.payload_bytes for r in chosen.collect()) == [0, 9000]


def test_damaged_payload_shows(spark, scratch):
    # An invented archive whose payload was changed after its headers were written.
    row = {"record_id": "urn:page:1", "record_type": "response", "target_uri": "http://a", "refers_to": None, "payload": b"<p>good</p>"}
    with open(f"{scratch}/x.warc", "wb") as out:
        out.write(warc.record_bytes(row, "2026-01-01T00:00:00Z").replace(b"good", b"evil"))
    stated, own = warc.payload_digest(b"<p>good</p>"), warc.payload_digest(b"<p>evil</p>")
    assert warc.read_warc(spark, scratch, with_payload=False).first().payload_digest == stated
    assert warc.read_warc(spark, scratch).first().payload_digest == own


@pytest.mark.parametrize("kind", ["own", "plain", "one member"])
def test_foreign_archives(scratch, kind):
    rows = [{"record_id": f"urn:page:{k}", "record_type": "response", "target_uri": "http://a", "refers_to": None, "payload": b"p\r\n\r\n" * k * 900}
            for k in range(4)]
    records = [warc.record_bytes(r, "2026-01-01T00:00:00Z") for r in rows]
    data = {"own": b"".join(map(warc.gzip_member, records)), "plain": b"".join(records), "one member": gzip.compress(b"".join(records))}[kind]
    path = f"{scratch}/x.warc"
    with open(path, "wb") as out:
        out.write(data)
    read = lambda full, wanted: list(warc.archive_records(fs.LocalFileSystem().open_input_file(path), kind != "plain", wanted, full))
    assert [r["payload"] for r in read(True, lambda r: True)] == [r["payload"] for r in rows]
    assert [r["payload_bytes"] for r in read(False, lambda r: r["record_id"] != "urn:page:2")] == [0, 4500, 13500]


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16))
    x[100:200] = x[0] + 0.25 * rng.standard_normal((100, 16))  # a dense cluster
    x[200:220] = x[5]
    rows = [(k, v.astype(np.float32).tolist(), 1) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int")).collect()}
    u = np.array([r[1] for r in rows], np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    assert [got[k].n_links for k in range(300)] == near.sum(axis=1).tolist()
    label = np.arange(300)
    for _ in range(300):
        label = np.array([min([label[k], *label[near[k]]]) for k in range(300)])
    assert [got[k].component_id for k in range(300)] == label.tolist()
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
