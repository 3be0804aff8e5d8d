"""Archives, shards and vector search on small tables, made up for these tests."""

import base64
import hashlib
import math
import random

import numpy as np

from shelfcast.llm import sharding, top_k, warc


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(3, "http://a", "same"), (1, "http://b\r\nX: y", "same"), (1, "http://b", "same"), (2, None, None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1"), (None, "n", "own")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    records = warc.read_archive(spark, str(tmp_path / "a"))
    got = sorted(((r.page_id or -1, bytes(r.payload).decode(), r.record_type, r.refers_to) for r in records.collect()), key=str)
    want = [(3, "same", "revisit", 1), (1, "same", "response", None), (1, "same", "response", None), (2, "", "response", None), (4, "", "revisit", 2)]
    want += [(5, "é\r\n\r\nWARC/1.1", "response", None), (-1, "own", "response", None)]
    assert got == sorted(want, key=str)
    for r in records.collect():
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
        assert bytes(r.header).startswith(b"WARC/1.1\r\n") and bytes(r.header).endswith(b"\r\n\r\n")

    warc.write_warc_files(records.coalesce(1), str(tmp_path / "files"))
    data = b"".join(p.read_bytes() for p in (tmp_path / "files").glob("part-*"))
    seen = 0
    while data:
        header, rest = data.split(b"\r\n\r\n", 1)
        length = int(header.split(b"Content-Length: ")[1])
        assert rest[length : length + 4] == b"\r\n\r\n"
        data, seen = rest[length + 4 :], seen + 1
    assert seen == len(pages)


def test_fields_within_a_url_are_not_read(spark, tmp_path):
    pages = [(1, "http://a/?WARC-Refers-To: <urn:page:7>", "x"), (2, "WARC-Record-ID: <urn:page:9>", "y")]  # made up to look like headers
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    assert sorted((r.page_id, r.url, r.refers_to) for r in warc.read_archive(spark, str(tmp_path / "a")).collect()) == [(i, u, None) for i, u, _ in pages]


def test_small_payloads_are_not_revisited(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long text"), (4, "u", "long text")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), revisit_from=5)
    kinds = {r.page_id: r.record_type for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(2)
    texts = ["hot text " * 20] * 900 + ["w " * rng.randint(1, 300) + str(i % 500) for i in range(1800)] + [None, "", ""]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, size int")
    found = sharding.assign_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(len(texts)), 5])
    sizes, slots, shards_of = {}, {}, {}
    for r in found:
        text = texts[r.doc_id] or ""
        assert r["size"] == len(text.encode()) + 1
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        shards_of.setdefault(text, set()).add(r.shard)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for t, s in shards_of.items() if not t.startswith("hot"))
    again = sharding.assign_shards(docs.repartition(7), 4).collect()
    assert sorted(found) == sorted(again)
    assert sharding.assign_shards(docs.where("doc_id < 0"), 4).count() == 0


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 150)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(600, 6)), 2)
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, [float(x) for x in v], i) for i, v in enumerate(vectors)]
    odd = [(600, None, 0), (601, [1.0, None], 0), (602, [math.nan] * 6, 0), (603, [math.inf] * 6, 0), (604, [9.0], 0), (620, [], 0), (None, [1.0] * 6, 0)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    got = top_k.top_k(data, data.where("vec_id % 20 = 0"), 10).collect()
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] + [0] * (6 - len(v)) for i, v, _ in [*rows, odd[4], odd[5]]}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_k.top_k(data.where("vec_id < 0"), data, 3).count() == 0
