"""The prefix trie, whitening and web archives against brute force. All rows are made up for the tests."""

import base64
import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from tenurelens.llm import conversation_trie, web_archive, whitening
from tenurelens.session import new_output_dir

TURNS = "conv_id bigint, turn bigint, role string, text string, extra int"


def expected_trie(rows, others=()):
    """Every node's figures and the conversations that end there, by listing all prefixes."""
    rows = [(c, (t is not None, t or 0), role or "", text or "") for c, t, role, text, _ in rows if c is not None]
    turns = {c: [r[2:] for r in group] for c, group in groupby(sorted(rows), lambda r: r[0])} | {c: [] for c in others}
    members = {}
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members.setdefault(tuple(turns[c][:depth]), []).append(c)
    found = {}
    for prefix, of in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        found[of[0], len(prefix)] = (
            members[prefix[:-1]][0] if prefix else None,
            len(of),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            [c for c in of if len(turns[c]) == len(prefix)],
        )
    return found


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_matches_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    draw = random.Random(2)
    texts = ["hello", "héllo", "", None, "long " * 500]
    rows = [(None, 0, "user", "of no conversation", 0), (7, None, None, "null turn first", 0), (7, 3, "a", "b", 0), (7, 3, "a", "b", 0)]
    for c in range(100, 160):
        rows += [(c, t, draw.choice(["user", None]), draw.choice(texts), t) for t in range(draw.randrange(1, 6))]
    # Role and text must not run into each other.
    rows += [(200, 0, "ab", "c", 0), (201, 0, "a", "bc", 0)]
    frame = spark.createDataFrame(rows, TURNS)
    trie = conversation_trie.conversation_trie(frame, spark.createDataFrame([(1,), (7,), (None,)], "conv_id bigint"))
    ends = {}
    for r in trie.ends.orderBy("node", "shard").collect():
        ends.setdefault(bytes(r["node"]), []).extend(r["conv_ids"])
    digests = {bytes(r["node"]): r["ends_sha256"] for r in conversation_trie.end_digests(trie).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for n, ids in ends.items()}
    found = {
        (r["conv_id"], r["depth"]): (
            r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"], ends.get(bytes(r["node"]), [])
        )
        for r in trie.nodes.collect()
    }
    assert found == expected_trie(rows, [1])


def test_trie_of_nothing(spark):
    trie = conversation_trie.conversation_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == conversation_trie.end_digests(trie).count() == 0


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    random_numbers = np.random.default_rng(4)
    x = random_numbers.normal(size=(150, 5)) @ random_numbers.normal(size=(5, 5)) + 1e6
    x[:40] = x[0]  # one vector holds many of the rows
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900 + i, v, 2) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<double>, index int").repartition(4)
    model = whitening.fit_whitening(frame, 3)
    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(frame, model).collect()}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([found[i] for i in range(len(x))])
    assert len(found) == len(x)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    assert whitening.identity_error(whitening.whiten(frame, model), 3) < 1e-6


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id bigint, vector array<double>"
    assert whitening.fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], schema)
    model = whitening.fit_whitening(same)
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], []]


def false_record(size):
    """Text inside a payload that looks like the beginning of another record."""
    return f"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: {size}\r\n\r\n"


@pytest.mark.parametrize("block", ["7k", "128m"])
def test_archives_give_every_page_back(spark, block):
    draw = random.Random(3)
    pages = [(None, None, "copy"), (3, "http://a b\r\nWARC/1.1", "copy"), (9, "http://x", "copy"), (9, "http://x", "copy")]
    pages += [(10, "http://x", None), (11, "http://y", ""), (12, None, "é" * 40_000)]
    for i in range(20, 120):
        parts = [false_record(draw.randrange(3000)) + "y" * draw.randrange(3000) for _ in range(draw.randrange(4))]
        pages.append((i, f"http://x/{i}", "z" * draw.randrange(5) + "".join(parts)))
    folder = new_output_dir(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        records = web_archive.read_archives(spark, folder).cache()
        found = sorted((tuple(r) for r in web_archive.page_records(records).collect()), key=str)
        stored = {bytes(r["payload"]).decode() for r in records.collect()}
        records.unpersist()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(first.get(html or "", 10**9), 10**9 if i is None else i)
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first[html or ""] != i
        want.append((i, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None))
    assert found == sorted(want, key=str)
    assert stored == {html or "" for _, _, html in pages}


def test_reading_stops_at_damage(spark):
    folder = new_output_dir(spark, "archives")
    record = "WARC/1.0\r\nContent-Length: {}\r\n\r\nbody"
    # The second record states a wrong length, so nothing tells where the third begins.
    lines = spark.createDataFrame([(record.format(4),), (record.format(9),), (record.format(4),)], "value string").coalesce(1)
    lines.write.option("lineSep", "\r\n\r\n").text(folder)
    assert sorted(r["offset"] for r in web_archive.read_archives(spark, folder).collect()) == [0, 39]
    assert web_archive.read_archives(spark, folder).where("http_headers is null").count() == 2


def test_archives_of_nothing(spark):
    folder = new_output_dir(spark, "archives")
    web_archive.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert web_archive.page_records(web_archive.read_archives(spark, folder)).count() == 0
