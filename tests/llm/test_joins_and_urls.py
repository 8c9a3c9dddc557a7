"""The similarity join, vector search and url filter against brute force. All rows are made up for the tests."""

import random
import time
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenurelens.llm import near_copies, url_filter, vector_search
from tenurelens.session import materialize


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows, size, least):
    """Smallest reachable document of every document, by comparing all pairs."""
    sets, lowest = {i: shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}
    links = [
        (a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, "Two words"), (4, "two  WORDS"), (5, "one"), (6, "two words more")]
    for length in (12, 45, 150):
        base = [f"w{draw.randrange(500)}" for _ in range(length)]
        # Edits on either side of the threshold, so that chains of links matter.
        rows += [(10_000 - len(rows), edited(draw, base, draw.randrange(1 + length // 20))) for _ in range(45)]
    for size, similar in ((3, (90, 100)), (5, (80, 100))):
        docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, n int")
        found = {r["doc_id"]: r for r in near_copies.near_copies(docs, size, similar).collect()}
        want = expected_groups(rows, size, similar[0])
        assert {i: r["component_id"] for i, r in found.items()} == want
        assert all(found[i]["n_shingles"] == len(shingles(t, size)) for i, t in rows)


@pytest.mark.parametrize("share", [80, 90])
def test_sets_at_the_threshold_share_a_signature(share):
    random_ids, bands = np.random.default_rng(1), near_copies.Bands(share, 100)
    for common in [*range(4, 60), 200, 900]:
        extra = common * (100 - share) // share
        for left in range(0, extra + 1, max(1, extra // 8)):
            ids = random_ids.integers(0, 2**63, common + extra, dtype=np.uint64)
            one, two = np.sort(ids[: common + left]), np.sort(np.delete(ids, np.s_[common : common + left]))
            sizes = np.array([len(one), len(two)])
            with np.errstate(over="ignore"):
                found, of = near_copies.signatures(np.concatenate([one, two]), np.repeat([0, 1], sizes), sizes, bands)
            assert extra == 0 or len(np.intersect1d(found[of == 0], found[of == 1]))


def test_stored_steps_leave_no_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").split()
    shuffles = lambda: {f for f in files() if "shuffle_" in f}
    before = shuffles()
    rows = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    wait = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < wait:
        time.sleep(0.1)
    assert not shuffles() - before
    assert rows.count() == 7


def test_near_copies_without_links_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "x y z"), (2, "e f g h")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in near_copies.near_copies(docs).collect() if r["doc_id"]) == [(1, 2, 1), (1, 2, 1), (2, 2, 2)]
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_components_follow_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in near_copies.components(chain).collect()} == {(i, 1) for i in range(1, 61)}


def test_neighbours_reach_the_recall_and_skip_odd_vectors(spark, monkeypatch):
    random_state = np.random.default_rng(4)
    vectors = random_state.normal(size=(3000, 24)) * random_state.uniform(0.5, 2, size=(3000, 1))
    vectors[50:400] = vectors[50]  # one frequent vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(9000, None, 0), (9020, [0.0] * 24, 0), (9040, [float("nan")] * 24, 0), (9060, [None] * 24, 0), (9080, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, rank int")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    assert found["query_id"].nunique() == 150 and (found.groupby("query_id").size() == 20).all()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        hits += len(set(best) & set(part["vec_id"]))
        assert np.allclose(part.sort_values("rank")["score"], np.sort(scores[part["vec_id"]])[::-1])
    assert hits >= 0.9 * 20 * 150
    monkeypatch.setattr(vector_search, "CELL_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    dealt = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    order = ["query_id", "rank"]
    assert dealt.sort_values(order)["vec_id"].tolist() == found.sort_values(order)["vec_id"].tolist()
    few = vector_search.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [500, 2000, 20_000])
def test_a_sampled_index_reaches_the_recall_at_every_size(size):
    """Vectors without any clusters, the hardest case for lists, on the index and the scan of each list."""
    vectors = np.random.default_rng(size).normal(size=(size, 32))
    table = pd.DataFrame({"vec_id": np.arange(size), "vector": list(vectors)})
    index = vector_search.fit_points(vectors[:5000], 32)
    queries = table.iloc[:: size // 50]
    rotated = vectors.astype(np.float32) @ index.rotation
    lists, probes = index.lists(rotated), index.probes(rotated[:: size // 50])
    scanned = [vector_search.scan(index, table[lists == n], queries[probes[:, n]], 20) for n in np.unique(lists) if probes[:, n].any()]
    found = pd.concat(scanned).sort_values("score", ascending=False).groupby("query_id").head(20)
    hits = 0
    for query in queries["vec_id"]:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found.loc[found["query_id"] == query, "vec_id"]))
    assert hits >= 0.9 * 20 * len(queries)


def test_urls_are_judged_by_rule_then_by_model(spark):
    rows = [
        (1, "https://www.Example.ORG/en/1?q", "www.example.org", "/en/1", "example.org/en/1", "block"),
        (2, "http://a.org/x#y", "a.org", "/x", "org/", "allow"),
        (3, "http://a.org", "a.org", "", None, None),
        (4, None, "", "", None, "block"),
        (5, "", "", "", None, "block"),
        (6, "no scheme", "", "", None, None),
        (7, "http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ]
    draw = random.Random(6)
    name = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    more = [(i, f"http://{name()}.com/{'fr' if i % 2 else 'de'}/{draw.randrange(999)}") for i in range(100, 2100)]
    unruled = [(i, f"http://{name()}.net/{'fr' if i % 2 else 'de'}/{draw.randrange(999)}") for i in range(2100, 2200)]
    pages = spark.createDataFrame([(r[0], r[1], "x") for r in rows] + [(i, u, "x") for i, u in more + unruled], "page_id bigint, url string, host string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert len(found) == len(rows) + 2100
    for page, _, host, path, rule, verdict in rows:
        assert (found[page]["host"], found[page]["path"], found[page]["rule"]) == (host, path, rule)
        assert found[page]["verdict"] == verdict or verdict is None
    right = sum((found[i]["verdict"] == "allow") == (i % 2 == 1) for i, _ in unruled)
    assert right >= 90
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_every_sequence_keeps_its_ratio_and_unseen_ones_back_off(spark):
    ratios = spark.range(100_000).select(F.format_string("%05d", "id").alias("sequence"), F.col("id").cast("double").alias("ratio"))
    shorter = spark.createDataFrame([("x", -1.0), ("yx", -2.0)], "sequence string, ratio double")
    ratios = ratios.unionByName(shorter)
    wanted = ratios.where("ratio >= 0").select("sequence")
    found = url_filter.longest_known(wanted, ratios).where("cast(sequence as double) = ratio")
    assert found.count() == 100_000
    unseen = spark.createDataFrame([("aaayx",), ("aaaax",), ("aaaaa",)], "sequence string")
    assert {tuple(r) for r in url_filter.longest_known(unseen, ratios).collect()} == {("aaayx", -2.0), ("aaaax", -1.0)}
    urls = spark.createDataFrame([("yx",), ("yx",), (None,)], "url string")
    assert {tuple(r) for r in url_filter.mean_ratio(urls, ratios).collect()} == {("yx", -2.0 / 3), ("", 0.0)}
