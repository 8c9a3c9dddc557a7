"""Exact similarity join of documents by their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from PartEnum signatures. Sets are dealt into bands
of similar size; linked sets of neighbouring bands differ in at most k elements.
The domain is split into more than k / 2 partitions, so at least one partition
of such a pair differs in one element or none. Each partition is split again
into three parts, and every subset of two parts is a signature: the subset
without the differing element is the same in both sets.

1. Equal sets become one class. Only a class's smallest document goes on.
2. Documents that share a signature link to the signature's first document
   where the sets are similar enough. This connects most groups.
3. Signatures whose documents still lie in several components give the pairs
   left between them. Bit sketches bound how far two sets differ from below,
   so that pairs which can't link are dropped inside the join, and large sets
   must share more than a stray signature.

Signatures are compared in a few turns, so only some of them are held at a time.

Every candidate is verified on the whole sets. Pairs within one component aren't
looked at any more, so a group of copies never grows into all of its pairs,
while no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurelens.llm.hashing import MULTIPLIER, scramble, word_hashes, word_spans
from tenurelens.session import intermediates, materialize, release, table_path

#: A linked pair has a similarity of at least SIMILAR[0] / SIMILAR[1].
SIMILAR = (90, 100)
SHINGLE = 3
SKETCH_LONGS = 16
FILTER_BITS = 1 << 22
#: Parts of a partition; a signature covers all but one of them.
PARTS = 3
#: Signatures take several times the room of the texts, so they are made and compared in as many turns.
TURNS = 3

_CHUNK_BYTES = 4_000_000
_IS_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SKETCH = [f"s{i}" for i in range(SKETCH_LONGS)]
KEY_SCHEMA = "doc_id bigint, n bigint, low bigint, high bigint"
SET_SCHEMA = f"{KEY_SCHEMA}, sketch array<bigint>"


@dataclass(frozen=True)
class Bands:
    """Size bands for a similarity of ``share / whole``: linked sets lie in one band or in neighbours."""

    share: int
    whole: int

    def ends(self, largest: int) -> np.ndarray:
        """The largest size of each band, up to one beyond ``largest``."""
        ends = [0]
        while ends[-1] <= largest:
            ends.append(max(ends[-1] + 1, (ends[-1] + 1) * self.whole // self.share))
        return np.array([*ends, max(ends[-1] + 1, (ends[-1] + 1) * self.whole // self.share)])

    def differing(self, size: np.ndarray) -> np.ndarray:
        """How many elements two linked sets of at most ``size`` can differ in."""
        return 2 * size * (self.whole - self.share) // (self.whole + self.share)


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted within a text, and the text each belongs to.

    Words end at ASCII white space, and A-Z count as a-z. Fewer words than
    ``size`` make one shingle; a text without words has none.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", dtype=np.uint8)
    word = _IS_WORD[data]
    starts, ends = word_spans(word)
    codes = word_hashes(data, word, ends - starts)
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]))
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(codes))
    total = np.zeros(len(codes), dtype=np.uint64)
    padded = np.concatenate([codes, np.zeros(size, dtype=np.uint64)])
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + np.where(left > i, padded[i : i + len(codes)], np.uint64(i + 1))
    within = np.arange(len(codes)) - first[owner]
    keep = (left >= size) | (within == 0)
    values, owner = scramble(total[keep]), owner[keep]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]


def _sums(keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by key, modulo 2**64."""
    low = np.bincount(keys, weights=(values & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=n)
    high = np.bincount(keys, weights=(values >> np.uint64(32)).astype(np.float64), minlength=n)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def _enumerated(
    values: np.ndarray, owner: np.ndarray, differing: np.ndarray, salt: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets whose partners differ in at most ``differing`` elements, and the set each belongs to.

    Only sets with the same ``salt`` can share one. Sets whose partners are equal have none.
    """
    partitions = np.where(differing > 0, differing // 2 + 1, 0)
    base = np.concatenate([[0], np.cumsum(partitions)])
    inside = partitions[owner] > 0
    sets = owner[inside]
    mixed = scramble(values[inside] + np.uint64(77))
    parts = PARTS * partitions[sets]
    keys = PARTS * base[sets] + (mixed % parts.astype(np.uint64)).astype(np.int64)
    total = _sums(keys, scramble(mixed + np.uint64(5)), PARTS * int(base[-1])).reshape(-1, PARTS)
    # Each subset leaves one part out.
    subset = (total.sum(axis=1, keepdims=True) - total).ravel()
    which = np.repeat(np.arange(len(partitions)), PARTS * partitions)
    place = np.arange(len(subset)) - PARTS * base[which]
    return scramble(subset ^ scramble(salt[which] + place.astype(np.uint64))), which


def signatures(values: np.ndarray, owner: np.ndarray, n: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets and the set each belongs to.

    Each set has those of its own band, for partners of the same size or
    smaller, and those of the next band, for larger partners.
    """
    ends = bands.ends(int(n.max(initial=0)))
    band = np.searchsorted(ends, n)
    made = []
    for number in (band, band + 1):
        differing = np.where(n > 0, bands.differing(ends[np.minimum(number, len(ends) - 1)]), 0)
        made.append(_enumerated(values, owner, differing, scramble(number.astype(np.uint64))))
    found, which = (np.concatenate(part) for part in zip(*made))
    order = np.argsort(which, kind="stable")
    return found[order], which[order]


def _sketches(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each set, in as many bits, whether an odd number of elements hashes to the bit."""
    bits = SKETCH_LONGS * 64
    cell = (scramble(values + np.uint64(99)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(owner * bits + cell, minlength=n * bits).reshape(n, bits) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of a ``doc_id, text`` batch, some megabytes at a time."""
    start = size = 0
    texts = batch.column(1)
    for i in range(len(batch)):
        size += len(texts[i].as_buffer()) if texts[i].is_valid else 0
        if size >= _CHUNK_BYTES or i - start >= 2000 or i == len(batch) - 1:
            part = batch.slice(start, i + 1 - start)
            yield part.column(0), ["" if t is None else t for t in part.column(1).to_pylist()]
            start, size = i + 1, 0


def _keyed_sets(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time: id, size and hash of each set, all elements, the set each belongs to, and the sizes."""
    for batch in batches:
        for doc_ids, texts in _chunks(batch):
            values, owner = shingle_sets(texts, shingle)
            n = np.bincount(owner, minlength=len(texts))
            low, high = (_sums(owner, scramble(values + np.uint64(s)), len(texts)).view(np.int64) for s in (1, 2))
            yield {"doc_id": doc_ids, "n": pa.array(n, pa.int64()), "low": pa.array(low), "high": pa.array(high)}, values, owner, n


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def document_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, hash and sketch of every document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for keys, values, owner, n in _keyed_sets(batches, shingle):
                sketch = _sketches(values, owner, len(n)).ravel()
                yield pa.RecordBatch.from_pydict({**keys, "sketch": _lists(sketch, np.arange(len(n) + 1) * SKETCH_LONGS)})

    return docs.mapInArrow(describe, SET_SCHEMA)


def document_signatures(docs: DataFrame, shingle: int, bands: Bands, turn: int) -> DataFrame:
    """Size, hash and this turn's signatures of every document's shingle set.

    Equal signatures have the same turn, and each has one.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for keys, values, owner, n in _keyed_sets(batches, shingle):
                made, of = signatures(values, owner, n, bands)
                now = made % np.uint64(TURNS) == turn
                bounds = np.searchsorted(of[now], np.arange(len(n) + 1))
                yield pa.RecordBatch.from_pydict({**keys, "signatures": _lists(made[now], bounds)})

    return docs.mapInArrow(sign, f"{KEY_SCHEMA}, signatures array<bigint>")


def _stored_sets(docs: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, elements`` for the documents of ``pairs``.

    A bit table of fixed size tells tasks which texts they needn't look at.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    slot = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("slot")
    filled = np.zeros(FILTER_BITS, dtype=np.uint8)
    filled[ids.select(slot()).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = 1
    packed = np.packbits(filled)

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                slots = batch.column(2).to_numpy(zero_copy_only=False)
                batch = batch.filter(pa.array(packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1 > 0))
                for doc_ids, texts in _chunks(batch):
                    values, owner = shingle_sets(texts, shingle)
                    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                    sets = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(sets, pa.binary())], names=["doc_id", "elements"])

    rows = docs.select("doc_id", "text", slot()).mapInArrow(elements, "doc_id bigint, elements binary")
    return rows.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def linked_pairs(docs: DataFrame, pairs: DataFrame, shingle: int, bands: Bands) -> DataFrame:
    """The pairs ``a, b`` whose whole sets reach the similarity."""
    spark = docs.sparkSession
    before = intermediates()
    sets = materialize(_stored_sets(docs, pairs, shingle), "shingle-sets")
    stored = intermediates() - before

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, two))
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(bands.whole * both >= bands.share * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b")), "b"
    )
    linked = materialize(joined.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a bigint, b bigint"), "linked")
    release(spark, stored)
    return linked


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component`` for every document of ``a, b`` links: the smallest one it is connected with.

    Each round points every node and its neighbours to the smallest of them,
    first for larger neighbours, then for smaller ones, until nothing changes.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))
        )
        edges = materialize(edges.where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    lowest = edges.groupBy("v").agg(F.first("v").alias("component")).select(F.col("v").alias("doc_id"), "component")
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component")).unionByName(lowest)


def _apart() -> Column:
    """In how many bits the sketches of ``x`` and ``y`` differ: the sets differ in as many elements or more."""
    return sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in _SKETCH), F.lit(0))


def _can_link(bands: Bands) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` allow the similarity."""
    x, y = F.col("x.n"), F.col("y.n")
    return (
        (F.least(x, y) * bands.whole >= F.greatest(x, y) * bands.share)
        & (_apart() * (bands.whole + bands.share) <= (x + y) * (bands.whole - bands.share))
    )


def _enough(common: Column, sizes: Column, bands: Bands) -> Column:
    """Whether large sets have enough signatures in common.

    Elements fall into parts by their hash. Two sets that differ in at most k
    elements share about 0.4 k signatures. From k = 200 on, less than a
    twentieth of k is as unlikely as two equal 64-bit hashes.
    """
    k = sizes * (bands.whole - bands.share) / (bands.whole + bands.share)
    return (k < 200) | (common * 20 >= k)


def _shared_signatures(docs: DataFrame, chosen: DataFrame, shingle: int, bands: Bands, turn: int) -> DataFrame:
    """``signature, doc_id, first`` for this turn's signatures that several of the chosen documents have."""
    keys = ["n", "low", "high", "doc_id"]
    kept = document_signatures(docs, shingle, bands, turn).join(
        chosen.withColumnRenamed("first_id", "doc_id").select(*keys), keys, "left_semi"
    )
    by_signature = Window.partitionBy("signature")
    shared = (
        kept.select(F.explode("signatures").alias("signature"), "doc_id")
        .withColumn("first", F.min("doc_id").over(by_signature))
        .withColumn("last", F.max("doc_id").over(by_signature))
        .where("first < last")
        .select("signature", "doc_id", "first")
        .dropDuplicates(["signature", "doc_id"])
    )
    return materialize(shared, "shared-signatures")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, similar: tuple[int, int] = SIMILAR) -> DataFrame:
    """Group the rows of ``doc_id, text`` that are linked, directly or through others.

    Returns ``doc_id, n_shingles, component_id``, one row per input row. The
    component is the smallest ``doc_id`` that can be reached. Null texts and
    texts without words link with nothing. Rows that repeat a ``doc_id`` belong
    to one document; rows without one stand alone, with a null component.
    """
    bands = Bands(*similar)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    before = intermediates()
    described = materialize(document_sets(docs, shingle), "described-sets")
    stored = intermediates() - before
    # One document for each distinct set; the others of its class follow it.
    chosen = described.where("n > 0 and doc_id is not null").groupBy("n", "low", "high").agg(
        F.min("doc_id").alias("first_id"), F.min_by("sketch", "doc_id").alias("sketch")
    )
    chosen = materialize(chosen, "distinct-sets")
    sets = materialize(described.select("doc_id", "n", "low", "high"), "set-keys")
    release(docs.sparkSession, stored)
    one = chosen.select(F.col("first_id").alias("doc_id"), "n", *[F.col("sketch")[i].alias(s) for i, s in enumerate(_SKETCH)])
    by_signature = Window.partitionBy("signature")
    shared = reduce(DataFrame.unionByName, [_shared_signatures(docs, chosen, shingle, bands, turn) for turn in range(TURNS)])
    stars = shared.where("doc_id != first").groupBy("doc_id", "first").agg(F.count("*").alias("common"))
    possible = (
        stars.join(one.alias("x"), F.col("x.doc_id") == stars["doc_id"])
        .join(one.alias("y"), F.col("y.doc_id") == F.col("first"))
        .where(_can_link(bands) & _enough(F.col("common"), F.col("x.n") + F.col("y.n"), bands))
        .select(stars["doc_id"].alias("b"), F.col("first").alias("a"), "common")
    )
    # The document with the most signatures in common is the likeliest link.
    best = possible.groupBy("b").agg(F.max_by("a", F.struct("common", -F.col("a"))).alias("a")).select("a", "b")
    links = linked_pairs(docs, materialize(best, "pairs"), shingle, bands)
    group = materialize(components(links), "components")
    grouped = shared.join(group, "doc_id", "left").select(
        "signature", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    open_rows = (
        grouped.withColumn("low", F.min("component").over(by_signature))
        .withColumn("high", F.max("component").over(by_signature))
        .where("low < high")
        .drop("low", "high")
        .join(one, "doc_id")
    )
    open_rows = materialize(open_rows, "open-signatures")
    left = (
        open_rows.alias("x")
        .join(open_rows.alias("y"), F.col("x.signature") == F.col("y.signature"))
        .where((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component")) & _can_link(bands))
        .select(
            F.col("x.doc_id").alias("a"),
            F.col("y.doc_id").alias("b"),
            (F.col("x.n") + F.col("y.n")).alias("sizes"),
            (_apart() / (F.col("x.n") + F.col("y.n"))).alias("apart"),
        )
        .groupBy("a", "b", "sizes", "apart")
        .agg(F.count("*").alias("common"))
        .where(_enough(F.col("common"), F.col("sizes"), bands))
    )
    group = _join_components(docs, materialize(left, "open-pairs"), links, group, shingle, bands)
    members = chosen.join(group, F.col("first_id") == F.col("doc_id"), "left").select(
        "n", "low", "high", F.coalesce("component", "first_id").alias("component")
    )
    found = sets.select("doc_id", "n", "low", "high").join(members, ["n", "low", "high"], "left")
    return found.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _join_components(
    docs: DataFrame, left: DataFrame, links: DataFrame, group: DataFrame, shingle: int, bands: Bands
) -> DataFrame:
    """Components after testing the pairs ``a, b, apart`` that still lie between two of them.

    Of the pairs between the same two components the likeliest are tested
    first; one link makes the others needless. Each round tests more of what is
    left, until nothing is.
    """
    each = 1
    while True:
        of = lambda name: group.select(F.col("doc_id").alias(name), F.col("component").alias(f"of_{name}"))
        between = (
            left.select("a", "b", "apart")
            .join(of("a"), "a", "left")
            .join(of("b"), "b", "left")
            .withColumns({"of_a": F.coalesce("of_a", "a"), "of_b": F.coalesce("of_b", "b")})
            .where("of_a != of_b")
        )
        likeliest = Window.partitionBy(F.least("of_a", "of_b"), F.greatest("of_a", "of_b")).orderBy("apart", "a", "b")
        left = materialize(between.withColumn("rank", F.row_number().over(likeliest)), "open-pairs")
        if not left.head(1):
            return group
        links = links.unionByName(linked_pairs(docs, left.where(F.col("rank") <= each).select("a", "b"), shingle, bands))
        group = materialize(components(links), "components")
        left = left.where(F.col("rank") > each)
        each *= 8


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
