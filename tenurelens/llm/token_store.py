"""Token ids of a corpus in binary shards with a keyed index.

Documents are encoded and written in ascending ``doc_id`` order. The store is a
Parquet table, so it can lie wherever Spark writes; each row is one shard:

* ``payload``      - the ids of its documents one after another, as
  little-endian unsigned integers of ``width`` bytes
* ``levels``, ``seed`` - a minimal perfect hash function from a document's key
  to a slot: one bit array per level, a key's slot is the rank of its bit
* ``fingerprints``, ``starts``, ``lengths`` - by slot: 32 bits of the key's
  hash, and where in the payload the document's ids stand
* ``doc_ids``      - the keys in payload order, for full scans
* ``part, shard, before, n_tokens`` - the shard's place: ``before`` counts the ids
  of earlier shards of the same part; parts follow each other in order
* ``first_id, last_id`` - the range of its keys

Looking a document up reads the few rows whose range holds its id, then takes
constant time: one hash per level, one fingerprint, one slice. Repeated ids keep
all their rows; the key is the id with the number of the repetition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurelens.llm.bpe import shared_encoder, text_chunks, tokenizer_definition
from tenurelens.session import new_output_dir, table_path

END_ID = 2
SHARD_TOKENS = 1_000_000
#: Texts are encoded in one piece up to this length.
PIECE_CHARS = 1 << 20

STORE_SCHEMA = (
    "part int, shard int, before bigint, first_id bigint, last_id bigint, n_tokens bigint, width int, payload binary, "
    "seed bigint, levels array<binary>, fingerprints binary, starts binary, lengths binary, doc_ids array<bigint>"
)
DOCUMENT_SCHEMA = "part int, doc_id bigint, start bigint, ids binary"

_NO_ID = np.iinfo(np.int64).min
_LEVELS = 64


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: spreads integers evenly, one to one for a given seed."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def key_hashes(doc_ids: np.ndarray, repeats: np.ndarray, seed: int) -> np.ndarray:
    return _mix(_mix(doc_ids.view(np.uint64), seed) ^ _mix(repeats.astype(np.uint64), seed + 1), seed + 2)


class PerfectHash:
    """Maps each of n known keys to its own slot from 0 to n - 1."""

    def __init__(self, levels: Sequence[np.ndarray]):
        self.levels = levels
        counts = [int(bits.sum()) for bits in levels]
        self.before = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.ranks = [np.cumsum(bits) - 1 for bits in levels]

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash | None:
        """None if some keys can't be told apart; another seed then helps."""
        levels = []
        while len(hashes):
            if len(levels) == _LEVELS:
                return None
            size = -(-2 * len(hashes) // 8) * 8
            places = (_mix(hashes, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[places]]
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1; a key that wasn't built in may get any slot."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        open_keys = np.arange(len(hashes))
        for level, bits in enumerate(self.levels):
            places = (_mix(hashes[open_keys], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[places]
            found[open_keys[hit]] = self.before[level] + self.ranks[level][places[hit]]
            open_keys = open_keys[~hit]
        return found


def _repeats(doc_ids: np.ndarray) -> np.ndarray:
    """How many equal ids stand before each of the sorted ids."""
    at = np.arange(len(doc_ids))
    new = np.ones(len(doc_ids), dtype=bool)
    new[1:] = doc_ids[1:] != doc_ids[:-1]
    return at - np.maximum.accumulate(np.where(new, at, 0))


def _shard_row(part: int, shard: int, before: int, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> dict:
    keys = np.array([_NO_ID if d is None else d for d in doc_ids], dtype=np.int64)
    repeats, seed, function = _repeats(keys), 0, None
    while function is None:
        seed += 1
        hashes = key_hashes(keys, repeats, seed)
        function = PerfectHash.build(hashes)
    order = np.argsort(function.slots(hashes))
    ends = np.cumsum(lengths)
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    known = [d for d in doc_ids if d is not None]
    return {
        "part": part,
        "shard": shard,
        "before": before,
        "first_id": min(known, default=None),
        "last_id": max(known, default=None),
        "n_tokens": len(ids),
        "width": width,
        "payload": ids.astype(f"<u{width}").tobytes(),
        "seed": seed,
        "levels": [np.packbits(bits).tobytes() for bits in function.levels],
        "fingerprints": (hashes[order] >> np.uint64(32)).astype("<u4").tobytes(),
        "starts": (ends - lengths)[order].astype("<u8").tobytes(),
        "lengths": lengths[order].astype("<u8").tobytes(),
        "doc_ids": doc_ids,
    }


def write_token_store(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` rows and write them as a token store at ``folder``.

    Every document ends with ``end_id``; null and empty texts hold only that.
    One sort by id, then each task encodes its range and writes its shards.
    """
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("shard", pa.int32()),
            ("before", pa.int64()),
            ("first_id", pa.int64()),
            ("last_id", pa.int64()),
            ("n_tokens", pa.int64()),
            ("width", pa.int32()),
            ("payload", pa.binary()),
            ("seed", pa.int64()),
            ("levels", pa.list_(pa.binary())),
            ("fingerprints", pa.binary()),
            ("starts", pa.binary()),
            ("lengths", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())),
        ]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition, PIECE_CHARS)
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            made = _shard_row(part, shard, before, keys, np.concatenate(parts), np.concatenate(sizes))
            return pa.RecordBatch.from_pylist([made], schema=schema)

        for batch in batches:
            for column, texts in text_chunks(batch):
                doc_ids = column.to_pylist()
                ids, lengths = encoder.encode(texts)
                ended = np.insert(ids, np.cumsum(lengths), end_id)
                # A run of equal ids stays in one shard, so repetitions can be numbered.
                if keys and sum(map(len, parts)) >= SHARD_TOKENS and doc_ids[0] != keys[-1]:
                    yield row()
                    shard, before = shard + 1, before + sum(map(len, parts))
                    keys, parts, sizes = [], [], []
                keys += doc_ids
                parts.append(ended)
                sizes.append(lengths + 1)
        if keys:
            yield row()

    (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(shards, STORE_SCHEMA)
        .write.parquet(folder)
    )


def _find(
    function: PerfectHash, prints: np.ndarray, keys: np.ndarray, repeats: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each key, and whether the fingerprint there is the key's."""
    hashes = key_hashes(keys, repeats, seed)
    slots = function.slots(hashes)
    return slots, (slots >= 0) & (prints[slots] == (hashes >> np.uint64(32)).astype(np.uint32))


def _wanted_slots(
    function: PerfectHash, prints: np.ndarray, wanted: frozenset[int], seed: int
) -> tuple[list[int], np.ndarray]:
    """Wanted keys that a shard holds, with their slots; no other key is looked at.

    An id that repeats is asked for again, with the next number, until it isn't there.
    Of keys that a shard doesn't hold, one in four billion passes for one it does.
    """
    keys, found, slots, repeat = np.array(sorted(wanted), dtype=np.int64), [], [], 0
    while len(keys):
        at, known = _find(function, prints, keys, np.full(len(keys), repeat), seed)
        keys = keys[known]
        found += keys.tolist()
        slots.append(at[known])
        repeat += 1
    return found, np.concatenate([*slots, np.zeros(0, np.int64)]).astype(np.int64)


def _documents(batches: Iterator[pa.RecordBatch], wanted: frozenset[int] | None) -> Iterator[pa.RecordBatch]:
    """Look the shards' own keys, or only the wanted ones, up in their index."""
    for batch in batches:
        for shard in batch.to_pylist():
            function = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in shard["levels"]])
            prints = np.frombuffer(shard["fingerprints"], "<u4")
            if wanted is None:
                doc_ids = shard["doc_ids"]
                keys = np.array([_NO_ID if d is None else d for d in doc_ids], dtype=np.int64)
                slots, known = _find(function, prints, keys, _repeats(keys), shard["seed"])
                if not known.all():
                    raise ValueError(f"damaged index in part {shard['part']}, shard {shard['shard']}")
            else:
                doc_ids, slots = _wanted_slots(function, prints, wanted, shard["seed"])
            starts = np.frombuffer(shard["starts"], "<u8")[slots].astype(np.int64)
            ends = starts + np.frombuffer(shard["lengths"], "<u8")[slots].astype(np.int64)
            payload = np.frombuffer(shard["payload"], f"<u{shard['width']}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard["part"]] * len(doc_ids), pa.int32()),
                    pa.array(doc_ids, pa.int64()),
                    pa.array(starts + shard["before"], pa.int64()),
                    pa.array([payload[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                names=["part", "doc_id", "start", "ids"],
            )


def read_token_store(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all stored documents, or of the given ones, by the index.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers. With ``doc_ids`` only the shards
    whose range holds one of them are read.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(folder)
    earlier = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per part, so its size is that of the write's partition list.
    bases = (
        store.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", F.coalesce(earlier, F.lit(0)).alias("base"))
    )
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        holds = F.lit(False)
        for doc_id in sorted(wanted):
            holds = holds | ((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
        store = store.where(holds)
    found = store.mapInArrow(lambda batches: _documents(batches, wanted), DOCUMENT_SCHEMA)
    return found.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "ids")


def token_store_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Store all documents' ids, read them back and return each document's place and checksum."""
    folder = new_output_dir(spark, "token-store")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    write_token_store(docs, tokenizer_definition(tokenizers), folder)
    return read_token_store(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
