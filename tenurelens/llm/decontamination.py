"""Benchmark passages in documents, also with other numbers, names or units.

Texts are brought to templates first: numbers with their separators, units of
measure and runs of capitalised words inside a sentence become one typed
placeholder each. Every run of ``WINDOW`` template words is hashed, and the
documents' windows are joined with the benchmark's. Windows that line up between
one item and one document are then compared slot by slot: a passage counts only
if each value of the item always stands for the same value in the document, as
in a question asked again with other values. Words added or left out shift the
rest of a passage, so what lines up at neighbouring places is added up. A run of
placeholders alone is no window.

Names are told by their capitals, which a copy in lower case or in capitals
throughout doesn't have. So a window also counts as found where its plain words
stand in the document, whatever their case.

A benchmark text too short for a window, or with too few literal words in each,
is found where all its words stand in a document in the same order, numbers
included.

The documents' windows never leave their task unless a bit table of fixed size
says that the benchmark may hold them, so the join moves few rows whatever the
sizes of the two tables.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.hashing import MULTIPLIER, scramble, word_hashes, word_spans
from tenurelens.session import materialize, table_path

WINDOW = 5
LITERALS = 3
COVERAGE = 0.6
FILTER_BITS = 1 << 22
WINDOW_SCHEMA = "doc_id bigint, row bigint, place bigint, n_windows int, hash bigint, slots array<string>, plain boolean, length int"

#: Units of measure, in lower case.
UNITS = (
    "km m cm mm mile miles yard yards foot feet inch inches kg g mg lb lbs pound pounds ounce ounces ton tons "
    "liter liters litre litres ml gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent kilometers meters grams kilograms"
).split()

_CHUNK_BYTES = 4_000_000
_NUMBER, _NAME, _UNIT = 11, 12, 13
_BYTE = np.arange(256)
_IS_WORD = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) | (_BYTE >= 128)
_ENDS_SENTENCE = np.isin(_BYTE, list(b".!?:\n\0"))
#: Single characters that hold a number or a name of several words together.
_IN_NUMBER, _IN_NAME = np.isin(_BYTE, list(b".,'")), np.isin(_BYTE, list(b" -"))


class Templates:
    """Template words and window hashes of a chunk of texts, worked out for all of them at once."""

    def __init__(self, texts: list[str]):
        raw = [t.encode("utf-8", "replace") for t in texts]
        self.bytes = b"\0" + b"\0".join(raw) + b"\0"
        data = np.frombuffer(self.bytes, dtype=np.uint8)
        word = _IS_WORD[data]
        self.starts, self.ends = word_spans(word)
        text_ends = np.cumsum([len(r) + 1 for r in raw])
        #: The first word of each text, and one past the last text's words.
        self.first = np.searchsorted(self.starts, np.concatenate([[0], text_ends]))
        if not len(self.starts):
            self.kinds, self.hashes = np.zeros(0, np.uint8), np.zeros(0, np.uint64)
            self.codes = self.hashes
            self.heads = np.zeros(0, np.int64)
            return
        codes = word_hashes(np.frombuffer(_lowered(self.bytes, texts, raw), dtype=np.uint8), word, self.ends - self.starts)
        self.codes = codes
        head = data[self.starts]
        between = np.maximum.reduceat(
            np.concatenate([_ENDS_SENTENCE[data], [False]]),
            np.stack([np.concatenate([[0], self.ends[:-1]]), self.starts], axis=1).ravel(),
        )[::2]
        # A word in capitals throughout is shouted, not a name.
        second = data[self.starts + 1]
        capital = (head >= 65) & (head <= 90) & (second >= 97)
        digit = (head >= 48) & (head <= 57)
        self.kinds = np.select([digit, np.isin(codes, _unit_codes()), capital & ~between], [_NUMBER, _UNIT, _NAME], 0).astype(
            np.uint8
        )
        self.hashes = np.where(self.kinds > 0, self.kinds.astype(np.uint64), codes)
        gap = data[self.ends[:-1]]
        held = (self.kinds[1:] == _NUMBER) & _IN_NUMBER[gap] | (self.kinds[1:] == _NAME) & _IN_NAME[gap]
        joined = held & (self.kinds[1:] == self.kinds[:-1]) & (self.starts[1:] - self.ends[:-1] == 1)
        #: The first word of each template word; only placeholders have more than one.
        self.heads = np.flatnonzero(np.concatenate([[True], ~joined]))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First template word and hash of every window that lies within one text and holds enough literal words."""
        hashes, literal = run_hashes(self.hashes[self.heads], WINDOW), np.concatenate([[0], np.cumsum(self.kinds[self.heads] == 0)])
        owner = self.owner(self.heads)
        fits = (literal[WINDOW:] - literal[:-WINDOW] >= LITERALS) & (owner[: len(hashes)] == owner[WINDOW - 1 :])
        at = np.flatnonzero(fits)
        return at, hashes[at]

    def plain_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of so many words that lies within one text, without placeholders."""
        hashes, owner = run_hashes(self.codes, length), self.owner(np.arange(len(self.codes)))
        at = np.flatnonzero(owner[: len(hashes)] == owner[length - 1 :])
        return at, hashes[at]

    def owner(self, words: np.ndarray) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.searchsorted(self.first, words, side="right") - 1

    def slots(self, at: int, plain: bool = False) -> list[str]:
        """The values behind the placeholders of the window at a template word, with their places in it.

        With ``plain`` only those that lie within its first ``WINDOW`` plain words.
        """
        found = []
        for i in range(at, at + WINDOW):
            last = (self.heads[i + 1] if i + 1 < len(self.heads) else len(self.starts)) - 1
            if self.kinds[self.heads[i]] and not (plain and last >= self.heads[at] + WINDOW):
                value = self.bytes[self.starts[self.heads[i]] : self.ends[last]]
                found.append(f"{i - at}:{value.decode('utf-8', 'replace').lower()}")
        return found


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` values in a row, put together from runs of 1, 2, 4 ... values."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    joined = lambda a, b, a_size, b_size: a[: len(b) - a_size] * np.uint64(pow(MULTIPLIER, b_size, 2**64)) + b[a_size:]
    total, done, part, size = np.zeros(len(values) + 1, np.uint64), 0, values, 1
    while True:
        if length & size:
            total, done = joined(total, part, done, size), done + size
        if done == length:
            return scramble(total)
        part, size = joined(part, part, size, size), 2 * size


def _lowered(joined: bytes, texts: list[str], raw: list[bytes]) -> bytes:
    """The joined texts in lower case, letters beyond A-Z included, each byte in its old place.

    The few texts whose length in bytes would change keep those letters as they are.
    """
    if joined.isascii():
        return joined
    lowered = [t.lower().encode("utf-8", "replace") for t in texts]
    return b"\0" + b"\0".join(a if len(a) == len(b) else b for a, b in zip(lowered, raw)) + b"\0"


def _unit_codes() -> np.ndarray:
    data = np.frombuffer(f" {' '.join(UNITS)} ".encode(), dtype=np.uint8)
    starts, ends = word_spans(_IS_WORD[data])
    return word_hashes(data, _IS_WORD[data], ends - starts)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[list, list, list[str]]]:
    start = size = 0
    texts = batch.column(2)
    for i in range(len(batch)):
        size += len(texts[i].as_buffer() or b"") if texts[i].is_valid else 0
        if size >= _CHUNK_BYTES or i == len(batch) - 1:
            part = batch.slice(start, i + 1 - start)
            yield part.column(0).to_pylist(), part.column(1).to_pylist(), ["" if t is None else t for t in part.column(2).to_pylist()]
            start, size = i + 1, 0


def _benchmark_windows(t: Templates) -> tuple[np.ndarray, np.ndarray, list, np.ndarray, np.ndarray]:
    """First word, hash, slots, whether it is plain, and length of each window by its template and by its plain words.

    Texts without a window give all their words as a single one.
    """
    at, hashes = t.windows()
    words = t.heads[at]
    plain = run_hashes(t.codes, WINDOW)[words]
    other = np.flatnonzero(plain != hashes)  # without placeholders both are the same
    sizes = np.diff(t.first)
    whole = np.flatnonzero((sizes > 0) & (np.bincount(t.owner(words), minlength=len(sizes)) == 0))
    n, whole_hashes = len(at) + len(other), [run_hashes(t.codes[t.first[i] : t.first[i + 1]], int(sizes[i])) for i in whole]
    return (
        np.concatenate([words, words[other], t.first[whole]]),
        np.concatenate([hashes, plain[other], *whole_hashes]),
        [t.slots(a) for a in at] + [t.slots(a, plain=True) for a in at[other]] + [[]] * len(whole),
        np.arange(n + len(whole)) >= len(at),
        np.concatenate([np.full(n, WINDOW), sizes[whole]]),
    )


def _known_windows(
    t: Templates, packed: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray, list, np.ndarray, np.ndarray]:
    """The same for the windows whose bit is set; plain ones have no slots.

    Runs of the other ``lengths`` are given at their first place in each text.
    """

    def known(hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64(FILTER_BITS - 1)
        return packed[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0

    at, hashes = t.windows()
    by_word = np.zeros(len(t.codes), np.uint64)
    by_word[t.heads[at]] = hashes
    words, plain = t.plain_runs(WINDOW)
    other = known(plain) & (plain != by_word[words])
    hit = known(hashes)
    at, words, plain = at[hit], [words[other]], [plain[other]]
    for length in lengths:
        starts, runs = t.plain_runs(length)
        starts, runs = starts[known(runs)], runs[known(runs)]
        _, first = np.unique(np.stack([t.owner(starts).astype(np.uint64), runs]), axis=1, return_index=True)
        words.append(starts[first])
        plain.append(runs[first])
    sizes = np.repeat([WINDOW, WINDOW, *lengths], [len(at), *map(len, words)])
    return (
        np.concatenate([t.heads[at], *words]),
        np.concatenate([hashes[hit], *plain]),
        [t.slots(a) for a in at] + [[]] * (len(sizes) - len(at)),
        np.arange(len(sizes)) >= len(at),
        sizes,
    )


def template_windows(rows: DataFrame, filled: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """Windows of ``doc_id, row, text`` rows; with ``filled`` only those whose bit is set, also of other ``lengths``.

    ``place`` is the window's first word, ``n_windows`` the number of places of
    the whole text that have a window, and ``plain`` tells windows of plain words
    from those with placeholders.
    """
    packed = None if filled is None else np.packbits(filled, bitorder="little")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for doc_ids, keys, texts in _chunks(batch):
                    t = Templates(texts)
                    found = _benchmark_windows(t) if packed is None else _known_windows(t, packed, lengths or [])
                    words, hashes, slots, plain, sizes = found
                    owner = t.owner(words)
                    counts = np.bincount(owner[~plain], minlength=len(texts) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([doc_ids[o] for o in owner], pa.int64()),
                            pa.array([keys[o] for o in owner], pa.int64()),
                            pa.array(words - t.first[owner], pa.int64()),
                            pa.array(np.maximum(counts[owner], 1), pa.int32()),
                            pa.array(hashes.view(np.int64)),
                            pa.array(slots, pa.list_(pa.string())),
                            pa.array(plain),
                            pa.array(sizes, pa.int32()),
                        ],
                        names=["doc_id", "row", "place", "n_windows", "hash", "slots", "plain", "length"],
                    )

    return rows.select(F.col("doc_id").cast("bigint"), "row", F.col("text").cast("string")).mapInArrow(windows, WINDOW_SCHEMA)


def line_up(matches: list, n_windows: int, coverage: float) -> tuple[float, bool, int] | None:
    """The best place of an item in a document: ``covered, changed, first_word``.

    ``matches`` holds ``place, item_place, pairs`` of each window found, with the
    item's and the document's value of each slot. Windows at one distance from
    the item's belong together if their values are consistent. To each such group
    are added those nearby, up to an item's length away, that agree with it, the
    largest first. None if less than ``coverage`` of the windows line up.
    """
    groups: dict[int, tuple[set, dict]] = {}
    torn = set()
    for place, item_place, pairs in matches:
        places, values = groups.setdefault(place - item_place, (set(), {}))
        places.add(item_place)
        if any(values.setdefault(item, doc) != doc for item, doc in pairs):
            torn.add(place - item_place)
    offsets = sorted(groups.keys() - torn)
    reach, best = n_windows + WINDOW - 1, None
    for base in sorted(offsets, key=lambda o: (-len(groups[o][0]), o)):
        places, values, first = set(groups[base][0]), dict(groups[base][1]), (min(groups[base][0]), base)
        near = offsets[bisect_left(offsets, base - reach) : bisect_right(offsets, base + reach)]
        for offset in sorted(near, key=lambda o: (-len(groups[o][0]), abs(o - base))):
            if len(places) == n_windows:
                break
            more, others = groups[offset]
            if not more <= places and all(values.get(item, doc) == doc for item, doc in others.items()):
                places |= more
                values |= others
                first = min(first, (min(more), offset))
        covered = len(places) / n_windows
        if covered >= coverage and (best is None or (covered, -first[1]) > (best[0], -best[2])):
            best = covered, any(item != doc for item, doc in values.items()), first[1]
        if len(groups[base][0]) == n_windows:
            break
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, covered, changed, first_word``.

    ``docs`` holds ``doc_id, text`` and ``benchmark`` ``item_id, text``. An item
    is found where at least ``coverage`` of its windows line up in a document
    with consistent slots, also with words added or left out between them; ``covered`` is that share, ``changed`` whether a slot
    has another value, and ``first_word`` the best place. One row per document
    and item. Items without a window must be there word for word. Null and empty
    texts match nothing; rows of a repeated ``doc_id`` count as one document.
    """
    items = template_windows(benchmark.select(F.col("item_id").alias("doc_id"), F.xxhash64("text").alias("row"), "text"))
    items = materialize(items.dropDuplicates(["doc_id", "row", "place", "hash"]), "benchmark-windows")
    filled = np.zeros(FILTER_BITS, dtype=bool)
    # At most one number per bit of the table comes to the driver.
    bits = items.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")).distinct().toPandas()["bit"]
    filled[bits.to_numpy(dtype=np.int64)] = True
    lengths = sorted(r["length"] for r in items.where(F.col("length") != WINDOW).select("length").distinct().collect())
    found = template_windows(docs.select("doc_id", F.xxhash64("text").alias("row"), "text"), filled, lengths)
    known = items.select(
        F.col("doc_id").alias("item_id"),
        F.col("row").alias("item_row"),
        F.col("place").alias("item_place"),
        F.col("n_windows").alias("item_windows"),
        F.col("length"),
        "hash",
        F.col("slots").alias("item_slots"),
        F.col("plain").alias("item_plain"),
    )
    value = lambda slot: F.substring_index(slot, ":", -1)
    # Where the plain words are the same, so are the values.
    found_slots = F.when(F.col("item_plain"), F.col("item_slots")).otherwise(F.col("slots"))
    pairs = F.zip_with("item_slots", found_slots, lambda a, b: F.struct(value(a).alias("item"), value(b).alias("doc")))
    matches = (
        found.drop("n_windows", "plain")
        .join(known, ["hash", "length"])
        .groupBy("doc_id", "row", "item_id", "item_row", "item_windows")
        .agg(F.collect_set(F.struct("place", "item_place", pairs.alias("pairs"))).alias("matches"))
        .where(F.size(F.array_distinct("matches.item_place")) / F.col("item_windows") >= coverage)
    )
    place = F.udf(lambda found, n: line_up(found, n, coverage), "covered double, changed boolean, first_word bigint")
    return (
        matches.select("doc_id", "item_id", place("matches", "item_windows").alias("at"))
        .where("at is not null")
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("at", F.struct("at.covered", -F.col("at.first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.covered", "best.changed", "best.first_word")
    )


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all benchmark items in all documents."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
