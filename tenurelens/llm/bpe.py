"""Exact BPE encoding and decoding of whole texts of any length.

A text longer than ``piece_chars`` is halved until its pieces are short. The
pieces are encoded independently, then joined pairwise up the tree. A cut may
fall inside a word, so the tokens beside it can be wrong. At every join a
window around the cut is encoded anew and grown until one of its tokens
agrees with the left half and a later one with the right half, in id and in
place. From an agreeing token on, two BPE encodings can't differ, so the
joined ids are those of the whole text.

Shorter texts, where the tokenizer never joins text across blanks, are encoded
word by word, each distinct word about once per worker process.

Null texts are encoded like empty ones: no ids, and an empty decoded text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tenurelens.session import table_path

PIECE_CHARS = 32_768
WORD_TOKENIZER = "word_bpe_49k.json"
ENCODED_SCHEMA = "doc_id bigint, ids array<int>, decoded string"

_FIRST_REACH = 64
#: Bytes that an encoder's memory of words may take, and those of a word beside its text and ids.
_MEMO_BYTES = 96 << 20
_WORD_BYTES = 180
_CHUNK_CHARS = 2_000_000
_LETTERS = "the quick brown fox jumps over a lazy dog abcdefghijklmnopqrstuvwxyz"
_PROBES = ("one two", "it's 42\nof  them", " xé !? y ")


@dataclass
class Piece:
    """Tokens of ``text[start:end]`` with their places in the whole text."""

    start: int
    end: int
    ids: np.ndarray
    spans: np.ndarray

    def part(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        return self.ids[first:last], self.spans[first:last]


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), dtype=np.int64, count=2 * len(offsets)).reshape(-1, 2)


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_definition(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Read a tokenizer file on the driver, so executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts with one tokenizer and remembers words already encoded."""

    def __init__(self, definition: str, piece_chars: int = PIECE_CHARS):
        # Each core already runs a task; more threads within a task only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = load_tokenizer(definition)
        self.piece_chars = max(piece_chars, 2)
        self.words: dict[str, bytes] = {}
        self.held = 0
        # No cut may hide an added token, which is matched as a whole.
        self.margin = max([1, *(len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])
        self.by_word = all(
            self._ids(text).tolist() == [i for w in text.split() for i in self._ids(w).tolist()] for text in _PROBES
        )
        self.points = {
            p: self._ids(p).tobytes()
            for p in ".,"
            if all(self._ids(w + p).tolist() == self._ids(w).tolist() + self._ids(p).tolist() for w in ("aB", "x9"))
        }
        self.ignores_case = self._ids("Word WORD").tolist() == self._ids("word word").tolist()
        # Lower-case ASCII words need no normalizing, which takes as long as the encoding itself.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.plain.encode(_LETTERS).ids != self._ids(_LETTERS).tolist() or any(t.content.isalpha() for t in added):
            self.plain = self.tokenizer
        tokens = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(tokens.values(), default=0) + 1, dtype=bool)
        self.ends_word[[i for t, i in tokens.items() if suffix and t.endswith(suffix)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one array, and the number of ids of each text."""
        while self.held + _WORD_BYTES * len(self.words) > _MEMO_BYTES:
            # The words met first are mostly the frequent ones.
            self.words = dict(islice(self.words.items(), len(self.words) // 2))
            self.held = sum(len(word) + len(ids) for word, ids in self.words.items())
        parts: list[bytes] = []
        waiting: dict[int, list[str]] = {}
        new: set[str] = set()
        for at, text in enumerate(texts):
            if len(text) > self.piece_chars:
                parts.append(self.encode_long(text).tobytes())
            elif not self.by_word:
                parts.append(self._ids(text).tobytes())
            else:
                words = text.replace("\n", " ").split(" ")
                known = list(map(self.words.get, words))
                if None in known:
                    new.update(word for word, ids in zip(words, known) if ids is None)
                    waiting[at] = words
                    parts.append(b"")
                else:
                    parts.append(b"".join(known))
        if new:
            self._learn(new)
            self.held += sum(len(word) + len(self.words[word]) for word in new)
        for at, words in waiting.items():
            parts[at] = b"".join(map(self.words.__getitem__, words))
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        return np.frombuffer(b"".join(parts), dtype=np.int32), lengths

    def _learn(self, new: set[str]) -> None:
        """Encode new words.

        Where the tokenizer ignores case, so does the memo for ASCII letters. A
        word with a full stop or comma behind it has the ids of both. Words of
        letters only go in one text, where each ends with an end-of-word token.
        """
        pointed = [w for w in new if w[-1:] in self.points and w[-2:-1].isascii() and w[-2:-1].isalnum()]
        words = new.difference(pointed).union({w[:-1] for w in pointed} - self.words.keys())
        capital = [w for w in words if self.ignores_case and w.isascii() and w.isalpha() and not w.islower()]
        words = list(words.difference(capital).union({w.lower() for w in capital} - self.words.keys()))
        simple = [w for w in words if w.isascii() and w.isalpha() and w.islower()]
        other = [w for w in words if w.isalpha() and not (w.isascii() and w.islower())]
        for letters, tokenizer in ((simple, self.plain), (other, self.tokenizer)):
            found = tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype=np.int32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(letters):
                data, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.words.update((w, data[a:b]) for w, a, b in zip(letters, bounds, bounds[1:]))
        words = [w for w in words if w not in self.words]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.words[word] = array("i", found.ids).tobytes()
        self.words.update((w, self.words[w.lower()]) for w in capital)
        self.words.update((w, self.words[w[:-1]] + self.points[w[-1]]) for w in pointed)

    def _pieces(self, text: str, bounds: list[tuple[int, int]]) -> list[Piece]:
        found = self.tokenizer.encode_batch([text[a:b] for a, b in bounds], add_special_tokens=False)
        return [
            Piece(a, b, np.array(f.ids, dtype=np.int32), _spans(f.offsets) + a)
            for (a, b), f in zip(bounds, found)
        ]

    def encode_long(self, text: str) -> np.ndarray:
        """Ids of a long text by halving it and joining the halves."""
        count = 1
        while len(text) / count > self.piece_chars:
            count *= 2
        cuts = [len(text) * i // count for i in range(count + 1)]
        pieces = self._pieces(text, list(zip(cuts, cuts[1:])))
        while len(pieces) > 1:
            pieces = [self._join(text, left, right) for left, right in zip(pieces[::2], pieces[1::2])]
        return pieces[0].ids

    def _join(self, text: str, left: Piece, right: Piece) -> Piece:
        cut, reach = left.end, _FIRST_REACH + self.margin
        while True:
            first = int(np.searchsorted(left.spans[:, 0], cut - reach)) if cut - reach > left.start else 0
            start = int(left.spans[first, 0]) if 0 < first < len(left.ids) else left.start
            end = min(cut + reach, right.end)
            window = self._pieces(text, [(start, end)])[0]
            begin = (0, 0) if start == left.start else self._agree(window, left, left.start, cut - self.margin, False)
            finish = (
                (len(window.ids), len(right.ids))
                if end == right.end
                else self._agree(window, right, cut + self.margin, right.end, True)
            )
            if begin and finish and begin[0] <= finish[0]:
                parts = (
                    left.part(0, begin[1]),
                    window.part(begin[0], finish[0]),
                    right.part(finish[1], len(right.ids)),
                )
                ids, spans = (np.concatenate(x) for x in zip(*parts))
                return Piece(left.start, right.end, ids, spans)
            reach *= 4

    @staticmethod
    def _agree(window: Piece, half: Piece, low: int, high: int, last: bool) -> tuple[int, int] | None:
        """Numbers, in the window and in the half, of a token that both have between two places.

        The first such token, or the last. A token counts only if it begins
        where the one before it has ended; parts of one character share a place.
        """
        order = range(len(window.ids) - 1, 0, -1) if last else range(1, len(window.ids))
        for i in order:
            a, b = window.spans[i]
            if a < low or b > high or a < window.spans[i - 1, 1]:
                continue
            k = int(np.searchsorted(half.spans[:, 0], a))
            if (
                0 < k < len(half.ids)
                and half.ids[k] == window.ids[i]
                and tuple(half.spans[k]) == (a, b)
                and half.spans[k - 1, 1] <= a
            ):
                return i, k
        return None


@lru_cache(maxsize=1)
def shared_encoder(definition: str, piece_chars: int = PIECE_CHARS) -> TextEncoder:
    """The encoder of this process: tasks that follow each other in a worker share the words it has learned."""
    return TextEncoder(definition, piece_chars)


def text_chunks(batch: pa.RecordBatch, chars: int = _CHUNK_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of a ``key, text`` batch, in runs of about ``chars`` bytes of text.

    Null texts come as empty ones.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + chars, side="right")))
        part = batch.slice(start, end - start)
        yield part.column(0), ["" if t is None else t for t in part.column(1).to_pylist()]
        start = end


def encode_documents(
    docs: DataFrame, definition: str, piece_chars: int = PIECE_CHARS, decode: bool = True
) -> DataFrame:
    """``doc_id, ids, decoded`` of every document, one row per input row.

    ``decoded`` is the tokenizer's own decoding of the ids, special tokens kept; null
    without ``decode``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition, piece_chars)
        for batch in batches:
            for keys, texts in text_chunks(batch):
                ids, lengths = encoder.encode(texts)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                decoded = pa.nulls(len(keys), pa.string())
                if decode:
                    rows = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
                    decoded = pa.array(encoder.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        keys,
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        decoded,
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(encode, ENCODED_SCHEMA)


def encoding_digests_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of its ids and decoded text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_documents(docs, tokenizer_definition(tokenizers)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
