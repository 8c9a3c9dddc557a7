"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter sequence of
three is bound into one vector by multiplying its letters' vectors, each
rotated by its place in the sequence. A text's profile is the sum (bundle) of
its sequence vectors, a language's prototype is the bundle of its texts'
profiles, and a text gets the language whose prototype has the largest cosine
with its profile.

Whole texts are read. A run of anything but letters counts as one word break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.folds import in_fold
from tenurelens.session import table_path

UNDETERMINED = "und"
DIMENSIONS = 1024
PROFILE_SCHEMA = "lang string, profile array<double>"
PREDICTION_SCHEMA = "lang_pred string, score double"

_CHUNK_CHARS = 400_000
_CHUNK_TEXTS = 128
_BLOCK = 4096


class Sequences:
    """Letter sequences of a chunk of texts: counts by text, and their vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.symbol = np.zeros(0x110000, dtype=np.int32)  # 0: not seen or no letter
        self.seen = np.zeros(0x110000, dtype=bool)
        self.letters = [np.zeros(dimensions, dtype=np.int8)]
        self._add(np.array([ord(" ")]))

    def _add(self, points: np.ndarray) -> None:
        for point in points:
            self.seen[point] = True
            if point == ord(" ") or chr(point).isalpha():
                self.symbol[point] = len(self.letters)
                random = np.random.default_rng(int(point))
                self.letters.append(random.integers(0, 2, self.dimensions, dtype=np.int8) * 2 - 1)

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text number, sequence number, sequence codes)`` of all letter sequences."""
        lowered = [f" {t.lower()} " for t in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
        new = np.zeros(0x110000, dtype=bool)
        new[points] = True
        self._add(np.flatnonzero(new & ~self.seen))
        symbols = self.symbol[points]
        symbols[symbols == 0] = 1
        keep = np.ones(len(symbols), dtype=bool)
        # Every text keeps the break before its first letter, whatever text comes before it.
        keep[1:] = (symbols[1:] != 1) | (symbols[:-1] != 1) | (owner[1:] != owner[:-1])
        symbols, owner = symbols[keep].astype(np.int64), owner[keep]
        if len(symbols) < 3:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        size = len(self.letters)
        codes = (symbols[:-2] * size + symbols[1:-1]) * size + symbols[2:]
        within = (owner[:-2] == owner[2:]) & (symbols[1:-1] != 1)
        codes, owner = codes[within], owner[:-2][within]
        if size**3 <= 4_000_000:
            there = np.zeros(size**3, dtype=bool)
            there[codes] = True
            distinct = np.flatnonzero(there)
            number = np.zeros(size**3, dtype=np.int32)
            number[distinct] = np.arange(len(distinct), dtype=np.int32)
            return owner, number[codes], distinct
        distinct, number = np.unique(codes, return_inverse=True)
        return owner, number, distinct

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        """The bound vector of each sequence code, one row each."""
        table, size = np.stack(self.letters), len(self.letters)
        first, rest = np.divmod(codes, size * size)
        second, third = np.divmod(rest, size)
        bound = np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second] * table[third]
        return bound.astype(np.float32)

    def bundle(self, owner: np.ndarray, number: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
        """Sums of sequence vectors by owner, in blocks of sequences so memory stays bounded."""
        total = np.zeros((n, self.dimensions), dtype=np.float32)
        if len(codes) <= _BLOCK:
            weights = np.bincount(owner.astype(np.int64) * len(codes) + number, minlength=n * len(codes))
            return total + weights.reshape(n, -1).astype(np.float32) @ self.vectors(codes) if len(codes) else total
        for start in range(0, len(codes), _BLOCK):
            block = codes[start : start + _BLOCK]
            inside = (number >= start) & (number < start + len(block))
            weights = np.bincount(
                owner[inside].astype(np.int64) * len(block) + number[inside] - start, minlength=n * len(block)
            )
            total += weights.reshape(n, -1).astype(np.float32) @ self.vectors(block)
        return total


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of neighbouring texts, bounded by count and by characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (i - start >= _CHUNK_TEXTS or size + len(text) > _CHUNK_CHARS):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One summed profile per language and task; every text weighs the same."""
    sequences, sums = Sequences(), {}
    for batch in batches:
        texts, langs = batch["text"].tolist(), batch["lang"].to_numpy()
        for part in _chunks(texts):
            owner, number, codes = sequences.counts(texts[part])
            if not len(codes):
                continue
            names, group = np.unique(langs[part].astype(str), return_inverse=True)
            sizes = np.bincount(owner, minlength=len(group))
            weights = np.bincount(
                group[owner] * len(codes) + number,
                weights=1.0 / sizes[owner],
                minlength=len(names) * len(codes),
            ).reshape(len(names), -1)
            for start in range(0, len(codes), _BLOCK):
                summed = weights[:, start : start + _BLOCK] @ sequences.vectors(codes[start : start + _BLOCK])
                for name, vector in zip(names, summed):
                    sums[name] = sums.get(name, 0.0) + vector
    if sums:
        yield pd.DataFrame({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})


def language_prototypes(labelled: DataFrame) -> dict[str, list[float]]:
    """Learn one prototype per language from rows ``text, lang``.

    Rows with a null text or language are left out. Tasks send one vector per
    language, so the driver gets as many rows as there are languages.
    """
    partial = (
        labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .where("text is not null and lang is not null")
        .mapInPandas(_profile_batches, PROFILE_SCHEMA)
    )
    summed = (
        partial.select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("profile"))
    )
    return {r["lang"]: r["profile"] for r in summed.orderBy("lang").collect()}


def predicted_language(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """The language of a text as a struct ``lang_pred, score``.

    ``score`` is the cosine with the winning prototype, never below 0. Null
    texts, texts without letters, and every text when there is no prototype
    give ``und`` with score 0. Of equal cosines the first language by name wins.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sequences = Sequences()
        names = sorted(prototypes)
        table = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)
        table = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.to_pylist()]
            found, scores = [], []
            for part in _chunks(texts):
                n = len(texts[part])
                owner, number, codes = sequences.counts(texts[part])
                known = np.bincount(owner, minlength=n) > 0
                if not names or not known.any():
                    found += [UNDETERMINED] * n
                    scores += [0.0] * n
                    continue
                profiles = sequences.bundle(owner, number, codes, n)
                profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
                cosines = profiles @ table.T
                best = cosines.argmax(axis=1)
                found += [names[b] if k else UNDETERMINED for b, k in zip(best, known)]
                scores += np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    column = F.arrow_udf(predict, PREDICTION_SCHEMA)
    return column(text.cast("string"))


def identify_languages(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, one row per input row."""
    return docs.select("doc_id", predicted_language(F.col("text"), prototypes).alias("found")).select(
        "doc_id", "found.lang_pred", "found.score"
    )


def language_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is never learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = in_fold("doc_id", 4, 2)
    prototypes = language_prototypes(docs.where(~held_out))
    return identify_languages(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
