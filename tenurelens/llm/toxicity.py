"""Toxic text, scored from word lists and writing style.

Every text gives a dozen dense features: how often words of several lists
occur, how close they stand to second-person words, and the rates of capitals,
punctuation and obfuscated spellings (``id1ot``, ``st*pid``). One of the lists
is learned: the words that labelled toxic texts hold far more often than
others. Spark's gradient-boosted trees are fitted on the features, and isotonic
calibration on labelled rows that the trees didn't see gives the score.

Whole texts are read. Null and empty texts have all-zero features and are
scored like any other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.calibration import BINS, Calibration, bin_of, fit_calibration
from tenurelens.llm.folds import in_fold, with_labels
from tenurelens.session import materialize, table_path

TOXIC_FROM = 0.5
LEXICON_ROWS = 20_000
TRAINING_ROWS = 100_000
LEARNED_WORDS = 400

#: Words of insult and contempt, by list.
WORD_LISTS = {
    "insult": (
        "idiot idiots moron morons imbecile stupid dumb fool loser losers clown jerk bastard bitch asshole "
        "dumbass retard scumbag idiota imbécil estúpido estúpida tonto idiote imbécile stupide connard "
        "dummkopf trottel blödmann arschloch"
    ).split(),
    "contempt": (
        "pathetic worthless disgusting trash garbage scum filth vermin ugly useless hate despise "
        "asqueroso basura inútil ordure minable dégoûtant abschaum müll widerlich wertlos"
    ).split(),
    "threat": "kill die hurt destroy shut burn hang matar morir tuer crever töten stirb".split(),
}
SECOND_PERSON = frozenset("you your yours yourself u ur tú tu tus te usted vous votre vos toi ton du dich dein deine ihr euch".split())
NEAR_WORDS = 6

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¡¿«»„“”’…"
_HIDDEN = re.compile(r"[^\W\d_]+(?:[0-9@$*!|.\-]+[^\W\d_]+)+")
_UNMASK = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i"})
_DROP = re.compile(r"[^\w]+")


def text_words(text: str) -> list[str]:
    """Lower-case words without the punctuation at their edges."""
    return [w.strip(_EDGES) for w in text.lower().split()]


class ToxicityFeatures:
    """Turns a text into its features, given the learned word list."""

    def __init__(self, learned: list[str]):
        self.lists = [frozenset(learned), *(frozenset(words) for words in WORD_LISTS.values())]
        self.any = frozenset().union(*self.lists)

    def hidden(self, text: str) -> tuple[int, int]:
        """Words with digits or symbols inside, and how many of them hide a listed word."""
        found = _HIDDEN.findall(text.lower())
        if not found:
            return 0, 0
        hits = 0
        for word in found:
            plain = word.translate(_UNMASK)
            starred = re.compile(".".join(map(re.escape, word.split("*")))) if "*" in word else None
            hits += _DROP.sub("", plain) in self.any or bool(starred and any(map(starred.fullmatch, self.any)))
        return len(found), hits

    def of(self, text: str) -> list[float]:
        words = text_words(text)
        n = max(len(words), 1)
        size = max(len(text), 1)
        there = self.any.intersection(words)
        at = [i for i, w in enumerate(words) if w in there] if there else []
        counts = [sum(words[i] in listed for i in at) for listed in self.lists]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in at)
        odd, masked = self.hidden(text)
        return [
            *(float(np.log1p(c)) for c in counts),
            100 * len(at) / n,
            float(len(there)),
            near / n * 100,
            sum(map(str.isupper, text.split())) / n,
            (text.count("!") + text.count("?")) / size * 100,
            (text.count(",") + text.count(".")) / size * 100,
            odd / n * 100,
            float(masked),
            float(np.log1p(len(words))),
        ]


def toxicity_features(text: Column, learned: list[str]) -> Column:
    """The features of a text column as an array of doubles."""

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = ToxicityFeatures(learned).of
        for batch in batches:
            yield pa.array([of(t or "") for t in batch.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(features, "array<double>")(text.cast("string"))


def _bounded(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of their key; all rows if they are fewer."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / n))


def learned_words(labelled: DataFrame, most_rows: int = LEXICON_ROWS, most_words: int = LEARNED_WORDS) -> list[str]:
    """Words far more frequent in toxic texts, from rows ``doc_id, text, label``.

    Counts documents, not places, in at most about ``most_rows`` rows. A word is
    taken if its share of toxic texts is at least three times the overall share
    and beyond four standard deviations of chance.
    """

    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([list(set(text_words(t or "")) - {""}) for t in batch.to_pylist()], pa.list_(pa.string()))

    rows = _bounded(labelled, most_rows).select((F.col("label") >= 0.5).cast("int").alias("toxic"), "text")
    share = rows.agg(F.avg("toxic")).first()[0]
    if not share:
        return []
    expected = F.col("n") * share
    found = (
        rows.select("toxic", F.explode(F.arrow_udf(words, "array<string>")("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3 * expected) & (F.col("toxic") - expected >= 4 * F.sqrt(expected + 1)))
        .orderBy(F.desc(F.col("toxic") - expected), "word")
        .limit(most_words)
    )
    return [r["word"] for r in found.collect()]


@dataclass
class ToxicityModel:
    trees: GBTClassificationModel | None
    calibration: Calibration

    def raw(self, rows: DataFrame) -> DataFrame:
        """Add ``raw``, the trees' own probability, to rows with ``features``."""
        if self.trees is None:
            return rows.withColumn("raw", F.lit(0.0))
        scored = self.trees.transform(rows.withColumn("vector", array_to_vector("features")))
        return scored.withColumn("raw", vector_to_array("probability")[1]).select(*rows.columns, "raw")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the calibrated probability from 0 to 1."""
        middles = (np.arange(BINS) + 0.5) / BINS
        curve = F.array(*[F.lit(float(v)) for v in self.calibration.apply(middles)])
        return self.raw(rows).withColumn("score", F.element_at(curve, bin_of(F.col("raw"), 0.0, 1.0) + 1)).drop("raw")


def fit_toxicity(labelled: DataFrame, most_rows: int = TRAINING_ROWS, trees: int = 25, depth: int = 3) -> ToxicityModel:
    """Fit trees and calibration on rows ``doc_id, features, label``, about ``most_rows`` at most.

    A quarter of the rows only calibrates. Labels of one kind only, or none,
    give a constant score.
    """
    rows = _bounded(labelled, most_rows).withColumn("target", (F.col("label") >= 0.5).cast("double"))
    calibrates = in_fold("doc_id", 4, 1)
    fitting = rows.where(~calibrates)
    kinds = fitting.agg(F.count_distinct("target")).first()[0]
    model = ToxicityModel(None, Calibration([0.0], [0.5]))
    if kinds == 2:
        classifier = GBTClassifier(
            featuresCol="vector", labelCol="target", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, maxBins=64
        )
        model.trees = classifier.fit(fitting.withColumn("vector", array_to_vector("features")))
    held = rows.where(calibrates) if kinds == 2 else rows
    model.calibration = fit_calibration(model.raw(held).select("raw", "label"), 0.0, 1.0)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score all documents after learning from the labelled ones where ``learn`` holds.

    ``labels`` holds ``doc_id, toxic``. Returns ``doc_id, score``, one row per
    input row. The texts' features are stored, so that fitting doesn't read the
    texts again.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    learned = learned_words(with_labels(texts.where(learn), labels, "toxic"))
    features = materialize(
        texts.select("doc_id", toxicity_features(F.col("text"), learned).alias("features")), "toxicity-features"
    )
    model = fit_toxicity(with_labels(features.where(learn), labels, "toxic"))
    return model.score(features).select("doc_id", "score")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = in_fold("doc_id", 5, 0)
    return score_toxicity(docs, labels, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
