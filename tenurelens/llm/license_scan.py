"""License phrases and license notices in whole texts.

Two things are looked for. Phrases are exact: the places where their words
stand one after another. Notices are found by similarity: every line of a text
whose set of words holds at least ``CONTAINMENT`` of a template's words, and, as
long notices are mostly wrapped, every run of words about as long as the template
that does so, wherever its lines end.

The second is an exact set-similarity join. Template words are ordered by how
rare they are in the whole corpus. A line that holds enough of a template must
hold one of the template's few rarest words (prefix filter) and enough words
(length filter); where its first rare word stands in the template's order
bounds what it can still share (positional filter). Only lines that pass are
compared in full.

All steps are DataFrame operations. Words are runs of ASCII letters and digits
and of any characters beyond ASCII; letters count in lower case.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.session import table_path

CONTAINMENT = 0.9

#: Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as their licenses word them, with the license's label.
NOTICES = (
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice as a set of words, the rarest first."""

    number: int
    label: str
    words: tuple[str, ...]
    length: int

    @property
    def needed(self) -> int:
        """Words that a line must share."""
        return math.ceil(CONTAINMENT * len(self.words) - 1e-9)

    @property
    def run(self) -> int:
        """Length of a run of words that may hold the notice with a few words added."""
        return int(self.length / CONTAINMENT + 1e-9)

    @property
    def prefix(self) -> tuple[str, ...]:
        """Of these a line must hold at least one, or it lacks too many."""
        return self.words[: len(self.words) - self.needed + 1]


def words_of(text: Column) -> Column:
    """The words of a text in order, in lower case."""
    return F.array_remove(F.split(F.lower(text), _GAP), "")


def _notice_words(notice: str) -> list[str]:
    return [w.lower() for w in "".join(c if c.isalnum() else " " for c in notice).split()]


def order_templates(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> list[Template]:
    """Templates with their words ordered by frequency over all texts, the rarest first.

    Counting joins the corpus's words with the templates' few hundred words, so
    the driver gets at most one count per template word.
    """
    listed = sorted(set().union(*(_notice_words(text) for _, text in notices)))
    vocabulary = docs.sparkSession.createDataFrame([(w,) for w in listed], "word string")
    counts = (
        docs.select(F.explode(F.split(F.lower("text"), _GAP)).alias("word"))
        .join(F.broadcast(vocabulary), "word")
        .groupBy("word")
        .count()
        .collect()
    )
    frequency = {r["word"]: r["count"] for r in counts}
    return [
        Template(
            i,
            label,
            tuple(sorted(set(_notice_words(text)), key=lambda w: (frequency.get(w, 0), w))),
            len(_notice_words(text)),
        )
        for i, (label, text) in enumerate(notices)
    ]


def _any_rare(templates: list[Template]) -> str:
    """A pattern for the words of which every notice holds at least one."""
    return f"(?i)(?<!{_WORD})(?:{'|'.join(sorted({w for t in templates for w in t.prefix}))})(?!{_WORD})"


def notice_lines(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """``key, label, containment`` of each line of ``key, text`` rows that holds a notice.

    A line that holds several templates gets the one with the most shared words.
    """
    spark = docs.sparkSession
    any_rare = _any_rare(templates)
    index = spark.createDataFrame(
        [(w, at, t.number, t.label, list(t.words), t.needed) for t in templates for at, w in enumerate(t.prefix)],
        "word string, at int, template int, label string, template_words array<string>, needed int",
    )
    lines = (
        docs.where(F.col("text").rlike(any_rare))
        .select("key", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .where(F.col("text").rlike(any_rare))
        .select("key", "line", F.array_distinct(words_of(F.col("text"))).alias("words"))
    )
    shared = F.size(F.array_intersect("words", "template_words"))
    return (
        lines.withColumn("word", F.explode("words"))
        .join(F.broadcast(index), "word")
        .where((F.size("words") >= F.col("needed")) & (F.size("template_words") - F.col("at") >= F.col("needed")))
        .withColumn("shared", shared)
        .where(F.col("shared") >= F.col("needed"))
        .groupBy("key", "line")
        .agg(
            F.max_by(
                F.struct("label", (F.col("shared") / F.size("template_words")).alias("containment")),
                F.struct("shared", "template"),
            ).alias("best")
        )
        .select("key", "best.label", "best.containment")
    )


def notice_runs(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """``key, label, containment`` of each run of words of ``key, text`` rows that holds a notice, over line ends.

    Only runs around one of a template's rarest words are compared.
    """
    rare = sorted({w for t in templates for w in t.prefix})
    reach = max(t.run for t in templates)
    index = docs.sparkSession.createDataFrame(
        [(w, t.label, list(t.words), t.needed, t.run) for t in templates for w in t.prefix],
        "word string, label string, template_words array<string>, needed int, run int",
    )

    def around(words: Column) -> Column:
        """Each rare word with as many words before and after it as a run may hold."""
        place = lambda word, i: F.when(
            word.isin(rare),
            F.struct(
                word.alias("word"),
                F.least(i, F.lit(reach - 1)).alias("before"),
                F.slice(words, F.greatest(i - reach + 2, F.lit(1)), F.least(i, F.lit(reach - 1)) + reach).alias("words"),
            ),
        )
        return F.array_compact(F.transform(words, place))

    # The words are bound to a lambda variable, so they are split once and not once for each rare word.
    found = F.flatten(F.transform(F.array(words_of(F.col("text"))), around))
    near = (
        docs.where(F.col("text").rlike(_any_rare(templates)) & F.col("text").contains("\n"))
        .select("key", F.explode(found).alias("at"))
        .select("key", "at.*")
        .join(F.broadcast(index), "word")
        .withColumn("first", F.greatest(F.col("before") - F.col("run") + 1, F.lit(0)))
        .withColumn("words", F.slice("words", F.col("first") + 1, F.col("before") - F.col("first") + F.col("run")))
        .where(F.size(F.array_intersect("words", "template_words")) >= F.col("needed"))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - F.col("run"), F.lit(0)))
    shared = F.array_max(
        F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("words", i + 1, F.col("run")), "template_words")))
    )
    return (
        near.withColumn("shared", shared)
        .where(F.col("shared") >= F.col("needed"))
        .select("key", "label", (F.col("shared") / F.size("template_words")).alias("containment"))
    )


def _places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which the phrase starts."""
    parts = F.array(*[F.lit(w) for w in phrase.split()])
    length = len(phrase.split())
    starts = F.sequence(F.lit(0), F.size(words) - length)
    return F.when(
        F.size(words) >= length, F.filter(starts, lambda i: F.slice(words, i + 1, F.lit(length)) == parts)
    ).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Find phrases and notices in every row of ``doc_id, text``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``, one row per input row. ``n_base`` counts all places of all phrases;
    ``first_word`` and ``last_word`` are their smallest and largest, null without
    any. ``score`` is 1 with a phrase, else the largest containment of a notice,
    else 0. Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    templates = order_templates(texts, notices)
    held = notice_lines(keyed, templates).unionByName(notice_runs(keyed, templates))
    found = held.groupBy("key").agg(
        F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment")
    ).select(F.col("key.doc_id").alias("of_id"), F.col("key.hash").alias("of_hash"), "notice_labels", "containment")
    any_phrase = "|".join(_GAP.join(p.split()) for p in PHRASES)
    holds = F.col("text").rlike(f"(?i)(?<!{_WORD})(?:{any_phrase})(?!{_WORD})")
    none = F.array().cast("array<int>")
    # The words are bound to a lambda variable, so they are split once and not once for each place.
    found_places = F.transform(F.array(words_of(F.col("text"))), lambda words: F.array(*[_places(words, p) for p in PHRASES]))
    places = F.when(holds, found_places[0]).otherwise(F.array(*[none for _ in PHRASES]))
    labels = list(PHRASES.values())
    based = texts.select(
        "doc_id",
        F.xxhash64("text").alias("hash"),
        F.size(F.array_remove(F.split("text", _GAP), "")).cast("bigint").alias("n_words"),
        places.alias("places"),
    ).select(
        "doc_id",
        "hash",
        "n_words",
        F.flatten("places").alias("all_places"),
        F.array_compact(
            F.array(*[F.when(F.size(F.col("places")[i]) > 0, F.lit(label)) for i, label in enumerate(labels)])
        ).alias("base"),
    )
    joined = based.join(found, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash")), "left")
    text_of = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("all_places").cast("bigint").alias("n_base"),
        F.array_min("all_places").cast("bigint").alias("first_word"),
        F.array_max("all_places").cast("bigint").alias("last_word"),
        text_of(F.col("base")).alias("base_labels"),
        text_of(F.concat("base", F.coalesce("notice_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for licenses."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
