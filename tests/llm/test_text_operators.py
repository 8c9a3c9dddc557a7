"""Operators that judge or encode one text at a time. All texts are made up for the tests."""

import hashlib
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenurelens.llm import bpe, decontamination, folds, language_id, license_scan, quality, token_store, toxicity
from tenurelens.llm.calibration import monotone_means

TEXT = "doc_id bigint, text string, score string, label int"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "12 !?"), (5, "word " * 30_000), (6, "one two three"), (6, "one two three"), (None, "no id")]


def docs(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], TEXT)


@pytest.fixture(scope="module")
def definition():
    return bpe.tokenizer_definition()


def test_monotone_means_pool_violations():
    assert monotone_means(np.array([1.0, 3.0, 2.0, 4.0]), np.ones(4)).tolist() == [1.0, 2.5, 2.5, 4.0]


def test_folds_follow_the_checksum_of_the_decimal_key(spark):
    rows = spark.range(50).select("id", folds.in_fold("id", 5, 0).alias("held")).collect()
    assert all(r["held"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in rows)


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    english = ["the quick brown fox jumps over the lazy dog", "she sells shells by the sea shore with them"]
    german = ["der schnelle braune fuchs springt über den faulen hund", "zwischen zwei zweigen zwitschern zwei schwalben"]
    known = [(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "en"), ("text", None), ("...", "fr")]
    prototypes = language_id.language_prototypes(spark.createDataFrame(known, "text string, lang string"))
    assert set(prototypes) == {"en", "de"}
    rows = [*ODD, (7, "the dog jumps by the shore"), (8, "zwei schnelle hunde springen über den zaun")]
    found = language_id.identify_languages(docs(spark, rows), prototypes).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (1, 2, 3, 4, 7, 8)] == ["und", "und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs(spark, rows), {}).collect()} == {"und"}


def test_a_text_has_the_same_language_alone_and_among_others(spark):
    learned = [("en", "the cat and the dog"), ("de", "die katze und der hund")] * 3
    prototypes = language_id.language_prototypes(spark.createDataFrame(learned, "lang string, text string"))
    texts = ["a", "d", "--", "", None, "  u ", "the", "e", "7 x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    together = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(rows.coalesce(1), prototypes).collect()}
    alone = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(rows.repartition(9, "doc_id"), prototypes).collect()}
    assert together == alone
    assert [i for i, lang in sorted(together.items()) if lang == "und"] == [2, 3, 4]


def test_quality_learns_repetition_and_scores_every_row(spark):
    draw = random.Random(1)
    words = ["river", "stone", "cloud", "winter", "garden", "letter", "window", "summer", "paper", "silver"]
    good = [(i, " ".join(draw.choice(words) + str(draw.randrange(99)) for _ in range(40))) for i in range(100, 200)]
    bad = [(i, " ".join([draw.choice(words) + "&&&"] * 40)) for i in range(200, 300)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad], "doc_id bigint, quality int")
    rows = [*ODD, *good, *bad]
    held = folds.in_fold("doc_id", 5, 0)
    scored = quality.score_quality(docs(spark, rows), labels, ~held).withColumn("held", held).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if r["held"] and r["doc_id"] >= 100]
    assert unseen and all((r["score"] >= 0.5) == (r["doc_id"] < 200) for r in unseen)
    unlabelled = quality.score_quality(docs(spark, ODD), labels.limit(0), F.lit(True)).collect()
    assert {r["score"] for r in unlabelled} == {0.5}


def test_toxicity_learns_words_and_scores_every_row(spark):
    draw = random.Random(2)
    plain = "river stone cloud winter garden letter window summer paper silver".split()
    text = lambda toxic: " ".join(draw.choice(plain) for _ in range(20)) + (" you grobble idiot" if toxic else " you friend")
    some = [(i, text(i % 3 == 0)) for i in range(100, 400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in some], "doc_id bigint, toxic int")
    assert "grobble" in toxicity.learned_words(folds.with_labels(docs(spark, some).select("doc_id", "text"), labels, "toxic"))
    rows, held = [*ODD, *some], folds.in_fold("doc_id", 5, 0)
    scored = toxicity.score_toxicity(docs(spark, rows), labels, ~held).withColumn("held", held).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored if r["held"] and r["doc_id"] >= 100)


def test_hidden_insults_are_recognised():
    features = toxicity.ToxicityFeatures([])
    assert features.hidden("an id1ot and a st*pid m0ron, at 10.5 km") == (3, 3)
    assert features.of("") == [0.0] * 13


def test_long_texts_encode_like_whole_ones(definition):
    encoder = bpe.TextEncoder(definition, piece_chars=16)
    parts = ["a", "the", "ing", "'s", "'", "9", " ", "\n", ". ", ",", "é", "é", "́", "İ", "Σ", "😀", "漢", "&&&", "<|endoftext|>", "<|", "A"]
    draw = random.Random(3)
    for _ in range(1500):
        some = draw.sample(parts, draw.choice([2, 5, len(parts)]))
        text = "".join(draw.choice(some) for _ in range(draw.choice([5, 40, 300])))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode_long(text).tolist() == want, text
        encoder.piece_chars = 1 << 20
        assert encoder.encode([text])[0].tolist() == want, text
        encoder.piece_chars = draw.choice([2, 8, 64])


def test_words_stay_known_between_tasks_and_when_memory_is_full(definition, monkeypatch):
    encoder = bpe.shared_encoder(definition)
    assert bpe.shared_encoder(str(definition)) is encoder
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 20_000)
    encoder = bpe.TextEncoder(definition)
    for i in range(40):
        text = "the Stone " + " ".join(f"w{chr(97 + i % 26)}rd é{i}x, {i * k}" for k in range(20))
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert "the" in encoder.words and len(encoder.words) < 200


def test_encoding_keeps_every_row(spark, definition):
    tokenizer = bpe.load_tokenizer(definition)
    found = bpe.encode_documents(docs(spark, ODD), definition, piece_chars=1000).collect()
    texts = {i: t or "" for i, t in ODD}
    assert len(found) == len(ODD)
    for row in found:
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_stored_ids_come_back_in_order(spark, definition, tmp_path):
    folder = str(tmp_path / "store")
    token_store.write_token_store(docs(spark, ODD), definition, folder)
    found = token_store.read_token_store(spark, folder).orderBy("start").collect()
    tokenizer = bpe.load_tokenizer(definition)
    at = 0
    for row, (doc_id, text) in zip(found, sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (row["doc_id"], row["start"]) == (doc_id, at)
        assert hashlib.md5(row["ids"]).digest() == hashlib.md5(np.array(ids, "<u4").tobytes()).digest()
        at += len(ids)
    some = token_store.read_token_store(spark, folder, [4, 6, 99]).collect()
    assert sorted(r["doc_id"] for r in some) == [4, 6, 6]


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.arange(-500, 5000, dtype=np.int64)
    hashes = token_store.key_hashes(keys, np.zeros(len(keys), dtype=np.int64), 1)
    slots = token_store.PerfectHash.build(hashes).slots(hashes)
    assert sorted(slots) == list(range(len(keys)))


def test_licenses(spark):
    rows = [
        *ODD,
        (10, "Intro\nReleased under the MIT License."),
        (11, "CC BY-NC, cc by nc\nand the Apache License, Version 2.0"),
        (12, "This work is licensed under the GNU General Public License, version 3."),
        (13, "under the summit license"),
    ]
    found = license_scan.scan_licenses(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: tuple(r)[1:] for r in found}
    assert by_id[1] == by_id[2] == by_id[3] == (0, 0, None, None, "", "", 0.0)
    assert by_id[5][0] == 30_000
    assert by_id[10] == (6, 1, 2, 2, "mit", "mit", 1.0)
    assert by_id[11] == (13, 3, 0, 8, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0)
    assert by_id[12] == (12, 0, None, None, "", "gpl-3", 1.0)
    assert by_id[13][4:] == ("", "", 0.0)
    assert license_scan.scan_licenses(docs(spark, ODD).limit(0)).count() == 0


def test_leaks_with_changed_slots(spark):
    item = "If Alice buys 5 apples and Bob buys 7 apples how many apples do Alice and Bob have now?"
    rows = [
        *ODD,
        (10, "Some words before. " + item),
        (11, "Well if Tom buys 9 apples and Eve buys 12 apples how many apples do Tom and Eve have now?"),
        (12, "If Tom buys 9 apples and Eve buys 12 apples how many apples do Kim and Lou have now?"),
        (14, item.upper().replace("HAVE NOW", "ÉTAIT") + " " + item.replace("have now", "était").lower()),
        (13, "If apples fall now, how many do Alice and Bob have?"),
    ]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id bigint, text string")
    found = decontamination.find_leaks(docs(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found} == {(10, 1, False), (11, 1, True), (14, 1, False)}
    assert decontamination.find_leaks(docs(spark, rows), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs(spark, rows).limit(0), benchmark).count() == 0


def test_leaks_with_words_added_or_split(spark):
    item = "the old baker near the harbour in Paris sold about 500 loaves of bread to every sailor who came by"
    rows = [
        (1, item.replace("500", "1,000")),
        (2, item.replace("500", "1.5").replace("Paris", "New York")),
        (3, "so " + item.replace("sold", "always sold")),
        (4, item.replace("in Paris sold about 500 loaves of bread", "was often out and had nothing to give")),
    ]
    found = decontamination.find_leaks(docs(spark, rows), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {(r["doc_id"], r["changed"], r["first_word"]) for r in found.collect()} == {(1, True, 0), (2, True, 0), (3, False, 1)}


def test_leaks_in_other_case(spark):
    item = "we saw how Anna met Boris near Calais while Dora and Emil left for Fulda with Greta today"
    rows = [(1, item.lower()), (2, item.upper()), (3, "Yes, " + item), (4, item.lower().replace(" met ", " left ").replace("near", "by").replace("and", "or"))]
    found = decontamination.find_leaks(docs(spark, rows), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {(r["doc_id"], r["covered"], r["changed"]) for r in found.collect()} == {(i, 1.0, False) for i in (1, 2, 3)}


def test_leaks_of_items_without_a_window(spark):
    items = [(1, "What is 347 + 589 - 112?"), (2, "Name three primes"), (3, "12 13 14 15 16 17 18"), (4, "..."), (5, None)]
    rows = [
        *ODD,
        (10, "Asked: what is 347 + 589 - 112? Then: name three primes. Name three primes!"),
        (11, "What is 347 + 589 - 113? Name three large primes"),
        (12, "11 12 13 14 15 16 17 18 19"),
        (13, "12 13 14 15 16 17 19"),
    ]
    found = decontamination.find_leaks(docs(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == {(10, 1, 1.0, False, 1), (10, 2, 1.0, False, 7), (12, 3, 1.0, False, 1)}


def test_wrapped_licenses(spark):
    long = [(label, text) for label, text in license_scan.NOTICES if len(text) > 100]
    rows = [(i, "Some code\n\n" + textwrap.fill(text, 72, initial_indent=" * ", subsequent_indent=" * ") + "\n\nint x;") for i, (_, text) in enumerate(long)]
    rows += [
        (10, "licensed under\nCC BY-NC\n4.0"),
        (11, "\n".join(f"{word} and some other words" for word in long[0][1].split())),
        (12, "\n".join(text for _, text in long)),
    ]
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in license_scan.scan_licenses(docs(spark, rows)).collect()}
    assert len(long) == 3
    assert found == {i: (label, 1.0) for i, (label, _) in enumerate(long)} | {10: ("cc-by-nc", 1.0), 11: ("", 0.0), 12: ("bsd,gpl-3,mit", 1.0)}
