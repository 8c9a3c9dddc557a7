"""Stages of the corpus pipeline on rows whose ids repeat or are missing. All texts are made up for the tests."""

import random

import corpus_pipeline

LEAK = "how many stones does the mason need for a wall around the garden of the school"


def test_rows_with_repeated_or_missing_ids_are_judged_by_themselves(spark, tmp_path):
    copy = "seven grey geese walked slowly over the frozen lake before anyone in the village was awake"
    leak = LEAK
    rows = [(7, copy), (7, copy), (None, copy), (3, copy), (7, leak), (None, leak), (9, "a text of its own about nothing else at all")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.keep_one_of_copies(spark, documents, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == sorted([(3, copy), (7, leak), rows[-1]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path))
    assert sorted(clean.collect(), key=str) == sorted(documents.where(documents.text != leak).collect(), key=str)


def test_rows_without_an_id_need_quality_too(spark, tmp_path):
    draw = random.Random(1)
    words = ["river", "stone", "cloud", "winter", "garden", "letter", "window", "summer", "paper", "silver"]
    good = [(i, " ".join(draw.choice(words) + str(draw.randrange(99)) for _ in range(40))) for i in range(100, 200)]
    bad = [(i, " ".join([draw.choice(words) + "&&&"] * 40)) for i in range(200, 300)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad], "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [*good, *bad, (None, good[0][1]), (None, bad[0][1])]
    kept = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*good, (None, good[0][1])], key=str)


def _tables(spark, folder, texts):
    """Documents that hold columns of the names that the stages use themselves, and the tables beside them."""
    schema = "doc_id bigint, text string, lang string, row_key string, Statistics int"
    rows = [(i, t, "en", f"key {i}", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows


def test_every_stage_keeps_all_columns_and_encodes_what_is_left(spark, tmp_path):
    draw = random.Random(4)
    words = ["river", "stone", "cloud", "winter", "garden", "letter", "window", "summer", "paper", "silver"]
    good = [" ".join(draw.choice(words) + str(draw.randrange(999)) for _ in range(30)) for _ in range(30)]
    rows = _tables(spark, str(tmp_path), [*good, good[3], None, "", "12 34", LEAK])
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "row_key", "Statistics"], name
        if name == "language":
            assert sorted(r["doc_id"] for r in docs.collect()) == [*range(31), 34]
    assert sorted(map(tuple, docs.collect())) == rows[:30]
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in encoded) == list(range(30))
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in encoded)
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "ids", "decoded"]
