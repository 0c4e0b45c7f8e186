"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

from corpus_pipeline import STAGES, drop_exact_duplicates, drop_near_duplicates, keep_known_languages, mask_personal_data

DOCS = "doc_id long, text string, lang string, n_chars long"


def test_language_stage_drops_texts_unlike_any_language(spark):
    # Invented sentences in two languages, and random letters as corrupted text.
    words = {"en": "the of and that with this from have which their".split(), "de": "der die und nicht mit eine für auch über nach".split()}
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices(words[lang], k=60)), lang, 0) for n in range(400) for lang in [("en", "de")[n % 2]]]
    noise = [(n, " ".join("".join(rng.choices("qxzjkvwyþ", k=6)) for _ in range(60)), None, 0) for n in range(400, 420)]
    docs = spark.createDataFrame([*rows, *noise, (500, None, "en", 0), (501, "12 !", None, 0)], DOCS)
    kept = {row["doc_id"] for row in keep_known_languages(spark, docs, "").collect()}
    assert kept >= set(range(400))
    assert len(kept) < 405


def test_language_stage_without_labels_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "some text", None, 9), (2, "12 !", None, 4), (3, None, None, 0), (4, "漢字", None, 2)], DOCS)
    assert {row["doc_id"] for row in keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_rows_that_repeat_an_id_are_handled_each(spark):
    # Made-up texts and addresses.
    rows = [(1, "same text"), (1, "same text"), (2, "same text"), (1, "another text"), (3, "a@b.example writes"), (3, "write to c@d.example")]
    docs = spark.createDataFrame([(n, text, "en", len(text)) for n, text in rows], DOCS)
    kept = [(2, "same text"), (1, "another text"), *rows[4:]]
    for stage in (drop_exact_duplicates, drop_near_duplicates):
        found = [(row["doc_id"], row["text"]) for row in stage(spark, docs, "").collect()]
        assert sorted(text for _, text in found) == sorted(text for _, text in kept)
    masked = [(row["doc_id"], row["text"]) for row in mask_personal_data(spark, docs, "").collect()]
    assert sorted(masked) == sorted([*rows[:4], (3, "[email] writes"), (3, "write to [email]")])


def test_stages_take_empty_tables_and_clashing_names(spark):
    rows = [(1, "same text", "en", 9, 7, "x"), (2, "same text", "en", 9, 8, "y"), (3, None, None, 0, 9, None)]
    docs = spark.createDataFrame(rows, f"{DOCS}, row int, `group` string")
    for name, stage in STAGES:
        for table in (docs, docs.limit(0)):
            found = stage(spark, table, "")
            count = found.count()
            assert name == "packing" or found.columns == docs.columns
            assert (count == 0) == (table is not docs), name
    kept = drop_exact_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["row"], r["group"]) for r in kept) == [(2, 8, "y"), (3, 9, None)]


def test_stages_number_rows_of_files_alike(spark, tmp_path):
    docs = spark.createDataFrame([(n % 7, f"text {n % 5}", "en", 6) for n in range(60)], DOCS)
    docs.repartition(4).write.parquet(f"{tmp_path}/docs")
    kept = drop_exact_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(6, f"text {n}") for n in range(5)]
