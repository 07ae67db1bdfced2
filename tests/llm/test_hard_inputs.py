"""Inputs that are hard on the text operators: unbroken lines and repeated rows, made up here."""

import time

from pyspark.sql import functions as F

from shoplens.llm import bpe, line_templates, nearest, pseudonyms


def test_an_unbroken_line_takes_time_in_proportion():
    found = pseudonyms.Pseudonyms(b"key")
    blob = "QUJD1" * 200_000
    began = time.monotonic()
    assert found.text(blob + " ann@example.org", None).startswith(blob)
    assert time.monotonic() - began < 20


def test_long_words_are_not_remembered():
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    for letter in "abcdefgh":
        list(codec.encode(letter * 5000))
    assert codec.short_chunk.cache_info().currsize == codec.short_word.cache_info().currsize == 0


def test_without_a_key_pseudonyms_can_not_be_foretold(spark, tmp_path):
    spark.createDataFrame([(1, "write to ann@example.org")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, other = (pseudonyms.private_documents(spark, str(tmp_path)).first()["text"] for _ in range(2))
    assert one != other


def test_a_repeated_document_is_one_document(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank"
    docs = spark.createDataFrame([(1, line + "\nown words")] * 12 + [(2, "other words\n" + line)], "doc_id long, text string")
    short = spark.createDataFrame([(1, "See the site.\nown words")] * 12 + [(2, "other words\nSee the site.")], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in line_templates.without_recurring_lines(docs).collect()}
    assert kept == {1: line + "\nown words", 2: "other words"}
    kept = {r["doc_id"]: r["text"] for r in line_templates.without_recurring_lines(short).collect()}
    assert kept == {1: "See the site.\nown words", 2: "other words\nSee the site."}


def test_a_repeated_query_asks_once(spark):
    rows = [(0, [1.0, 0.5])] * 2 + [(k, [k / 20, 0.1]) for k in range(1, 15)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_by_inner_product(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(k + 1, 14 - k) for k in range(10)]
