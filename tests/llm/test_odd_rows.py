"""Every operator on null ids and texts, empty and repeated rows, names that clash, and empty tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salescope.llm import (byte_bpe, exact_index, host_reputation, license_notices, main_text, maxent_model, near_duplicates, site_lines,
                           template_leaks, toxic_passages)

LONG = "one two three four five six seven eight nine ten eleven twelve"
# Made up for these tests.
ROWS = [(1, LONG, "a"), (2, None, "b"), (3, "", None), (4, LONG.upper(), "b"), (5, LONG, "c"), (5, LONG, "c"), (None, LONG, "d"),
        (7, "  \t\n ", "d"), (8, LONG + " thirteen", "d"), (9, "word " * 30_000, "a"), (10, "Released under the MIT License.", "a")]
SCHEMA = "doc_id long, text string, site string, key string, component string, bad string, n string"


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in ROWS if request.param == "odd"], SCHEMA)


def by_id(df, column):
    return {r.doc_id: r[column] for r in df.collect()}


def test_exact_duplicates(docs):
    keep = by_id(exact_index.exact_duplicates(docs), "keep_id")
    assert keep in ({}, {1: 1, 2: 2, 3: 2, 4: 4, 5: 1, 7: 7, 8: 8, 9: 9, 10: 10})


def test_near_duplicates(docs):
    group = by_id(near_duplicates.near_duplicates(docs), "component_id")
    assert group in ({}, {1: 1, 2: 2, 3: 3, 4: 1, 5: 1, 7: 7, 8: 1, 9: 9, 10: 10})


def test_byte_bpe_round_trip(docs):
    found = byte_bpe.encode_documents(docs, byte_bpe.read_ranks()).collect()
    texts = {row[0]: row[1] or "" for row in ROWS}
    assert len(found) in (0, len(ROWS))
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] and r.n_tokens * 4 == len(r.token_ids) for r in found)


def test_shared_lines_stay_once(docs):
    found = [r for r in site_lines.remove_shared_lines(docs, "site", min_sites=2).collect()]
    texts = [r.text for r in found if r.doc_id in (1, 5)]
    assert len(found) in (0, len(ROWS)) and sorted(texts) in ([], ["", "", LONG])


def test_language_model(docs):
    scores = maxent_model.score_texts(docs.withColumn("held_out", F.col("doc_id") == 8)).collect()
    assert all(r.score < 0 and r.n_tokens >= r.n_known for r in scores)
    assert {r.doc_id: r.n_tokens for r in scores} in ({}, {1: 13, 2: 1, 3: 1, 4: 13, 5: 13, 7: 1, 8: 14, 9: 30_001, 10: 6})


def test_toxicity(docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    model = toxic_passages.learn(toxic_passages.labelled_texts(docs, labels))
    assert set(by_id(toxic_passages.score_toxicity(docs, model), "score").values()) <= {0.0}


def test_licenses(docs):
    assert by_id(license_notices.find_notices(docs), "license") in ({}, {10: "MIT"})


def test_leaks(docs, spark):
    items = spark.createDataFrame([(1, LONG), (2, None), (None, LONG), (3, "short")], "item_id long, text string")
    assert set(by_id(template_leaks.find_leaks(docs, items), "item_id")) in (set(), {1, 4, 5, 8})
    assert template_leaks.find_leaks(docs, items.limit(0)).collect() == []


def test_pages(docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.concat(F.lit("http://A.example.com/"), "text").alias("url"), F.col("text").alias("html"), F.lit(None).cast("int").alias("bad"))
    assert main_text.extract(pages, main_text.learn_shapes(pages)).count() in (0, len(ROWS) - 1)
    hosts = {r.page_id: r.host for r in host_reputation.judge_urls(pages, [], []).collect()}
    assert not hosts or hosts[1] == "a.example.com" and hosts[2] == ""


def test_pipeline(docs, spark, tmp_path):
    whole = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.col("site").alias("source"), F.length("text").cast("long").alias("n_chars"))
    whole.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select(F.lit(1).alias("item_id"), F.lit(None).cast("string").alias("text")).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} in (set(), {None, 1, 2, 3, 7, 9, 10})
