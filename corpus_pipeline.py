"""From crawled documents to training tokens, in stages that each build on what the last one kept.

``run`` applies ``STAGES`` to the documents table. Every stage is written as
Parquet to the shared folder of the cluster, so a lost executor costs no more
than its part of one stage. All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import byte_bpe, near_duplicates, site_lines, template_leaks, toxic_passages
from salescope.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    model = toxic_passages.learn(toxic_passages.labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return docs.where(toxic_passages.toxicity(F.col("text"), model)["score"] < toxic_passages.TOXIC)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many sources share, and long ones that documents repeat, stay in one document only; n_chars follows the text."""
    cut = site_lines.remove_shared_lines(docs, "source")
    return cut.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return docs.join(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items go."""
    leaks = template_leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text bytes decoded from them."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over the whole documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
