"""The corpus operators applied to whole tables, one function a job.

Each takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (byte_bpe, exact_index, host_reputation, license_notices, main_text, maxent_model, near_duplicates, site_lines,
                           template_leaks, toxic_passages, vector_codes, web_archives, whitening)
from salescope.llm.common import read_table, stored
from salescope.session import run_dir

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
# Symbols that follow a word in noisy pages, and the share of such words that makes a page bad.
NOISE = r"[\p{L}.,](?:!!|%%%|###|\*\*\*|\$\$\$|&amp;&amp;)"
NOISY_WORDS = 0.3
# The share of a page's words that are unwanted ones from which on the page is bad.
UNWANTED_WORDS = 0.02


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes decoded from them."""
    coded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), byte_bpe.read_ranks())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document and whether the document stays."""
    return exact_index.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxic_passages.learn(toxic_passages.labelled_texts(docs, labels.where(~held_out)))
    return toxic_passages.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxic_passages.TOXIC).cast("int").alias("predicted"), "passages")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by its host's reputation.

    Reputation counts as bad the pages whose host or path names unwanted content
    (adult, gambling, pill shops, spam, ad trackers), whose html is full of such
    words, or whose words mostly end in runs of symbols.
    """
    words = F.regexp_count("html", F.lit(" "))
    bad = (host_reputation.names_unwanted(host_reputation.host_of(F.col("url")), host_reputation.path_of(F.col("url")))
           | F.coalesce((F.regexp_count("html", F.lit(host_reputation.UNWANTED)) > UNWANTED_WORDS * words)
                        | (F.regexp_count("html", F.lit(NOISE)) > NOISY_WORDS * words), F.lit(False)))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", bad.cast("int").alias("bad"))
    return host_reputation.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that many sources share and without repeated passages."""
    docs = read_table(spark, data_dir, "documents").where("doc_id is not null").select("doc_id", "text", "source")
    return site_lines.remove_shared_lines(docs, "source").select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers or names."""
    return template_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document and whether the document stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract(pages, main_text.learn_shapes(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def license_notices_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names in a notice."""
    return license_notices.find_notices(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model learnt from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return maxent_model.score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a WARC archive of all pages holds for each of them, read back from the archive."""
    path = run_dir(spark, "web_archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages"), path)
    return web_archives.payload_facts(web_archives.read_archives(spark, path))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of each embedding and its error, also summed by label, with a digest of the codebooks."""
    coded, codebooks = vector_codes.code_vectors(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector_codes/coded")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of each embedding, uncorrelated and of variance 1; one row for each of them."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.learn_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist()))
    rows = whitening.whiten(vectors, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
