"""Jobs over a folder of text tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.llm import (bpe, exact, language, licences, mixing, ngram_scores, pages, phrases, quality, simhash,
                          spelling, token_counts, topk)
from boxwatch.llm.common import read

TOKEN_LIMIT = 1024


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    return read(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for a corpus like the good labelled ones, and whether it is kept."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return quality.resample(documents, good_labels(spark, folder), columns=["doc_id"])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's mean log score under the corpus's own n-gram counts."""
    return ngram_scores.score(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return (simhash.near_duplicates(read(spark, folder, "documents"))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix(read(spark, folder, "documents")).drop("source")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.find_licences(read(spark, folder, "documents"), licences.notices(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    source = read(spark, folder, "pages").select("page_id", "url", "html")
    return pages.extract(source).withColumn("n_chars", F.char_length("text").cast("bigint"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact.duplicate_groups(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_digests(documents, vocabulary_file())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = topk.integer_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors, vectors.where("id % 50 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(documents, vocabulary_file())
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents, by a checksum of their id, teach nothing."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(documents.where("not held_out"))
    return language.identify(documents.drop("lang"), model)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return phrases.collocations(read(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word of the documents with its likely right spelling."""
    return spelling.spelling_variants(read(spark, folder, "documents"))
