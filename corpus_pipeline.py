"""From raw documents to an encoded training set.

Each stage reads what the one before it wrote: low-quality and toxic documents
go, then exact copies, then near copies; sources are mixed to their weights; the
result is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxwatch.llm import bpe, exact, jobs, mixing, quality, simhash
from boxwatch.llm.common import read, written


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    scored = quality.resample(docs, jobs.good_labels(spark, sf_dir))
    return scored.where("kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of sources below their target repeat."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode(docs, jobs.vocabulary_file())


STAGES = [
    ("quality", keep_quality),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training set of the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
