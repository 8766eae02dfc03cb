"""From raw documents to packed training sequences, in five saved stages.

Each stage takes the documents its predecessor kept and returns the documents
that go on, with the columns of the documents table; the last one returns the
place of every document piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcap.llm.corpus_jobs import tokenizer_file
from parcelcap.llm.exact_copies import drop_copies
from parcelcap.llm.line_quality import keep_good_documents, line_model
from parcelcap.llm.near_copies import drop_near_copies
from parcelcap.llm.packing import pack_documents
from parcelcap.llm.private_data import mask_private_data
from parcelcap.llm.tables import SAVED, keep_newest, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly content and pass the base rules."""
    return keep_good_documents(docs, line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data masked in their text."""
    return mask_private_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the place of every document piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("private data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is saved before the next.

    What a stage saved on its way is removed once its result is saved, so only the
    last result stays.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), len(SAVED)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        keep_newest(spark, before)
    return docs
