"""The text operators as jobs: one function of (session, folder of tables) each."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap.llm.byte_pairs import decode_texts, encode_texts
from parcelcap.llm.exact_copies import mark_copies
from parcelcap.llm.line_quality import judge_documents, line_model
from parcelcap.llm.near_copies import near_copy_groups
from parcelcap.llm.packing import pack_documents
from parcelcap.llm.page_text import extract_text, tag_costs
from parcelcap.llm.piece_counts import count_pieces
from parcelcap.llm.private_data import KINDS, private_spans, spans_text
from parcelcap.llm.ranked_search import search
from parcelcap.llm.repeated_bytes import remove_repeated_bytes
from parcelcap.llm.repeated_passages import remove_repeated_passages
from parcelcap.llm.secret_scan import findings, scan, secrets_text
from parcelcap.session import job_folder


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return mark_copies(_table(spark, source, "documents"))


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_copy_groups(_table(spark, source, "documents"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    documents = _table(spark, source, "documents")
    return judge_documents(documents, line_model(documents, _table(spark, source, "labels")))


def _counts(spans: str, kinds: Mapping[str, object]) -> list[Column]:
    """Number of spans of each kind, as n_<name>."""
    found = F.transform(spans, lambda span: span["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{name}") for name, kind in kinds.items()]


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data found in every document: counts by kind, and all spans."""
    found = private_spans(_table(spark, source, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), *_counts("known", {name: kind for kind, name in enumerate(KINDS)}),
        F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without byte strings that occur twice."""
    left = remove_repeated_bytes(_table(spark, source, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    left = remove_repeated_passages(_table(spark, source, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    back = decode_texts(encode_texts(_table(spark, source, "documents"), tokenizer), tokenizer)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source, "pages")
    return extract_text(pages, tag_costs(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_search(spark: SparkSession, source: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents, items = (_table(spark, source, name) for name in ("documents", "benchmark"))
    found = search(documents.select("doc_id", "text"), items.select("item_id", "text"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def leaked_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every document, from a ledger that is kept for the source: later runs read new texts only."""
    documents, ledger = _table(spark, source, "documents").select("doc_id", "text"), job_folder(spark, "secret_ledger", source)
    scan(documents, ledger)
    kinds = ("assign", "access", "hex")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return findings(documents, ledger).select(
        "doc_id", *_counts("secrets", {kind: kind for kind in kinds}), F.sha2(secrets_text(plain), 256).alias("base_sha256"), secrets_text(F.col("secrets")).alias("spans")
    )
