"""Exact deduplication that shuffles only possibly repeated texts.

The first pass hashes every text into a blocked Bloom filter and keeps the
bits that were hit more than once. The second pass looks every text up in
that filter: a text with an unrepeated bit is unique and passes straight
through; only the others are shuffled, by their SHA-256, to be compared. A
false hit costs one shuffled row and changes no result.

Null texts count as empty. Of equal texts the row with the largest identifier
stays; a null identifier loses to any other. Rows that repeat both identifier
and text are one document: ``mark_copies`` shows the same decision on each,
``drop_copies`` returns one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcap.llm.tables import saved, text_or_empty

#: Bits of one filter block, the size of Spark's bitmap functions.
BLOCK_BITS = 32768
BITS_PER_ROW = 32
#: Largest filter: 16,384 blocks of 4 KB, so at most 64 MB are broadcast.
#: Beyond about 17 million rows the filter fills up and lets more rows shuffle.
MOST_BLOCKS = 1 << 14


def _bits(hashed: Column) -> list[Column]:
    """Three places of a hash within its block."""
    return [F.shiftrightunsigned(hashed, shift).bitwiseAND(BLOCK_BITS - 1) for shift in (18, 33, 48)]


def _is_set(bitmap: Column, place: Column) -> Column:
    byte = F.substring(bitmap, (place / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1


def repeated_bits(hashes: DataFrame, blocks: int) -> DataFrame:
    """(block, bitmap) of the filter bits hit by more than one row of ``hashed``."""
    hits = hashes.select(
        F.pmod("hashed", F.lit(blocks)).alias("block"),
        F.explode(F.array_distinct(F.array(*_bits(F.col("hashed"))))).alias("place"),
    )
    repeated = hits.groupBy("block", "place").count().where("count > 1")
    return repeated.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bitmap"))


def _split(documents: DataFrame, text_column: str, row: Column) -> tuple[DataFrame, DataFrame]:
    """(unique rows, possibly repeated rows), each as (row, text_sha256)."""
    text = text_or_empty(documents, text_column)
    rows = documents.count()
    blocks = min(MOST_BLOCKS, max(1, -(-rows * BITS_PER_ROW // BLOCK_BITS)))
    bitmaps = repeated_bits(documents.select(F.xxhash64(text).alias("hashed")), blocks)
    looked_up = documents.select(
        row.alias("row"), text.alias("content"), F.xxhash64(text).alias("hashed"),
    ).withColumn("block", F.pmod("hashed", F.lit(blocks))).join(F.broadcast(bitmaps), "block", "left")
    possible = F.coalesce(F.col("bitmap").isNotNull(), F.lit(False))
    for place in _bits(F.col("hashed")):
        possible = possible & F.coalesce(_is_set(F.col("bitmap"), place), F.lit(False))
    shown = [F.col("row"), F.sha2("content", 256).alias("text_sha256")]
    return looked_up.where(~possible).select(*shown), looked_up.where(possible).select(*shown)


def mark_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its group's size, the row that stays, and the text's SHA-256."""
    unique, repeated = _split(documents, text_column, documents[id_column])
    groups = repeated.groupBy("text_sha256").agg(
        F.max("row").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Saved, so that the join deals both sides anew and Spark can split a hot text.
    groups = saved(groups, "text-groups")
    compared = repeated.join(groups, "text_sha256")
    alone = unique.withColumns({"keep_id": F.col("row"), "group_size": F.lit(1).cast("long")})
    return compared.unionByName(alone).select(
        F.col("row").alias(id_column),
        "keep_id",
        "group_size",
        F.col("row").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row for each distinct text, all columns unchanged.

    Copies collapse before the shuffle, so a text that fills a third of the
    table reaches its task as one row from each map task.
    """
    whole = F.struct(*(documents[name] for name in documents.columns))
    unique, repeated = _split(documents, text_column, whole)
    order = F.struct(F.col("row")[id_column].isNotNull(), F.col("row")[id_column])
    kept = repeated.groupBy("text_sha256").agg(F.max_by("row", order).alias("row"))
    return unique.select("row.*").unionByName(kept.select("row.*"))
