"""Small text tables for the tests; every text and identifier in them is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll larch marsh notch orchard".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.sample(WORDS, 2)) for _ in range(words))


def table(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Documents (doc_id, text) in several partitions, with columns named like the operators' own."""
    full = [(i, text, f"k{i}", 7) for i, text in rows]
    schema = "doc_id long, text string, `key` string, `length` int"
    return spark.createDataFrame(full, schema).repartition(partitions)


#: Nulls, empty and blank texts, repeated texts, unusual white space and characters.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "a", "one two", "\x00\x1c\x1dtabs\tand\x0bfeeds\x0c", "naïve café ☕ 😀 é",
    "x" * 5000, "  wide　spaces", "<|endoftext|> inside <|endoftext|>", "don't we'll I'm 12 345",
]
