"""From raw documents to packed training sequences, one written table per stage.

Bad texts go first, then near-copies, then passages that the rest repeats; what is
left is mixed to the source weights and packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketlink.llm.mixture import take_mix
from docketlink.llm.near_dedup import drop_near_duplicates
from docketlink.llm.packing import pack_documents
from docketlink.llm.quality_rules import keep_good
from docketlink.llm.queries import tokenizer_file
from docketlink.llm.repeats import without_repeats
from docketlink.sources.sinks import shared_work_dir, write_and_reload


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def repeat_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long strings that the corpus repeats."""
    return without_repeats(docs)


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training sequence and offset of each piece of each document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality),
    ("near_dedup", near_dedup),
    ("repeat_removal", repeat_removal),
    ("source_mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    folder = shared_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, root), f"{folder}/{name}")
    return docs
