"""Queries that apply the operators to whole tables; each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlink.llm.collocations import collocations
from docketlink.llm.divergence import source_divergence
from docketlink.llm.fingerprints import compare_edits
from docketlink.llm.main_text import extract_main_text
from docketlink.llm.mixture import mix_documents
from docketlink.llm.near_dedup import near_duplicates
from docketlink.llm.packing import pack_documents
from docketlink.llm.quality_rules import quality_report
from docketlink.llm.repeats import remove_repeats
from docketlink.llm.shards import shard_documents
from docketlink.llm.token_files import read_token_files, write_token_files
from docketlink.llm.toxicity import score_toxicity
from docketlink.llm.url_rules import judge_urls
from docketlink.sources.sinks import shared_work_dir

#: From this score on a document is called toxic.
TOXIC_FROM = 0.3
#: Hosts and paths that are kept out of the corpus, and those let in all the same.
URL_RULES = """SELECT * FROM VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS rules(host, path, verdict)"""


def tokenizer_file(name: str) -> str:
    """A public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without menus, adverts and other surroundings."""
    return extract_main_text(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return mix_documents(_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, root, "documents"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_report(_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and an edited copy, and how alike they are."""
    return compare_edits(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence, and the place in it, of each piece of each document."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as bit-packed token files, read them back and sum up each document's ids."""
    folder = shared_work_dir(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2, vocabulary=50_257)
    n_tokens = F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens")
    return read_token_files(spark, folder).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores, learned without the quarter of the labels that is held out to judge them."""
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, root, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    scores = score_toxicity(_table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, and its shard if one more is appended."""
    return shard_documents(_table(spark, root, "documents"))


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that the corpus repeats."""
    found = remove_repeats(_table(spark, root, "documents"))
    n_removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed")
    return found.select("doc_id", "n_bytes", n_removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_words(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words set each apart."""
    return source_divergence(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules let each page in, and the rule that decides."""
    return judge_urls(_table(spark, root, "pages"), spark.sql(URL_RULES))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that each language binds most closely."""
    return collocations(_table(spark, root, "documents"))
