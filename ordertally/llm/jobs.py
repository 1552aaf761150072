"""One job per corpus operator: reads its table from a data folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import byte_pairs, decontamination, embeddings, jaccard_join, pieces, secrets, sharding, substrings, toxicity, urls, warc
from ordertally.sources.tables import read_table

#: Folder of tokenizer models, the model that encodes documents as pieces, and the ranks that encode them as byte pairs.
TOKENIZER_DIR, MODEL, RANKS = "TOKENIZER_DIR", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"


def model_file() -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], MODEL)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list what they hold."""
    return warc.archive_report(read_table(spark, data_dir, "pages"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by at least 90 percent."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 13-word spans of benchmark items."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and what was cut out."""
    return substrings.remove_repeats(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 equal shards."""
    return sharding.shard_plan(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, checked to decode to the same text."""
    return pieces.encode_pieces(read_table(spark, data_dir, "documents"), model_file())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text that they decode to."""
    ranks = os.path.join(os.environ[TOKENIZER_DIR], RANKS)
    return byte_pairs.token_digests(byte_pairs.encode_text(read_table(spark, data_dir, "documents"), ranks), ranks)
