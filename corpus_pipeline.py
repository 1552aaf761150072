"""Prepare a document collection for training: filter, de-duplicate, decontaminate, redact and encode.

Each stage takes what the one before kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import decontamination, jaccard_join, jobs, pieces, secrets, toxicity
from ordertally.llm.components import numbered, saved
from ordertally.llm.keys import without_keys
from ordertally.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not judged toxic by a model learnt from the ``labels`` of these documents."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, labels))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by at least 80 percent: that with the smallest doc_id.

    Rows are told apart by number, since a doc_id may repeat or be NULL; NULL counts as the largest.
    """
    rows, row = numbered(docs)
    texts = rows.select(F.col(row).alias("row"), "doc_id", "text")
    groups = saved(jaccard_join.similar_groups(texts, words=5, percent=80, key_col="row", part=3), "groups")
    first = groups.join(texts.select("row", "doc_id"), "row").groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select(F.col("first.row"))
    copies = groups.join(first, "row", "left_anti").select(F.col("row").alias(row))
    return without_keys(rows, saved(copies, "near-copies"), row).drop(row)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less than a twentieth of whose words repeat passages of ``benchmark``."""
    rows, row = numbered(docs)
    texts = rows.select(F.col(row).alias("row"), "text")
    found = decontamination.benchmark_overlap(texts, read_table(spark, data_dir, "benchmark"), key_col="row")
    bad = found.where(decontamination.is_contaminated(F.size("hit_words"), F.col("n_words"))).select(F.col("row").alias(row))
    return without_keys(rows, saved(bad, "contaminated"), row).drop(row)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return pieces.encode_pieces(docs, jobs.model_file())


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each keeps to the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
