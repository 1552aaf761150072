"""Stages of the corpus pipeline on rows whose keys repeat or are missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_with_repeated_or_missing_keys_are_dropped_one_by_one(spark, scratch):
    long = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    spark.createDataFrame([(1, long[3])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(5, long[0]), (5, long[1]), (3, long[0] + " end"), (7, long[1] + " end"), (2, long[2]), (2, long[2]), (None, long[2]),
            (None, long[3]), (2, long[3] + " end"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[i] for i in (1, 2, 4, 8, 9, 10)]))
    clean = corpus_pipeline.without_benchmark(spark, docs, scratch)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [rows[i] for i in (0, 1, 2, 3, 4, 5, 6, 9, 10)]))


@pytest.mark.parametrize("stage", [stage for name, stage in corpus_pipeline.STAGES[:-1]])
def test_extra_columns_come_back_unchanged(spark, scratch, stage):
    text = " ".join(f"w{i}" for i in range(60))
    spark.createDataFrame([(1, " ".join(f"b{i}" for i in range(60)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    extra = ["row", "_row", "_bit", "_bits", "_word", "score", "id"]
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "alone"), (4, None)], "doc_id long, text string") \
        .withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in extra})
    kept = stage(spark, docs, scratch)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in docs.collect()}
    found = kept.collect()
    assert {3, 4} <= {r.doc_id for r in found} and all(r == rows[r.doc_id] for r in found)
