"""Removed passages against a search for every repeated string."""

from __future__ import annotations

import os
import random

import numpy as np

from ordertally.llm import substrings


def repeated_bytes(texts: dict[int, bytes], least: int) -> dict[int, np.ndarray]:
    """Which bytes of each text lie in a string of ``least`` bytes that an earlier place has."""
    seen, out = set(), {}
    for key in sorted(texts):
        text, hit = texts[key], np.zeros(len(texts[key]), dtype=bool)
        for i in range(len(text) - least + 1):
            part = text[i:i + least]
            if part in seen:
                hit[i:i + least] = True
            seen.add(part)
        out[key] = hit
    return out


def found_and_wrong(spark, texts: dict[int, str], least: int = substrings.LEAST_PASSAGE) -> tuple[float, int]:
    """The share of all repeated bytes that goes, and how many other bytes go."""
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    plain = repeated_bytes({k: t.encode() for k, t in texts.items()}, least)
    right = wrong = 0
    for row in substrings.remove_repeats(docs, least_bytes=least).collect():
        cut = np.zeros(len(plain[row.doc_id]), dtype=bool)
        for p in row.passages or ():
            cut[p.start:p.end] = True
        assert row.text.encode() == np.frombuffer(texts[row.doc_id].encode(), np.uint8)[~cut].tobytes()
        right, wrong = right + (cut & plain[row.doc_id]).sum(), wrong + (cut & ~plain[row.doc_id]).sum()
    return right / sum(hit.sum() for hit in plain.values()), wrong


def test_nearly_all_repeated_bytes_of_the_documents_go(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").where("text is not null").collect()
    share, wrong = found_and_wrong(spark, dict(map(tuple, rows)))
    assert share > 0.988 and wrong == 0


def test_insertions_and_long_runs_do_not_hide_a_passage(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    shared, texts = text(300), {}
    for i in range(12):
        cut = rng.randrange(600, 1000)
        texts[i] = text(i) + shared[:cut] + text(3) + shared[cut:] + text(5)
    texts[12], texts[13] = text(4) + "=" * 900 + text(4), text(7) + "=" * 700 + text(9)
    share, wrong = found_and_wrong(spark, texts)
    assert share > 0.95 and wrong == 0


def test_chunks_follow_the_content():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 123, 20_000).astype(np.uint8)
    moved = np.concatenate([data[:5000], np.frombuffer(b"put in", np.uint8), data[5000:]])
    digests = [set(substrings.chunks(x, np.array([0, len(x)]), 120)[2].tolist()) for x in (data, moved)]
    assert len(digests[0]) > 500 and len(digests[0] - digests[1]) < 5
    starts, sizes, _ = substrings.chunks(data, np.array([0, 50, 20_000]), 120)
    assert starts[0] == 50 and (np.diff(starts) <= sizes[:-1]).all() and starts[-1] + sizes[-1] == 20_000
