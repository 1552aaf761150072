"""Byte-level BPE ids against those of the tiktoken library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ordertally.llm import byte_pairs as bp

RANKS = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
UNITS = ["a", "the", " ", "  ", "\n", "\t", "'", "'re", "r", "e", "1", "é", "日本", "!!", " x", "😀", "tion", "\x1c", "\x85", "<|endoftext|>", "\x00"]


def ranks_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=RANKS)
def codecs(request):
    vocabulary = bp.Vocabulary.from_file(ranks_file(request.param))
    ranks = {token: i for i, token in enumerate(vocabulary.tokens)}
    return bp.BytePairCodec(vocabulary), tiktoken.Encoding("own", pat_str=bp.PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up(rng, most):
    return "".join(rng.choice(UNITS) for _ in range(rng.randrange(most)))


def test_ids_equal_the_library_and_decode_to_the_text(codecs, monkeypatch):
    codec, library = codecs
    rng = random.Random(2)
    texts = [made_up(rng, 50) for _ in range(1500)] + ["", "a" * 5000, "ab" * 3000 + "é" * 2000, "\n" * 3000 + "x"]
    for window in (bp.WINDOW, 5):
        monkeypatch.setattr(bp, "WINDOW", window)
        for text in texts:
            ids = codec.encode(text)
            assert ids.tolist() == library.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_edited_texts_keep_the_right_ids(codecs):
    codec, library = codecs
    rng = random.Random(3)
    for _ in range(500):
        text = made_up(rng, 40)
        encoded = bp.EncodedText(codec, text)
        for _ in range(4):
            new, start = made_up(rng, 6), rng.randrange(len(text) + 1)
            end = rng.randrange(start, min(len(text), start + 6) + 1)
            if rng.random() < 0.4:
                encoded.append(new)
                text += new
            else:
                encoded.replace(start, end, new)
                text = text[:start] + new + text[end:]
            assert encoded.text == text and encoded.ids() == library.encode_ordinary(text)


def test_tables_round_trip(spark, monkeypatch):
    monkeypatch.setattr(bp, "BATCH_IDS", 20)
    rows = [(1, "The lamp is lit.", 1), (2, None, 2), (3, "", 3), (3, "é" * 30, 4), (None, "no key", 5), (3, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").coalesce(1)
    path = ranks_file(RANKS[0])
    encoded = bp.encode_text(docs, path)
    assert sorted(map(str, ((r.doc_id, r.text) for r in bp.decode_text(encoded, path).collect()))) == sorted(str((i, t or "")) for i, t, _ in rows)
    found = {r.doc_id: r for r in bp.token_digests(encoded, path).where("doc_id < 3").collect()}
    codec = bp.BytePairCodec(bp.Vocabulary.from_file(path))
    ids = codec.encode(rows[0][1])
    assert tuple(found[1]) == (1, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(rows[0][1].encode()).hexdigest())
    assert found[2].n_tokens == 0 and found[2].ids_sha256 == found[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert bp.token_digests(bp.encode_text(docs.limit(0), path), path).count() == 0
