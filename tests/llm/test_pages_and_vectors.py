"""Archives, URL verdicts, embedding groups and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertally.llm import embeddings, urls, warc
from ordertally.llm.components import components

PAGES = [(1, "http://a.com/x y\n", "<p>é</p>"), (2, None, None), (3, "http://b.com", "<p>é</p>"), (5, "u", ""), (4, "v", "big" * 90_000),
         (5000, "w", "<p>é</p>"), (None, "no key", "text"), (3, "http://b.com", "<p>é</p>")]


def plain_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    files = warc.write_warc(pages, scratch + "/a", file_bytes=300)
    rows = warc.read_warc(spark, scratch + "/a").collect()
    assert sum(f.records for f in files.collect()) == len(rows) == len(PAGES) and files.count() > 3
    first = {plain_digest("<p>é</p>"): 1, plain_digest(""): 2}
    for r in rows:
        refers_to = first.get(r.payload_digest)
        html = next(h for i, _, h in PAGES if i == r.page_id)
        assert (r.payload_digest, r.payload_bytes) == (plain_digest(html), len((html or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if refers_to in (None, r.page_id) else ("revisit", refers_to))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == (html or "").encode()
    warc.write_warc(pages.repartition(5), scratch + "/b", file_bytes=300)
    listed = lambda name: {tuple(r) for r in spark.read.schema(warc.FILE_SCHEMA).json(f"{scratch}/{name}/{warc.MANIFEST}").collect()}
    assert listed("a") == listed("b")


def test_small_payloads_are_not_revisited(spark, scratch):
    pages = spark.createDataFrame(PAGES[:6], "page_id long, url string, html string")
    warc.write_warc(pages, scratch + "/c", least_bytes=1)
    assert {r.page_id for r in warc.read_warc(spark, scratch + "/c").where("record_type = 'revisit'").collect()} == {3, 5000}


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_report(none).count() == 0 and urls.judge_urls(none).count() == 0


def test_url_rules(spark):
    cases = [
        ("http://a.COM/x?y", "a.com", "/x", "com/", "allow"), ("http://a.com", "a.com", "", None, None), ("s://example.com/en/1#b", "example.com", "/en/1", "example.com/en/", "block"),
        ("s://x.www.example.com/en/", "x.www.example.com", "/en/", "www.example.com/en/", "allow"), ("s://a.net/es", "a.net", "/es", None, None),
        ("s://a.net/es/", "a.net", "/es/", "net/es/", "block"), ("s://xnet/fr/", "xnet", "/fr/", None, None), ("mailto:x", "", "", None, None), (None, "", "", None, None),
        ("", "", "", None, None), ("s://É.com/a#/en/", "É.com", "/a", "com/", "allow"), ("s://", "", "", None, None), ("a://b://c.com/", "b:", "//c.com/", None, None)]
    pages = spark.createDataFrame([(i, c[0], 1.0) for i, c in enumerate(cases * 2)], "page_id long, url string, score double")
    rows = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(rows) == len(pages.collect())
    for i, (_, host, path, rule, verdict) in enumerate(cases * 2):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_url_model_tells_unseen_urls_apart(spark):
    """Made-up addresses: what the rules block looks different from what they allow."""
    word = F.element_at(F.array(*map(F.lit, ["news", "docs", "help", "blog"])), (F.col("id") % 4 + 1).cast("int"))
    spam = F.element_at(F.array(*map(F.lit, ["xxwinxx", "qqcasinoqq", "zzpillzz"])), (F.col("id") % 3 + 1).cast("int"))
    ids = spark.range(1500)
    tail = F.concat(F.lit("/"), (F.col("id") * 7919 % 1000).cast("string"))
    good = lambda end: F.concat(F.lit("http://"), word, F.lit(end), word, tail)
    bad = lambda end: F.concat(F.lit("http://"), spam, F.lit(end), spam, tail)
    pages = ids.select("id", good(".com/").alias("url")).union(ids.select(F.col("id") + 10_000, bad(".net/es/"))) \
        .union(ids.select(F.col("id") + 20_000, good(".org/"))).union(ids.select(F.col("id") + 30_000, bad(".org/"))).withColumnRenamed("id", "page_id")
    judged = urls.judge_urls(pages).where("rule is null").collect()
    right = [(r.verdict == "allow") == (r.page_id < 30_000) for r in judged]
    assert len(right) == 3000 and sum(right) / len(right) > 0.9


def test_url_verdicts_run_no_python(spark, sf0001, capsys):
    urls.judge_urls(spark.read.parquet(f"{sf0001}/pages.parquet")).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("block_rows", [embeddings.BLOCK_ROWS, 40])
def test_vector_groups_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 60)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 16))
    rows = [(i, (centres[i % 150] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])).tolist(), int(i % 150 % 2)) for i in range(900)]
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0], [], [1e200] * 16]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [2.0], 1)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:900]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:900]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(900))
    assert all(got[i].n_links <= linked[i].sum() for i in range(900)) and found >= 0.97 * linked.sum() > 1000
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in [*range(1000, 1005), 1006, 1007, 2000])
    assert (got[1005].n_links, got[2001].component_id) == (1, 1005)


def test_vectors_without_any_valid(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, [0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in embeddings.near_duplicate_vectors(rows).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}


def test_pipeline_stages(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    copy = docs.where("doc_id = 3").withColumn("doc_id", F.lit(900_001).cast("long"))
    secret = copy.select(F.lit(900_002).cast("long").alias("doc_id"), F.lit("só o token = invented0 aqui").alias("text"), "lang", "source", "n_chars")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").limit(1).select(F.lit(900_003).cast("long"), "text", F.lit("en"), F.lit("s"), F.lit(1).cast("long"))
    docs, before = docs.union(copy).union(secret).union(item), None
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "stage")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert before is None or ids <= before
        before = ids
        if name == "secret scans":
            assert docs.where("doc_id = 900002").first().text == "só o [SECRET] aqui"
    assert 3 in ids and 900_002 in ids and not ids & {900_001, 900_003} and len(ids) > 800
    assert docs.where("not round_trip").count() == 0


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(501, 560)] + [(900, 900), (None, 3), (4, None)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    least = {n: n for a, b in links if None not in (a, b) and a != b for n in (a, b)}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    got = components(spark.createDataFrame(links, "a long, b long").repartition(7), "a", "b").collect()
    assert sorted((r.node, r.component) for r in got) == sorted(least.items())
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_rows_without_keys_match_a_plain_search(spark, monkeypatch):
    from ordertally.llm import keys
    rows = [(i % 90 if i % 7 else None, f"text {i}") for i in range(300)]
    gone = [3, 3, 40, 88, 500, None]
    want = sorted((r for r in rows if r[0] not in {3, 40, 88, 500}), key=str)
    df = spark.createDataFrame(rows, "doc_id int, text string")
    for bits in (keys.FILTER_BITS, 64):  # few bits: most rows take part in the exact join
        monkeypatch.setattr(keys, "FILTER_BITS", bits)
        got = keys.without_keys(df, spark.createDataFrame([(k,) for k in gone], "doc_id long"), "doc_id")
        assert got.columns == df.columns
        assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert keys.without_keys(df, df.limit(0), "doc_id").count() == 300
