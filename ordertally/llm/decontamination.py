"""Find benchmark passages in documents by winnowed fingerprints.

Of every ``WINDOW`` consecutive k-gram hashes the smallest is a fingerprint.  A
document and a benchmark item that share ``span`` words pick the same
fingerprint inside them, so no shared span of that length is missed.  Each
fingerprint that meets one of the benchmark's is extended word by word to both
sides, and counts if the run reaches ``span`` words.

The benchmark is read in blocks of bounded size, each sent to the tasks once,
so documents are scanned where they lie and never shuffled.  With several
blocks, the documents are numbered first, and what the blocks find is merged by
that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import numbered
from ordertally.llm.tasks import gives_back_memory
from ordertally.llm.textops import ALPHANUMERIC, grams, valid_grams, words_of

#: Text of the benchmark that tasks hold at once.
BLOCK_BYTES = 16 << 20
#: Fingerprint hits that are extended at once.
HITS_AT_ONCE = 1 << 16

HIT_SCHEMA = "n_words long, hit_words array<int>, item_ids array<long>"


class Level(NamedTuple):
    """Fingerprints for shared spans of ``span`` words: k-grams of ``gram`` words, one from each ``window``."""

    span: int
    gram: int
    window: int
    prints: np.ndarray
    places: np.ndarray


class Index(NamedTuple):
    """Words of a benchmark block with their items' bounds, and its fingerprints by span."""

    hashes: np.ndarray
    item_of: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    item_ids: np.ndarray
    levels: list[Level]


def winnow(hashes: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the rightmost smallest k-gram hash of each window within a row."""
    full = valid_grams(offsets, gram + window - 1)
    if not len(full):
        return full, np.empty(0, dtype=np.uint64)
    values = grams(hashes, gram)
    best = full + window - 1
    for back in range(window - 2, -1, -1):
        best = np.where(values[full + back] < values[best], full + back, best)
    picked = np.unique(best)
    return picked, values[picked]


def build_index(item_ids: list[int], texts: pa.Array, span: int, gram: int) -> Index:
    parts = list(words_of(texts, ALPHANUMERIC))
    hashes = np.concatenate([p.hashes for p in parts]) if parts else np.empty(0, dtype=np.uint64)
    counts = np.concatenate([np.diff(p.offsets) for p in parts]) if parts else np.empty(0, dtype=np.int64)
    offsets = np.append(0, np.cumsum(counts))
    levels = []
    for n in sorted({min(int(c), span) for c in counts if c}):
        chosen = counts >= span if n == span else counts == n
        k, window = (gram, span - gram + 1) if n == span else (n, 1)
        places, prints = winnow(hashes, offsets, k, window)
        keep = np.repeat(chosen, counts)[places]
        order = np.argsort(prints[keep], kind="stable")
        levels.append(Level(n, k, window, prints[keep][order], places[keep][order]))
    item_of = np.repeat(np.arange(len(counts)), counts)
    return Index(hashes, item_of, offsets[:-1][item_of], offsets[1:][item_of], np.asarray(item_ids), levels)


def extended(words: np.ndarray, begin: np.ndarray, end: np.ndarray, at: np.ndarray, index: Index, place: np.ndarray,
             level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Equal words before and after each pair of fingerprints, as far as one span reaches."""
    def run(step: int, first: int) -> np.ndarray:
        length, alive = np.zeros(len(at), dtype=np.int64), np.ones(len(at), dtype=bool)
        for i in range(level.span - level.gram):
            a, b = at + first + step * i, place + first + step * i
            alive &= (a >= begin) & (a < end) & (b >= index.begin[place]) & (b < index.end[place])
            alive[alive] = words[a[alive]] == index.hashes[b[alive]]
            length += alive
        return length

    return run(-1, -1), run(1, level.gram)


def find_spans(hashes: np.ndarray, offsets: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of the rows are in a shared span, and (row, item) of each shared span."""
    hit = np.zeros(len(hashes) + 1, dtype=np.int64)
    row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = []
    for level in index.levels:
        at, prints = winnow(hashes, offsets, level.gram, level.window)
        low = np.searchsorted(level.prints, prints, side="left")
        many = np.searchsorted(level.prints, prints, side="right") - low
        at, low, many = at[many > 0], low[many > 0], many[many > 0]
        upto = np.cumsum(many)
        for first in range(0, int(upto[-1]) if len(upto) else 0, HITS_AT_ONCE):
            pair = np.arange(first, min(first + HITS_AT_ONCE, int(upto[-1])))
            which = np.searchsorted(upto, pair, side="right")
            a, place = at[which], level.places[low[which] + pair - (upto - many)[which]]
            row = row_of[a]
            left, right = extended(hashes, offsets[row], offsets[row + 1], a, index, place, level)
            ok = (left + level.gram + right >= level.span) & (hashes[a] == index.hashes[place])
            np.add.at(hit, (a - left)[ok], 1)
            np.add.at(hit, (a + level.gram + right)[ok], -1)
            found.append(np.unique(np.stack([row[ok], index.item_of[place[ok]]]), axis=1))
    rows, items = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    return np.cumsum(hit[:-1]) > 0, rows, items


def _lists(rows: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """A list column of the values of each row; ``rows`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _matcher(index_of, text_col: str, key_cols: list[str]):
    @gives_back_memory
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_of.value
        for batch in batches:
            keys = batch.select(key_cols)
            for words in words_of(batch.column(text_col), ALPHANUMERIC):
                n = len(words.offsets) - 1
                hit, rows, items = find_spans(words.hashes, words.offsets, index)
                at = np.flatnonzero(hit)
                row = words.rows[at]
                pairs = np.unique(np.stack([rows, index.item_ids[items]]), axis=1) if len(rows) else np.empty((2, 0), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*keys.slice(words.first_row, n).columns, pa.array(np.diff(words.offsets), pa.int64()),
                     _lists(row, at - words.offsets[row], n, pa.int32()), _lists(pairs[0], pairs[1], n, pa.int64())],
                    [*key_cols, "n_words", "hit_words", "item_ids"])
    return match


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 13, gram: int = 7, key_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: n_words, the positions of words in shared spans, and the ids of the items they come from.

    A benchmark item with fewer words than ``span`` counts where it occurs
    whole.  NULL and wordless texts have no words and match nothing; items
    without words or id are left out.  Each row gives one row, also where keys
    repeat or are NULL.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")) \
        .where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    narrow = docs.select(F.col(key_col), F.col(text_col).alias("text" if key_col != "text" else "body"))
    text = narrow.columns[1]
    kind = narrow.schema[key_col].dataType.simpleString()
    schema = f"`{key_col}` {kind}, {HIT_SCHEMA}"
    keys = [key_col]
    if blocks > 1:
        narrow, row = numbered(narrow)
        keys, schema = [key_col, row], f"`{key_col}` {kind}, {row} long, {HIT_SCHEMA}"
    parts = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        index = build_index(table["item_id"].to_pylist(), table["text"], span, gram)
        parts.append(narrow.mapInArrow(_matcher(spark.sparkContext.broadcast(index), text, keys), schema))
    if blocks == 1:
        return parts[0]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return merged.groupBy(row).agg(F.first(key_col).alias(key_col), F.first("n_words").alias("n_words"), every("hit_words"), every("item_ids")).drop(row)


def is_contaminated(n_hit, n_words, percent: int = 5):
    """Whether at least ``percent`` of a document's words are in shared spans."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found with a digest of their ids, and the verdict."""
    found = benchmark_overlap(docs, benchmark)
    n_hit = F.size("hit_words").cast("long")
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
                        "item_ids")
