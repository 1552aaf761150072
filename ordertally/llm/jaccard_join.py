"""Link documents whose sets of word shingles are nearly equal, and group what is linked.

Two sets with Jaccard similarity of at least p percent differ in few shingles
for their size.  The universe of shingles is hashed into segments, more of them
than the sets can differ in, so some segments of a linked pair are equal (or,
where a segment may miss one shingle, equal after one deletion).  Documents
that share a segment's content are candidates, and every candidate pair is then
compared exactly.  Nothing is missed and nothing is guessed.

Equal sets are one node from the start, so copies cost nothing further.  Where
sets may differ much, a first look at a part of the universe can leave out those
with too many shingles of their own; they cannot be linked with anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import FOREST, components, forests, in_block_pairs, joined, saved
from ordertally.llm.keys import likely
from ordertally.llm.tasks import gives_back_memory
from ordertally.llm.textops import SPACED, grams, mix, words_of

#: Candidates compared by one task: at most about so many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000
#: A chance match of two segments is worth so many index entries.
MATCH_COST = 40
#: The largest set of a band is so many times the smallest, at least.
BAND_WIDTH = 1.25
#: Each set may leave out segments worth this share of the differences allowed.
SPARE = 0.125


class Band(NamedTuple):
    """Segments of the sets whose smaller partner has ``low`` to ``high`` shingles.

    ``exact`` segments are indexed as they are, ``near`` ones also with each
    shingle left out, so a pair may differ there by one.  Each set may drop
    segments worth ``spare``, those with the fewest shingles: they say least
    about a document and would be shared by chance.
    """

    low: int
    high: int
    exact: int
    near: int
    spare: int


@lru_cache(maxsize=None)
def band_from(low: int, percent: int) -> Band:
    """The band that starts at ``low``, with the cheapest segments that miss no pair.

    A linked pair differs in at most ``differing`` shingles.  An exact segment
    is spoilt by one difference and a near one by two, and each set of the pair
    may drop its own ``spare``, so their sum must exceed ``differing`` by twice that.
    """
    step = percent / (100 - percent)
    high = max(int(np.ceil((low + 1) / step) * step - 1e-9), int(low * BAND_WIDTH))
    differing = high * (100 - percent) // percent
    spare = int(differing * SPARE)
    needed = differing + 1 + 2 * spare

    def cost(near: int) -> float:
        exact = max(0, needed - 2 * near)
        size = low / (exact + near)
        return exact + near * (1 + size) + MATCH_COST * (exact + near) * 2.0 ** -size

    near = min(range((needed + 1) // 2 + 1), key=cost)
    return Band(low, high, max(0, needed - 2 * near), near, spare)


@lru_cache(maxsize=1 << 16)
def bands_of(size: int, percent: int) -> tuple[Band, ...]:
    """Bands in which a set of ``size`` shingles can meet a partner that is as large or smaller, or larger."""
    low, found = -(-percent // (100 - percent)), []
    smallest = -(-size * percent // 100)
    while low <= size:
        band = band_from(low, percent)
        if band.high >= smallest:
            found.append(band)
        low = band.high + 1
    return tuple(found)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: any two linked but unequal sets have one in common."""
    out = []
    for band in bands_of(len(shingles), percent):
        count = band.exact + band.near
        segment = ((shingles >> np.uint64(33)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=count)
        value = mix(shingles[order] + np.uint64(band.low))
        total = np.append(np.uint64(0), np.cumsum(value, dtype=np.uint64))
        ends = np.cumsum(sizes)
        sums = total[ends] - total[ends - sizes]
        salt = np.arange(count, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D) + np.uint64(band.low)
        fewest = np.argsort(sizes, kind="stable")
        kept = np.ones(count, dtype=bool)
        kept[fewest[np.cumsum(1 + (fewest >= band.exact)) <= band.spare]] = False
        out.append(mix(sums[kept] ^ salt[kept]))
        if band.near:
            at = segment[order]
            close = kept[at] & (at >= band.exact)
            out.append(mix((sums[at] - value)[close] ^ salt[at][close]))
    return np.unique(np.concatenate(out)) if out else np.empty(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text; short texts are one shingle, wordless ones none."""
    for part in words_of(texts, SPACED):
        full = grams(part.hashes, words)
        for row, (a, b) in enumerate(zip(part.offsets, part.offsets[1:])):
            if b - a >= words:
                yield part.first_row + row, np.unique(full[a:b - words + 1])
            else:
                yield part.first_row + row, grams(part.hashes[a:b], int(b - a)) if b > a else part.hashes[a:a]


def _node(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    value = mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))
    return int(mix(np.array([value]))[0].astype(np.int64))


def _measure(words: int):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _node(s)) for _, s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], pa.int64())],
                ["id", "n_shingles", "node"])
    return run


def _looked_up(words: int, part: int):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                found, nodes = [], []
                for _, shingles in shingle_sets(batch.column(0).slice(first, 512), words):
                    found.append(shingles[shingles % np.uint64(part) == 0].view(np.int64))
                    nodes.append(np.full(len(found[-1]), _node(shingles) or 0))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))], ["shingle", "node"])
    return run


def may_link(texts: DataFrame, nodes: DataFrame, words: int, percent: int, part: int) -> DataFrame:
    """The rows of ``nodes`` without those whose own shingles already rule out a link.

    Of linked sets, each shares at least ``percent`` of its shingles with the
    other.  One in ``part`` shingles of the universe is looked up.  A set that
    alone has more of them than it may differ in is linked with nothing.
    """
    owners = texts.mapInArrow(_looked_up(words, part), "shingle long, node long") \
        .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = owners.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    return nodes.join(own, "node", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n")).drop("own")


def _entries(words: int, percent: int):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                nodes, entries = [], []
                for _, shingles in shingle_sets(batch.column(0).slice(first, 512), words):
                    entries.append(signatures(shingles, percent).view(np.int64))
                    nodes.append(np.full(len(entries[-1]), _node(shingles) or 0))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries)), pa.array(np.concatenate(nodes))], ["entry", "node"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries in order, a link from each set that shares an entry to the first set that has it."""
    entry, leader = None, None
    for batch in batches:
        entries, nodes = (c.to_numpy() for c in batch.columns)
        if not len(entries):
            continue
        first = np.flatnonzero(np.append(entry is None or entries[0] != entry, entries[1:] != entries[:-1]))
        leaders = np.repeat(nodes[first], np.diff(np.append(first, len(entries)))) if len(first) else nodes[:0]
        leaders = np.append(np.full(len(entries) - len(leaders), leader if leader is not None else 0), leaders)
        entry, leader = entries[-1], leaders[-1]
        tied = np.unique(np.stack([nodes, leaders])[:, nodes != leaders], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(tied[0]), pa.array(tied[1])], ["a", "b"])


def _sets(words: int):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                sets = [s for _, s in shingle_sets(part.column("text"), words)]
                # a repeated key also meets its other texts' nodes
                own = [_node(s) == node for s, node in zip(sets, part.column("node").to_pylist())]
                part, sets = part.filter(pa.array(own)), [s.view(np.int64) for s, mine in zip(sets, own) if mine]
                offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("cluster"), part.column("blocks"),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*sets, np.empty(0, np.int64)]), pa.int64()))],
                    ["node", "cluster", "blocks", "shingles"])
    return run


def linked_roots(flat: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each of some sets, the first set that it is linked to, directly or not, by exact comparison."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    _, token, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen[token] > 1
    number = np.cumsum(seen > 1) - 1
    row, column = np.repeat(np.arange(n), sizes)[shared], number[token[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both, width = np.zeros((n, n), dtype=np.float32), max(64, (8 << 20) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((n, min(width, int(column[-1]) + 1 - first)), dtype=np.float32)
        has[row[a:b], column[a:b] - first] = 1
        both += has @ has.T
    linked = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - both.astype(np.int64))
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        new = np.where(linked, root[None, :], n).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        shingles = group["shingles"].combine_chunks()
        if isinstance(shingles, pa.ChunkedArray):
            shingles = pa.concat_arrays(shingles.chunks)
        nodes = group["node"].to_numpy()
        root = linked_roots(shingles.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(shingles.value_lengths().to_numpy())), percent)
        tied = root != np.arange(len(root))
        return pa.table({"a": nodes[tied], "b": nodes[root[tied]]})
    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, key_col: str = "doc_id", text_col: str = "text",
                   part: int | None = None) -> DataFrame:
    """Per document: n_shingles, and component_id, the smallest key reachable over links.

    Words are runs of anything but ASCII white space, with A-Z read as a-z.  A
    text of fewer words than a shingle is one shingle; a NULL or wordless text
    has none and is linked with nothing.  Keys are integers; rows that repeat a
    key are each returned.

    With ``part``, one in so many shingles is looked up first to leave out sets
    that cannot be linked (see ``may_link``).  The result is the same.  It pays
    where ``percent`` is low, since the index then has over one entry a shingle;
    ``part`` should be below 100 / (100 - percent), or few sets are left out.
    """
    read = docs.select(F.col(key_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = saved(read.mapInArrow(_measure(words), "id long, n_shingles long, node long"), "measures")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id"), F.max("n_shingles").alias("n"))

    if part:
        first = may_link(read.select("text"), nodes, words, percent, part).select(F.col("first_id").alias("id"))
        first = saved(first, "may-link")
        read = saved(likely(read, first, "id").join(first, "id", "left_semi"), "texts")
    entries = read.select("text").mapInArrow(_entries(words, percent), "entry long, node long")
    # one function for both steps: two in a row would take two Python workers a task
    shared = entries.repartition("entry").sortWithinPartitions("entry", "node").mapInArrow(gives_back_memory(lambda batches: forests(_shared(batches))), FOREST)
    clusters = saved(joined(shared), "clusters")

    sized = clusters.join(nodes, "node")
    weight = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    wanted = saved(sized.join(weight, "component").select(
        F.col("first_id").alias("id"), "node", F.col("component").alias("cluster"), "blocks"), "candidates")
    sets = likely(read, wanted, "id").join(wanted, "id")
    dealt = sets.mapInArrow(_sets(words), "node long, cluster long, blocks int, shingles array<long>")
    links = in_block_pairs(dealt, "node").select("node", "cluster", "i", "j", "shingles").groupBy("cluster", "i", "j") \
        .applyInArrow(_compare(percent), "a long, b long")
    tied = components(saved(links, "similar"), "a", "b").join(nodes, "node")
    least = tied.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = tied.join(least, "component").select("node", "component_id")
    alone = nodes.join(member, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(alone, "node", "left").select(
        F.col("id").alias(key_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
