"""A trie of conversations: which share their first turns, and how many tokens sharing saves.

Each conversation is a path of turns from a common root.  Tasks put their
conversations into Z-fast tries of compacted nodes: a node stands for a run of
turns along which no conversation ends or branches off.  Nodes are hashed by the
prefix at their handle, the depth within the run that is divisible by the
largest power of two, so a binary search over such depths finds where a
conversation leaves the trie.  Runs are then expanded to one row per turn, and
Spark merges the rows that different tasks have for the same prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.components import saved

#: Turns of a conversation that are numbered or summed up together.  Longer conversations are worked on in parts.
PART = 256
#: Turns in the tries of a task before they are expanded.
TURNS = 200_000
#: Conversations whose ids are joined to one text before hashing.
IDS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
#: Two longs that stand for a sequence of turns.
KEY = ["key_a", "key_b"]
ABOVE = ["above_a", "above_b"]
SUMS = ["sum_0", "sum_1", "sum_2", "sum_3"]


def running_sums(rows: DataFrame, key: str, part: Column, order: list, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums over the rows of their key, in ``order``, which must follow ``part``.

    A column ``name`` has the sum up to and including the row, and ``all_name``
    that over the whole key.  Parts are summed up first, so no task needs all
    rows of a key.  ``rows`` are read twice.
    """
    dealt = rows.withColumn("_part", part).withColumns({f"_{name}": value for name, value in sums.items()})
    parts = dealt.groupBy(key, "_part").agg(*[F.sum(f"_{name}").alias(f"_all_{name}") for name in sums])
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first("_part"))
    before = parts.select(F.col(key).alias("_key"), F.col("_part").alias("_of"), *[
        x for name in sums for x in ((F.sum(f"_all_{name}").over(earlier) - F.col(f"_all_{name}")).alias(f"_before_{name}"),
                                     F.sum(f"_all_{name}").over(Window.partitionBy(key)).alias(f"all_{name}"))])
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = dealt.join(before, (F.col(key) == F.col("_key")) & F.col("_part").eqNullSafe(F.col("_of")))
    summed = joined.withColumns({name: F.sum(f"_{name}").over(within) + F.col(f"_before_{name}") for name in sums})
    return summed.select(*rows.columns, *sums, *[f"all_{name}" for name in sums])


def ordered_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """conv_id, depth (from 1), role, text and n_turns of each turn, written to a table.

    Turns are in the order of their number, NULL first, ties by role and text.
    A NULL role or text is read as empty.  Rows without a conversation are left out.
    """
    turns = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    numbered = running_sums(turns, "conv_id", F.floor(F.col("turn") / PART), [F.asc_nulls_first("turn"), "role", "text"], {"depth": F.lit(1).cast("long")})
    return saved(numbered.select("conv_id", "depth", "role", "text", F.col("all_depth").alias("n_turns")), "turns")


def _digest(sums: list[str], own: list[str] | None = None) -> list[Column]:
    """Both longs of a key: hashes of the four sums, less the row's own part."""
    parts = [F.col(s) - F.col(o) for s, o in zip(sums, own)] if own else [F.col(s) for s in sums]
    return [F.xxhash64(*parts), F.xxhash64(*reversed(parts))]


def turn_paths(turns: DataFrame) -> DataFrame:
    """conv_id, depth, words, n_turns, the key of the turns up to this one, and that of those above it, written to a table.

    ``turns`` has conv_id, depth, role and text.  A key sums up hashes of each
    turn with its depth, so equal sequences have equal keys in every task.
    """
    a, b = F.xxhash64("depth", "role", "text"), F.xxhash64("text", "depth", "role")
    narrow = saved(turns.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), a.alias("a"), b.alias("b")), "hashed-turns")
    own = [F.col("a").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("a", 32), F.col("b").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("b", 32)]
    summed = running_sums(narrow, "conv_id", F.floor(F.col("depth") / PART), ["depth"], dict(zip(SUMS, own)) | {"n": F.lit(1).cast("long")})
    halves = [f"own_{i}" for i in range(4)]
    keyed = summed.withColumns(dict(zip(halves, own))).select(
        "conv_id", "depth", "words", F.col("all_n").alias("n_turns"), *[c.alias(n) for c, n in zip(_digest(SUMS), KEY)], *[c.alias(n) for c, n in zip(_digest(SUMS, halves), ABOVE)])
    return saved(keyed, "paths")


def handle(above: int, end: int) -> int:
    """The depth from ``above`` + 1 to ``end`` that is divisible by the largest power of two."""
    return end & (-1 << ((above ^ end).bit_length() - 1))


class Node:
    """A run of turns below depth ``above`` down to depth ``end`` of the path at ``at``, with the totals of paths that end there."""

    __slots__ = ("above", "end", "at", "parent", "first", "second", "least")

    def __init__(self, above: int, end: int, at: int, parent: Node | None):
        self.above, self.end, self.at, self.parent = above, end, at, parent
        self.first = self.second = 0
        self.least: int | None = None

    def add(self, first: int, second: int, least: int) -> None:
        self.first += first
        self.second += second
        self.least = least if self.least is None else min(self.least, least)


class ZFastTrie:
    """Compacted paths.  ``keys`` lists the keys of all paths; a path at ``at`` has that of its depth d at ``at`` + d - 1."""

    def __init__(self, keys: list[tuple[int, int]]):
        self.keys, self.root = keys, Node(0, 0, 0, None)
        self.nodes = [self.root]
        self.handles: dict[tuple[int, int], Node] = {}
        self.below: dict[tuple[int, int], Node] = {}

    def lowest_on(self, at: int, length: int) -> Node:
        """The deepest node whose whole run lies on the path: a binary search over handles."""
        keys, node, low, high = self.keys, self.root, 0, length
        while low < high:
            depth = handle(low, high)
            hit = self.handles.get(keys[at + depth - 1])
            if hit is not None and hit.end <= length and keys[hit.at + hit.end - 1] == keys[at + hit.end - 1]:
                node, low = hit, hit.end
            elif hit is not None:
                return hit.parent
            else:
                high = depth - 1
        return node

    def _hang(self, node: Node) -> None:
        self.handles[self.keys[node.at + handle(node.above, node.end) - 1]] = node
        self.below[self.keys[node.at + node.above]] = node

    def _split(self, node: Node, depth: int) -> Node:
        """Cuts the run of ``node`` behind ``depth`` and returns its new upper part."""
        del self.handles[self.keys[node.at + handle(node.above, node.end) - 1]]
        upper = Node(node.above, depth, node.at, node.parent)
        node.above, node.parent = depth, upper
        self.nodes.append(upper)
        self._hang(upper)
        self._hang(node)
        return upper

    def insert(self, at: int, length: int) -> Node:
        """The node that ends with the path, made if there is none."""
        keys, node = self.keys, self.lowest_on(at, length)
        if node.end == length:
            return node
        leaving = self.below.get(keys[at + node.end])
        if leaving is not None:
            low, high = node.end + 1, min(length, leaving.end)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if keys[leaving.at + middle - 1] == keys[at + middle - 1] else (low, middle - 1)
            node = self._split(leaving, low)
            if low == length:
                return node
        leaf = Node(node.end, length, at, node)
        self.nodes.append(leaf)
        self._hang(leaf)
        return leaf

    def total(self) -> list[Node]:
        """All runs, with the totals of the paths that pass through them."""
        order = sorted(self.nodes, key=lambda node: -node.end)
        for node in order:
            if node.parent is not None and node.least is not None:
                node.parent.add(node.first, node.second, node.least)
        return [node for node in order if node.parent is not None]


PASSING = "key_a long, key_b long, above_a long, above_b long, depth long, words long, first long, second long, least long"


def _expanded(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row per distinct turn sequence in the batches, with the totals of the conversations that begin with it."""
    table = pa.Table.from_batches(batches)
    columns = {name: table[name].to_numpy() for name in table.column_names}
    keys, above = (list(zip(columns[a].tolist(), columns[b].tolist())) for a, b in (KEY, ABOVE))
    conv, depth = columns["conv_id"], columns["depth"]
    starts = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1] + 1)))
    tries: dict[tuple[int, int], ZFastTrie] = {}
    for start, end in zip(starts.tolist(), np.append(starts[1:], len(conv)).tolist()):
        trie = tries.get(above[start])
        if trie is None:
            trie = tries[above[start]] = ZFastTrie(keys)
        trie.insert(start, end - start).add(int(columns["first"][start]), int(columns["second"][start]), int(conv[start]))
    nodes = [node for trie in tries.values() for node in trie.total()]
    runs = np.array([node.end - node.above for node in nodes])
    place = np.repeat(np.array([node.at + node.above for node in nodes]) - np.append(0, np.cumsum(runs)[:-1]), runs) + np.arange(runs.sum())
    totals = [np.repeat(np.array([getattr(node, name) for node in nodes], dtype=np.int64), runs) for name in ("first", "second", "least")]
    kept = [*KEY, *ABOVE, "depth", "words"]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in [*[columns[name][place] for name in kept], *totals]], [*kept, "first", "second", "least"])


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows
        if turns >= TURNS:
            yield _expanded(held)
            held, turns = [], 0
    if held:
        yield _expanded(held)


def passing(paths: DataFrame) -> DataFrame:
    """Per distinct sequence of turns: the sums of ``first`` and ``second`` over the conversations that begin with it, and the least of them."""
    found = paths.sortWithinPartitions("conv_id", "depth").select("conv_id", "depth", "words", *KEY, *ABOVE, "first", "second").mapInArrow(_tries, PASSING)
    return found.groupBy(*KEY).agg(*[F.first(c).alias(c) for c in (*ABOVE, "depth", "words")], F.sum("first").alias("first"), F.sum("second").alias("second"), F.min("least").alias("conv_id"))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, joined by commas, one text at a time."""
    key, digest, out = None, None, []
    for batch in batches:
        for *own, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if own != key:
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*KEY, "ends_sha256"])
            out = []
    if key:
        out.append((*key, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*KEY, "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversation ids of each key, ascending and joined by commas; the ids of a large group are joined in parts first."""
    parts = ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS).alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids").mapInArrow(_hashes, "key_a long, key_b long, ends_sha256 string")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that some conversation begins with, the empty one (the root) included.

    ``turns`` has conv_id, depth (1, 2, ... within a conversation), role and text,
    none of them NULL, as ``ordered_turns`` gives them.  ``conversations`` may list
    the conv_id of all conversations, each once, so that those without turns count.

    conv_id is the smallest of the ``n_convs`` conversations that begin with the
    sequence, ``depth`` its turns and parent_conv_id the conv_id of the sequence
    without its last turn.  n_children counts the sequences one turn longer, and
    n_leaves those at or below this one that no other extends.  saved_tokens is what
    storing the last turn of each sequence at or below this one just once saves, in
    words.  ends_sha256 digests the ids of the conversations that end here.  Without
    conversations there are no rows.
    """
    paths = turn_paths(turns)
    if conversations is None:
        conversations = paths.select("conv_id").distinct()
    root = [F.xxhash64(*[F.lit(0).cast("long")] * 4).alias(name) for name in KEY]
    one = F.lit(1).cast("long")
    top = conversations.agg(F.count("*").alias("first"), F.min("conv_id").alias("conv_id")).where("first > 0") \
        .select(*root, *[F.lit(None).cast("long").alias(c) for c in ABOVE], F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                "first", F.lit(0).cast("long").alias("second"), "conv_id")
    nodes = saved(passing(paths.withColumns({"first": one, "second": one})).unionByName(top), "prefixes")

    children = nodes.where("depth > 0").groupBy(*[F.col(a).alias(k) for a, k in zip(ABOVE, KEY)]).agg(F.count("*").alias("n_children"))
    valued = saved(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                   .withColumns({"saves": (F.col("first") - 1) * F.col("words"), "ends": (F.col("n_children") == 0).cast("long")}), "valued-prefixes")
    own = valued.groupBy("conv_id").agg(F.sum("saves").alias("first"), F.sum("ends").alias("second"))
    below = passing(paths.join(own, "conv_id")).select(*KEY, F.col("first").alias("saved"), F.col("second").alias("n_leaves")) \
        .union(own.agg(F.sum("first").alias("saved"), F.sum("second").alias("n_leaves")).where("n_leaves is not null").select(*root, "saved", "n_leaves"))
    counted = running_sums(valued, "conv_id", F.floor(F.col("depth") / PART), ["depth"], {"sofar": F.col("saves")})

    ends = paths.where("depth = n_turns").select("conv_id", *KEY)
    silent = conversations.select("conv_id").join(ends, "conv_id", "left_anti").select("conv_id", *root)
    parents = nodes.select(*[F.col(k).alias(a) for k, a in zip(KEY, ABOVE)], F.col("conv_id").alias("parent_conv_id"))
    return counted.join(below, KEY).join(id_digests(ends.union(silent)), KEY, "left").join(parents, ABOVE, "left").select(
        "conv_id", "depth", "parent_conv_id", F.col("first").alias("n_convs"), "n_children", "n_leaves",
        (F.col("saved") - F.col("sofar") + F.col("saves")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
