"""The trie of conversations against one that lists every prefix."""

from __future__ import annotations

import hashlib
import random
import re

from ordertally.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, _part string"


def plain(conversations: dict[int, list[tuple[str, str]]]):
    """One row per prefix, from sets of members."""
    members: dict[tuple, set[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(c)
    rows = []
    for prefix, own in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in under if len(p) == len(prefix) + 1]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in under)]
        saved = sum((len(members[p]) - 1) * len(re.findall(ct.WORD, p[-1][1])) for p in under if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))
        rows.append((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def ordered(rows):
    out: dict[int, list] = {}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            out.setdefault(c, []).append((role or "", text or ""))
    return out


def made_up_chats(seed=3, n=120):
    """Chat turns made up for the test: few different ones, so that many conversations share prefixes."""
    rng, rows = random.Random(seed), []
    for c in range(n):
        for turn in range(rng.choice([1, 2, 3, 9, 17])):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", "same words" if rng.random() < .8 else rng.choice(["a", "b c\x0bd", "é ü", ""]), "x"))
    rows += [(c, t, "user", "a hot one", "x") for c in range(1000, 1100) for t in range(3)]
    rows += [(500, None, None, None, None), (500, None, "user", "no number", None), (500, 1, "user", None, None), (500, 1, "user", None, None), (None, 1, "user", "lost", None)]
    return rows


def test_equals_a_trie_that_lists_every_prefix(spark, monkeypatch):
    for part, turns in ((256, 200_000), (2, 50)):
        monkeypatch.setattr(ct, "PART", part)
        monkeypatch.setattr(ct, "TURNS", turns)
        monkeypatch.setattr(ct, "IDS", 7)
        rows = made_up_chats()
        found = ct.shared_prefixes(ct.ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)))
        assert sorted(map(tuple, found.collect()), key=str) == plain(ordered(rows))


def test_conversations_without_turns_count(spark):
    turns = ct.ordered_turns(spark.createDataFrame([(2, 0, "user", "hi", None)], SCHEMA))
    ids = spark.createDataFrame([(2,), (1,), (3,)], "conv_id long")
    rows = {r.depth: r for r in ct.shared_prefixes(turns, ids).collect()}
    assert (rows[0].conv_id, rows[0].n_convs, rows[0].n_leaves, rows[0].ends_sha256) == (1, 3, 1, hashlib.sha256(b"1,3").hexdigest())
    assert (rows[1].conv_id, rows[1].parent_conv_id, rows[1].saved_tokens) == (2, 1, 0)
    only = ct.shared_prefixes(turns.limit(0), ids).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves) for r in only] == [(1, 0, 3, 0, 1)]


def test_no_conversations(spark):
    assert ct.shared_prefixes(ct.ordered_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_search_finds_the_lowest_node_on_the_path():
    rng = random.Random(5)
    paths = [[0] * rng.randrange(1, 30) + [rng.randrange(3) for _ in range(rng.randrange(6))] for _ in range(300)]
    keys, starts = [], []
    for path in paths:
        starts.append(len(keys))
        keys += [(hash(tuple(path[:d])), d) for d in range(1, len(path) + 1)]
    trie = ct.ZFastTrie(keys)
    for path, at in zip(paths, starts):
        on_path = [node for node in trie.nodes if node.end <= len(path) and (not node.end or keys[node.at + node.end - 1] == keys[at + node.end - 1])]
        assert trie.lowest_on(at, len(path)) is max(on_path, key=lambda node: node.end)
        assert trie.insert(at, len(path)).end == len(path)
    ends = {(node.end, keys[node.at + node.end - 1]) for node in trie.nodes if node.end}
    assert len(ends) == len(trie.nodes) - 1 and {(len(p), keys[at + len(p) - 1]) for p, at in zip(paths, starts)} <= ends
