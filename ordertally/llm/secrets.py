"""Find secrets in text: regular expressions behind an inverted index of trigrams.

Every rule's expression is analysed once for trigrams that each match must
contain, as an AND/OR query.  Each batch of documents gets an inverted index of
just those trigrams; intersecting its postings leaves the few documents worth
running the expression on.  Rules without a mandatory trigram read all text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.tasks import gives_back_memory
from ordertally.llm.textops import LOWER, byte_chunks

#: A set of alternatives is followed letter by letter up to this many strings.
MOST_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret; matches count if the group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Key assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: A private key from its BEGIN line through its END line.  If another BEGIN or the end of the text comes first, it
#: reaches over the key lines that follow; line breaks may be spelt as backslash and n, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[rn])+[A-Za-z-]+:\x20[^\r\n\\]*)*(?:(?:\s|\\[rn])+[A-Za-z0-9+/]{16,}={0,2})+"
    r"(?:(?:\s|\\[rn])+[A-Za-z0-9+/]+(?:={1,2}|(?=[\r\n\\\"']|\Z)))?)?")
#: Formats that services publish for their credentials, and key files.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"[a-z][a-z0-9+]{1,10}://[^\s/:@]+:[^\s/:@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,rank:int>>"


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Clauses of lower-case trigrams: a matching text has at least one of each clause.

    Runs of characters that every match contains give clauses; where a part can
    be one of several strings, the clause holds a trigram of each.  Anything
    repeated a variable number of times breaks a run.  No clause means that the
    rule must read all text.
    """
    clauses: set[frozenset[str]] = set()

    def flush(strings: set[str]) -> None:
        width = min(map(len, strings), default=0) - 2
        clauses.update(frozenset(s[i:i + 3].lower() for s in strings) for i in range(width))

    def walk(items, strings: set[str]) -> set[str]:
        for code, value in items:
            options = fixed([(code, value)])
            if options and len(strings) * len(options) <= MOST_STRINGS:
                strings = {a + b for a in strings for b in options}
                continue
            flush(strings)
            strings = options or {""}
            if not options and code is op.SUBPATTERN:
                strings = walk(value[3], {""})
            elif not options and code is op.MAX_REPEAT and value[0] > 0:
                flush(walk(value[2], {""}))
        return strings

    def fixed(items) -> set[str] | None:
        """All strings that ``items`` can match, if they are few."""
        found = {""}
        for code, value in items:
            if code is op.LITERAL and value < 128:
                options = {chr(value)}
            elif code is op.IN and all(c is op.LITERAL and v < 128 for c, v in value):
                options = {chr(v) for _, v in value}
            elif code is op.SUBPATTERN:
                options = fixed(value[3])
            elif code is op.BRANCH:
                each = [fixed(x) for x in value[1]]
                options = None if None in each else set().union(*each)
            elif code is op.MAX_REPEAT and value[1] <= 1:
                options = fixed(value[2])
                options = options and options | {""}
            else:
                options = None
            if options is None or len(found) * len(options) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in options}
        return found

    flush(walk(parser.parse(pattern), {""}))
    return frozenset(clauses)


class TrigramIndex:
    """Which rows hold each of the trigrams that some rule needs."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.names = sorted({t for q in self.queries for clause in q for t in clause})
        self.number = np.zeros(1 << 24, dtype=np.uint8)
        for i, name in enumerate(self.names):
            a, b, c = name.encode("ascii")
            self.number[a << 16 | b << 8 | c] = i + 1
        assert len(self.names) < 256, "more trigrams than one byte numbers"

    def candidates(self, texts: pa.Array) -> np.ndarray:
        """A row of flags for each text: which rules could match it."""
        found = np.ones((len(texts), len(self.queries)), dtype=bool)
        for first, data, offsets in byte_chunks(texts):
            low = LOWER[data].astype(np.int32)
            number = self.number[low[:-2] << 16 | low[1:-1] << 8 | low[2:]] if len(low) > 2 else np.empty(0, np.uint8)
            at = np.flatnonzero(number)
            row = np.searchsorted(offsets, at, side="right") - 1
            inside = at + 2 < offsets[row + 1]
            postings = np.zeros((len(self.names), len(offsets) - 1), dtype=bool)
            postings[number[at[inside]] - 1, row[inside]] = True
            for r, query in enumerate(self.queries):
                for clause in query:
                    found[first:first + len(offsets) - 1, r] &= postings[[self.names.index(t) for t in clause]].any(axis=0)
        return found


def spans_in(text: str, rules: list[tuple[int, re.Pattern, Rule]]) -> list[tuple[int, int, int, str]]:
    """(start, rank of the rule, end, kind) of the leftmost non-overlapping matches of each rule, in order."""
    return sorted((m.start(), rank, m.end(), rule.kind) for rank, pattern, rule in rules
                  for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least)


def _scan(rules: tuple[Rule, ...], redact: str | None, text_col: str):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        ready = [(i, re.compile(r.pattern, re.ASCII), r) for i, r in enumerate(rules)]
        for batch in batches:
            texts = batch.column(text_col)
            found = []
            for text, flags in zip(texts, index.candidates(texts)):
                wanted = [r for r, flag in zip(ready, flags) if flag]
                found.append(spans_in(text.as_py() or "", wanted) if wanted else [])
            if redact is None:
                spans = pa.array([[{"kind": k, "start": a, "end": b, "rank": r} for a, r, b, k in row] for row in found],
                                 pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rank", pa.int32())])))
                yield pa.RecordBatch.from_arrays([batch.column(0), spans], [batch.schema.names[0], "spans"])
            else:
                clean = [masked(t.as_py(), row, redact) if row else t.as_py() for t, row in zip(texts, found)]
                yield batch.set_column(batch.schema.get_field_index(text_col), batch.schema.field(text_col), pa.array(clean, texts.type))
    return run


def masked(text: str, spans: list[tuple[int, int, int, str]], mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    out, done = [], 0
    for start, _, end, _ in spans:
        if start >= done:
            out += text[done:start], mask
        done = max(done, end)
    return "".join(out) + text[done:]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key and ``spans`` (kind, start, end in characters, rank of the rule) of every row; NULL text has none."""
    read = docs.select(F.col(key_col), F.col(text_col))
    return read.mapInArrow(_scan(rules, None, text_col), f"`{key_col}` {read.dtypes[0][1]}, spans {SPAN_TYPE}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mask``."""
    return docs.mapInArrow(_scan(rules, mask, text_col), docs.schema)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three base kinds, a digest of their spans, and all spans found."""
    base = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", *map(count, base), F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
