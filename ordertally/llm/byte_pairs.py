"""Encode text as byte-level BPE ids, and decode ids to the same bytes.

A split pattern cuts the text into words, and each word is encoded on its own.
Of all tokens that end a prefix of a word, just one is the last token of that
prefix's encoding: the one that the merges leave standing beside the last token
of what precedes it.  So one pass stores the last token of every prefix, and
reading back from the end gives the ids.  A prefix never changes when text is
added behind it, so ``EncodedText`` extends and edits texts without encoding
them anew.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of letters, numbers or signs, each with one blank before it, and runs of white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters behind a word that decide where it ends.
LOOKAHEAD = 2
#: Characters that are split at a time.
WINDOW = 1 << 20
#: Bytes of words and ids, and pairs of tokens, that a task remembers.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 96 << 20, 400_000
#: Ids in one batch of results.
BATCH_IDS = 4_000_000
NO_TOKEN = -1
#: Parts of a token that no merges make.
UNREACHED = (NO_TOKEN, NO_TOKEN)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file in the order of their ranks, which are their ids."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def last_merges(tokens: list[bytes]) -> list[tuple[int, int] | None]:
    """The two tokens whose merge makes each token, None for single bytes."""
    ranks, none, out = {token: i for i, token in enumerate(tokens)}, len(tokens), []
    for token in tokens:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((ranks.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
            if rank == none:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        out.append(None if len(parts) == 1 else (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else UNREACHED)
    return out


class Vocabulary(NamedTuple):
    """Tokens in rank order, and the two parts of each."""

    tokens: list[bytes]
    parts: list[tuple[int, int] | None]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        tokens = read_ranks(path)
        return cls(tokens, last_merges(tokens))


class Remembered(dict):
    """Ids of words as bytes, found on first use and kept while there is room."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec, self.room = codec, REMEMBERED_BYTES

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.codec.word_ids(word.encode())).tobytes()
        size = 200 + len(word) + len(ids)
        if size < self.room:
            self.room -= size
            self[word] = ids
        return ids


class BytePairCodec:
    """Encodes with tokens in rank order, lowest rank merging first, among equals the leftmost pair."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.tokens, self.parts = vocabulary
        self.pattern = regex.compile(pattern)
        self.spelling = [token.decode("latin-1") for token in self.tokens]
        self.ranks = {token: i for i, token in enumerate(self.spelling)}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.longest = max(map(len, self.tokens))
        self.pairs: dict[int, bool] = {}
        self.known = Remembered(self)

    def words(self, text: str, start: int = 0) -> Iterator[list[str]]:
        """Lists of the pattern's matches from ``start`` on, in order; together they are the text."""
        size = WINDOW
        while start < len(text):
            end = min(len(text), start + size)
            found = self.pattern.findall(text, start, end)
            ends = end
            while end < len(text) and found and ends > end - LOOKAHEAD:
                ends -= len(found.pop())
            size = WINDOW if found else 2 * size
            yield found
            start += sum(map(len, found))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two neighbouring tokens as they are.

        Takes merges back, the latest first.  What then stands on both sides of the
        border must not have been due to merge before the merges taken back so far.
        """
        due = len(self.tokens)
        while True:
            if self.ranks.get(self.spelling[left] + self.spelling[right], due) < due:
                return False
            made_left, made_right = (NO_TOKEN if self.parts[t] is None else t for t in (left, right))
            if made_left > made_right:
                due, left = left, self.parts[left][1]
            elif self.parts[right]:
                due, right = right + 1, self.parts[right][0]
            else:
                return True

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` is the last of an encoding right behind ``before``; ``NO_TOKEN`` stands for the start."""
        if before == NO_TOKEN:
            return self.parts[token] != UNREACHED
        key = before * len(self.tokens) + token
        known = self.pairs.get(key)
        if known is None:
            known = UNREACHED not in (self.parts[before], self.parts[token]) and self.stay_apart(before, token)
            if len(self.pairs) < REMEMBERED_PAIRS:
                self.pairs[key] = known
        return known

    def last_tokens(self, word: str, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``word`` (its bytes as Latin-1), from the empty one on.

        ``last`` may hold the tokens of the first prefixes, which are then kept.
        """
        last = last or [NO_TOKEN]
        done = len(last) - 1
        last += [NO_TOKEN] * (len(word) - done)
        may_follow = self.may_follow
        for end, (length, token) in self.automaton.iter(word, max(0, done + 1 - self.longest)):
            end += 1
            if end > done and last[end] < 0 and may_follow(last[end - length], token):
                last[end] = token
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The ids of a whole word from the last tokens of its prefixes."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def word_ids(self, word: bytes) -> list[int]:
        text = word.decode("latin-1")
        whole = self.ranks.get(text)
        return self.read_back(self.last_tokens(text)) if whole is None else [whole]

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text as unsigned 32-bit integers; an empty text has none."""
        return np.frombuffer(b"".join([b"".join(map(self.known.__getitem__, words)) for words in self.words(text)]), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class EncodedText:
    """A text with its ids, kept right while the text grows or changes."""

    def __init__(self, codec: BytePairCodec, text: str = ""):
        self.codec, self.text = codec, ""
        self.starts: list[int] = []
        self.last: list[list[int]] = []
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Puts ``text`` in place of the characters from ``start`` up to ``end``.

        Words that end well before ``start`` keep their ids.  Splitting goes on
        from there until a word begins where one began before, behind ``end``.
        The first word split anew keeps the last tokens of the prefix it had.
        """
        first = max(0, bisect_right(self.starts, max(0, start - LOOKAHEAD)) - 1)
        at = self.starts[first] if self.starts else 0
        grown = len(text) - (end - start)
        old = {s + grown: i for i, s in enumerate(self.starts[first:], first) if s >= end}
        whole = self.text[:start] + text + self.text[end:]
        kept = len(self.text[at:start].encode()) if self.last else 0
        starts, last, rest = [], [], len(self.starts)
        for match in self.codec.pattern.finditer(whole, at):
            if match.start() in old:
                rest = old[match.start()]
                break
            word = match.group().encode().decode("latin-1")
            known = self.last[first][:min(kept, len(word)) + 1] if not starts and kept else None
            starts.append(match.start())
            last.append(self.codec.last_tokens(word, known))
        self.text = whole
        self.starts[first:] = starts + [s + grown for s in self.starts[rest:]]
        self.last[first:] = last + self.last[rest:]

    def ids(self) -> list[int]:
        return [i for last in self.last for i in self.codec.read_back(last)]


def _mapped(vocabulary, pattern: str, of_row, types: list[pa.DataType]):
    """Runs ``of_row(codec, value)`` on the last column of each row and puts its results in that column's place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(Vocabulary(*vocabulary.value), pattern)
        for batch in batches:
            first, size, out = 0, 0, []
            for row, value in enumerate(batch.column(batch.num_columns - 1)):
                out.append(of_row(codec, value))
                size += out[-1][0]
                if row + 1 == batch.num_rows or size > BATCH_IDS:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*out), types)]
                    kept = batch.slice(first, len(out)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*kept, *columns], [str(i) for i in range(len(kept) + len(columns))])
                    first, size, out = row + 1, 0, []
    return run


def encode_text(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key, n_tokens and token_ids of every row.

    A NULL text is read as empty, and has no ids.  The ranks file is read on the
    driver and its tokens sent to the tasks, a size fixed by the vocabulary.
    ``pattern`` must match every character, and its matches must not depend on
    more than ``LOOKAHEAD`` characters behind them or any before them.
    """
    read = docs.select(F.col(key_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def ids(codec: BytePairCodec, text: pa.Scalar):
        found = codec.encode(text.as_py())
        return len(found), found

    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(Vocabulary.from_file(ranks_file)))
    return read.mapInArrow(_mapped(vocabulary, pattern, ids, [pa.int64(), pa.list_(pa.int32())]),
                           f"`{key_col}` {read.dtypes[0][1]}, n_tokens long, token_ids array<int>")


def token_digests(encoded: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with SHA-256 digests of its ids and of the bytes they decode to, in place of the ids.

    Ids are read as little-endian unsigned 32-bit integers.  They must not be NULL.
    """
    kept = encoded.drop(ids_col)

    def digests(codec: BytePairCodec, ids: pa.Scalar):
        values = ids.values.to_numpy().astype("<u4")
        return len(values), hashlib.sha256(values.tobytes()).hexdigest(), hashlib.sha256(codec.decode(values)).hexdigest()

    vocabulary = encoded.sparkSession.sparkContext.broadcast(tuple(Vocabulary.from_file(ranks_file)))
    columns = ", ".join(f"`{n}` {t}" for n, t in kept.dtypes)
    return encoded.select(*[F.col(f"`{c}`") for c in kept.columns], ids_col).mapInArrow(
        _mapped(vocabulary, PATTERN, digests, [pa.int64(), pa.string(), pa.string()]),
        f"{columns}, _count long, ids_sha256 string, decoded_sha256 string").drop("_count")


def decode_text(encoded: DataFrame, ranks_file: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col``, read back from its ids, in place of the ids."""
    kept = encoded.drop(ids_col, text_col)

    def text(codec: BytePairCodec, ids: pa.Scalar):
        values = ids.values.to_numpy()
        return len(values), codec.decode(values).decode("utf-8", "replace")

    vocabulary = encoded.sparkSession.sparkContext.broadcast(tuple(Vocabulary.from_file(ranks_file)))
    columns = ", ".join(f"`{n}` {t}" for n, t in kept.dtypes)
    return encoded.select(*[F.col(f"`{c}`") for c in kept.columns], ids_col).mapInArrow(
        _mapped(vocabulary, PATTERN, text, [pa.int64(), pa.string()]), f"{columns}, _count long, `{text_col}` string").drop("_count")
