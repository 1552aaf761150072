"""Encode text as SentencePiece ids, and decode ids to the same text.

The models are BPE models: neighbouring pieces merge, best score first, until no
two make a piece.  In the result, any two neighbours are what merging their own
text gives, and only one segmentation has that property.  So an Aho-Corasick
automaton over all pieces reads the text once, and at each position the one
piece that may follow the piece before it is the last piece of the text so far.
Where no piece holds a character, its UTF-8 bytes stand for it, so every text
decodes to exactly itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordertally.llm.tasks import gives_back_memory

SPACE = "▁"
#: Bytes of words and ids that a task remembers, and the longest of these words.
REMEMBERED_BYTES, LONGEST = 24 << 20, 48
#: Pairs of pieces of which a task remembers whether they may be neighbours.
REMEMBERED_PAIRS = 100_000
NEVER = float("-inf")
#: Ids in one batch of results.
BATCH_IDS = 4_000_000


class PieceCodec:
    """Segmentation of text into the pieces of a BPE model file, as its merges give it.

    The text starts with a blank, as these models expect.  A literal U+2581 is
    spelt in bytes, so it is not mistaken for a blank when decoding.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        """``pieces`` in id order (an empty piece is never used); ``byte_ids`` has the id of each byte value."""
        self.pieces, self.byte_ids = pieces, byte_ids
        self.scores = {piece: score for piece, score in pieces if piece}
        self.automaton = ahocorasick.Automaton()
        for i, (piece, _) in enumerate(pieces):
            if piece:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.units = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, list[int]] = {}
        self.room = REMEMBERED_BYTES
        self.pairs: dict[int, bool] = {}
        self.bytes_of = {i: b for b, i in enumerate(byte_ids)}
        self.spelling = [piece.replace(SPACE, " ").encode() for piece, _ in pieces]
        for i, b in self.bytes_of.items():
            self.spelling[i] = bytes([b])

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        return cls([("" if special[i] else model.id_to_piece(i), model.get_score(i)) for i in range(size)],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two neighbouring pieces leaves these two."""
        symbols, border, scores = [*left, *right], len(left), self.scores
        while True:
            best, at = NEVER, -1
            for i in range(len(symbols) - 1):
                score = scores.get(symbols[i] + symbols[i + 1], NEVER)
                if score > best:
                    best, at = score, i
            if at < 0 or at == border - 1:
                return at < 0
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            border -= at < border

    def may_follow(self, before: int, i: int) -> bool:
        """``stay_apart`` of two piece ids, remembered."""
        pair = before * len(self.pieces) + i
        known = self.pairs.get(pair)
        if known is None:
            known = self.stay_apart(self.pieces[before][0], self.pieces[i][0])
            if len(self.pairs) < REMEMBERED_PAIRS:
                self.pairs[pair] = known
        return known

    def segment(self, unit: str) -> list[int]:
        """Ids of the pieces that the merges leave of ``unit``."""
        n = len(unit)
        back = [-1] * (n + 1)  # the last piece of the text up to each place; -1 at the start and after a character without a piece
        for last, (length, i) in self.automaton.iter(unit):
            last += 1
            if back[last] < 0:
                before = back[last - length]
                if before < 0 or self.may_follow(before, i):
                    back[last] = i
        ids: list[int] = []
        while n:
            i = back[n]
            if i >= 0:
                ids.append(i)
                n -= len(self.pieces[i][0])
            else:
                n -= 1
                ids += [self.byte_ids[b] for b in reversed(unit[n].encode())]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text; an empty text has none."""
        if not text:
            return []
        known, out = self.known, []
        for k, part in enumerate(text.split(SPACE)):
            if k:
                out += [self.byte_ids[b] for b in SPACE.encode()]
            for unit in self.units.findall(("" if k else SPACE) + part.replace(" ", SPACE)):
                ids = known.get(unit)
                if ids is None:
                    ids = self.segment(unit)
                    if len(unit) <= LONGEST and self.room > 0:
                        known[unit] = ids
                        self.room -= 250 + 2 * len(unit) + 8 * len(ids)
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` read."""
        spelling = self.spelling
        return b"".join([spelling[i] for i in ids]).decode("utf-8", "replace")[1:]


def _encode(model, text_col: str, key_col: str):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*model.value)
        for batch in batches:
            keys, first, ids, same = batch.column(key_col), 0, [], []
            for row, text in enumerate(batch.column(text_col)):
                text = text.as_py()
                ids.append(None if text is None else np.array(codec.encode(text), dtype=np.int32))
                same.append(None if text is None else codec.decode(ids[-1].tolist()) == text)
                if row + 1 == len(keys) or sum(len(x) for x in ids if x is not None) > BATCH_IDS:
                    counts = pa.array([None if x is None else len(x) for x in ids], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(first, len(ids)), counts, pa.array(same, pa.bool_()), pa.array(ids, pa.list_(pa.int32()))],
                        [key_col, "n_pieces", "round_trip", "piece_ids"])
                    first, ids, same = row + 1, [], []
    return run


def encode_pieces(docs: DataFrame, model_file: str, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key, n_pieces, whether the ids decode to the very text, and piece_ids of every row.

    NULL text gives NULLs, an empty text no ids.  The model file is read on the
    driver and its pieces sent to the tasks, a size fixed by the vocabulary.
    """
    read = docs.select(F.col(key_col), F.col(text_col))
    codec = PieceCodec.from_file(model_file)
    model = docs.sparkSession.sparkContext.broadcast((codec.pieces, codec.byte_ids))
    return read.mapInArrow(_encode(model, text_col, key_col),
                           f"`{key_col}` {read.dtypes[0][1]}, n_pieces long, round_trip boolean, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col`` read back from its ids; NULL ids give NULL."""
    codec = PieceCodec.from_file(model_file)
    model = encoded.sparkSession.sparkContext.broadcast((codec.pieces, codec.byte_ids))

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceCodec(*model.value)
        for batch in batches:
            texts = [None if x is None else own.decode(x) for x in batch.column(ids_col).to_pylist()]
            yield batch.append_column(text_col, pa.array(texts, pa.string()))

    kept = encoded.drop(text_col)
    return kept.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in [*kept.dtypes, (text_col, "string")]))
