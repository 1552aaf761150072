"""Remove passages that an earlier document already has.

A gear hash rolls over each text and cuts it where the hash is least nearby, so
cuts follow the content, not the distance from the start: text put in or taken
out moves only the cuts around it.  Chunks between cuts are compared by digest
with the first place that has the same chunk.  Runs of equal chunks are then
extended byte by byte to both sides against the text where they first stood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import saved
from ordertally.llm.keys import likely
from ordertally.llm.textops import _BYTE_VALUE, byte_chunks, mix, powers

#: Repeated passages shorter than this many bytes stay.
LEAST_PASSAGE = 120

#: Letters and digits of scripts that part words by blanks.  Longer runs are not taken for words.
LETTERS, LONGEST_WORD = rb"(?:[0-9A-Za-z]|[\xC3-\xDF][\x80-\xBF])+", 32
WORD_START, WORD_END = re.compile(LETTERS), re.compile(LETTERS + rb"\Z")

#: Bytes that the gear hash covers, how far around a cut its hash is the least, and the longest chunk.
GEAR, NEARBY, LONGEST_CHUNK = 16, 12, 128

#: A document is known by its key and a hash of its text, since keys may repeat.
CHUNKS = "digest long, id long, tag long, start int, size int"
RUNS = "id long, tag long, start int, size int, first_id long, first_tag long, first_start int"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the ``GEAR`` bytes from each place on: it doubles with each byte, which adds its own random value."""
    values, width = _BYTE_VALUE[data], 1
    while width < GEAR:
        values = (values[:-width] << np.uint64(width)) + values[width:]
        width *= 2
    return mix(values)


def chunks(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, sizes and digests of the chunks of some rows; rows shorter than ``least`` have none.

    A digest covers the chunk and the ``GEAR`` bytes behind it, which made the cut.
    Stretches without a cut are divided into chunks of ``LONGEST_CHUNK`` bytes.
    """
    first, last = offsets[:-1][np.diff(offsets) >= least], offsets[1:][np.diff(offsets) >= least]
    if not len(first):
        return tuple(np.empty(0, dtype=kind) for kind in (np.int64, np.int64, np.uint64))
    hashes = gear_hashes(data)
    edge = np.full(NEARBY, np.iinfo(np.uint64).max, dtype=np.uint64)
    around = _slide(np.concatenate([edge, hashes, edge]), NEARBY, np.minimum)
    cuts = np.flatnonzero((hashes <= around[:len(hashes)]) & (hashes <= around[NEARBY + 1:]))
    # where a word repeats, so does the least hash: of such cuts, one in each ``NEARBY`` bytes is enough
    group = np.maximum.accumulate(np.where(np.diff(cuts, prepend=-LONGEST_CHUNK) > NEARBY, np.arange(len(cuts)), 0))
    cuts = cuts[np.diff((cuts - cuts[group]) // NEARBY + group, prepend=-1) != 0]
    row = np.searchsorted(first, cuts, side="right") - 1
    cuts = cuts[(row >= 0) & (cuts - NEARBY >= first[row]) & (cuts + NEARBY + GEAR <= last[row])]
    starts = np.union1d(cuts, first)
    end = last[np.searchsorted(first, starts, side="right") - 1]
    sizes = np.minimum(np.append(starts[1:], len(data)), end) - starts
    parts = -(-sizes // LONGEST_CHUNK)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, end = np.repeat(starts, parts) + part * LONGEST_CHUNK, np.repeat(end, parts)
    sizes = np.minimum(np.repeat(sizes, parts) - part * LONGEST_CHUNK, LONGEST_CHUNK)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    content = np.add.reduceat(_BYTE_VALUE[data[np.repeat(starts, sizes) + place]] * powers(LONGEST_CHUNK)[place], np.cumsum(sizes) - sizes)
    behind = starts + sizes + GEAR <= end
    tail = np.where(behind, hashes[np.minimum(starts + sizes, len(hashes) - 1)], np.uint64(0))
    return starts, sizes + GEAR * behind, mix(content ^ mix(tail + sizes.astype(np.uint64)))


def _chunks(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, data, offsets in byte_chunks(batch.column(2)):
                starts, sizes, digests = chunks(data, offsets, least)
                row = np.searchsorted(offsets, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests.view(np.int64)), pa.array(ids[first + row]), pa.array(tags[first + row]), pa.array((starts - offsets[row]).astype(np.int32)),
                     pa.array(sizes.astype(np.int32))], ["digest", "id", "tag", "start", "size"])
    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From repeated chunks in order of both documents, shift and place: stretches that they cover without a gap."""
    for batch in batches:
        if not batch.num_rows:
            continue
        row, tag, start, size, first_row, first_tag, first_start = (c.to_numpy() for c in batch.columns)
        other = np.any([x[1:] != x[:-1] for x in (row, tag, first_row, first_tag, start - first_start)], axis=0)
        new = other | (start[1:] > (start + size)[:-1])
        first, last = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
        covered = (start + size)[last] - start[first]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row[first], tag[first], start[first], covered, first_row[first], first_tag[first], first_start[first])],
                                         batch.schema.names)


def whole_words(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the letters that it shares by chance with a word that goes on outside."""
    head, tail = WORD_START.match(data, start), WORD_END.search(data[max(start, end - LONGEST_WORD - 1):end])
    if head and len(head[0]) <= LONGEST_WORD and WORD_END.search(data[max(0, start - 2):start]):
        start = head.end()
    if tail and len(tail[0]) <= LONGEST_WORD and WORD_START.match(data, end):
        end -= len(tail[0])
    return start, end


def extended(data: bytes, runs: list[dict], least: int) -> list[dict]:
    """Passages of at least ``least`` bytes around ``runs``, those that meet are one.  No character or word is cut in two."""
    out: list[dict] = []
    for r in runs:
        start, end, before, after = r["start"], r["end"], r["before"], r["after"]
        most = min(start, len(before))
        start -= next((i for i in range(most) if data[start - 1 - i] != before[-1 - i]), most)
        most = min(len(data) - end, len(after))
        end += next((i for i in range(most) if data[end + i] != after[i]), most)
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        if end - start >= least:
            out.append({"start": start, "end": end, "first_id": r["first_id"]})
    merged: list[dict] = []
    for p in sorted(out, key=lambda p: (p["start"], p["first_id"])):
        if merged and p["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], p["end"])
        else:
            merged.append(p)
    for p in merged:
        p["start"], p["end"] = whole_words(data, p["start"], p["end"])
    return merged


def _cut_out(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_id", pa.int64())]))
        for batch in batches:
            texts, found = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text, passages = text.as_py(), None
                if runs.is_valid and text is not None:
                    data, done, kept = text.encode(), 0, []
                    passages = extended(data, runs.as_py(), least) or None
                    for p in passages or ():
                        kept.append(data[done:p["start"]])
                        done = p["end"]
                    text = b"".join([*kept, data[done:]]).decode()
                texts.append(text)
                found.append(passages)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(found, kind)], [batch.schema.names[0], "text", "passages"])
    return run


def repeated_runs(read: DataFrame, least: int) -> DataFrame:
    """Per document (id and tag) of ``read``: ``runs`` that an earlier place has too, with the bytes around that place.

    Digests that occur once are settled by an aggregate.  Only the other chunks,
    found by cutting the texts again, are joined with the first place of their digest.
    """
    found = read.where("id is not null and text is not null").select("id", "tag", "text").mapInArrow(_chunks(least), CHUNKS)
    often = saved(found.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-chunks")
    places = saved(likely(found, often, "digest").join(often, "digest"), "chunk-places")
    firsts = places.where("id = first_id").groupBy("digest").agg(F.min(F.struct("tag", "start")).alias("first")) \
        .select("digest", F.col("first.tag").alias("first_tag"), F.col("first.start").alias("first_start"))
    copies = places.join(firsts, "digest").where("id != first_id or tag != first_tag or start != first_start") \
        .select("id", "tag", "start", "size", "first_id", "first_tag", "first_start")
    runs = saved(copies.repartition("id", "tag").sortWithinPartitions("id", "tag", "first_id", "first_tag", F.expr("start - first_start"), "start").mapInArrow(_runs, RUNS), "runs")
    origins = runs.select(F.col("first_id").alias("id"), F.col("first_tag").alias("tag")).distinct()
    texts = likely(read, origins, "id").select("id", "tag", "text").join(origins, ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"]) \
        .select(F.col("id").alias("first_id"), F.col("tag").alias("first_tag"), F.col("text").cast("binary").alias("body"))
    around = runs.join(texts, ["first_id", "first_tag"]).select(
        "id", "tag", "start", (F.col("start") + F.col("size")).alias("end"), "first_id",
        F.expr(f"substring(body, greatest(first_start - {least}, 0) + 1, least(first_start, {least}))").alias("before"),
        F.expr(f"substring(body, first_start + size + 1, {least})").alias("after"))
    return around.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end", "first_id", "before", "after")).alias("runs"))


def remove_repeats(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", least_bytes: int = LEAST_PASSAGE) -> DataFrame:
    """Key, text without its repeated passages, and the ``passages`` cut out (NULL if none) of every row.

    A passage has its start and end in UTF-8 bytes and the key where it first
    stood: the smallest key, then the earliest place.  Keys are integers.  Equal
    rows with one key count as one document; different texts with one key are
    documents of their own.
    """
    read = docs.select(F.col(key_col).alias("key"), F.col(key_col).cast("long").alias("id"), F.xxhash64(text_col).alias("tag"), F.col(text_col).alias("text"))
    runs = saved(repeated_runs(read, least_bytes), "repeated-runs")
    return read.join(runs, ["id", "tag"], "left").select(F.col("key").alias(key_col), F.col("text").alias("text"), "runs").mapInArrow(
        _cut_out(least_bytes), f"`{key_col}` {read.dtypes[0][1]}, text string, passages array<struct<start:int,end:int,first_id:long>>")
