"""Score documents for toxicity with a factorization machine over hashed terms.

A linear model adds up single terms.  Here each term also has a short vector,
and each pair of terms in a document adds the product of theirs, so an insult
beside the mention of a group can weigh more than either alone.  Terms are
words and word beginnings, which catch inflected and joined forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import saved
from ordertally.llm.tasks import gives_back_memory
from ordertally.llm.textops import ALPHANUMERIC, Words, _BYTE_VALUE, mix, powers, words_of

#: Bytes of the word beginnings that are terms of their own.
STEMS = (4, 6)
#: Labelled documents to learn from, at most.
TRAINING_DOCS = 16_000
#: Terms in fewer training documents are left out.
RAREST = 5
#: A term counts for itself if its toxic documents are so many standard deviations from what chance gives.
LEAST_UNUSUAL = 3.5
#: Other terms count if a pair they form is so unusual; there are many more pairs than terms.
LEAST_UNUSUAL_PAIR = 6.0
#: Pairs are formed of the most common terms: so many, and only those in this share of the training documents.
PAIRED, COMMON = 2048, 0.005
#: Terms that one model may choose from, the most common first.
MOST_TERMS = 65_536
FACTORS, EPOCHS, BATCH, RATE, DECAY = 4, 20, 128, 0.3, 1e-5


class Model(NamedTuple):
    """Sorted term hashes with a weight and a vector each; ``factors`` has a row for each term."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def term_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, 32-bit term) of the distinct terms of each row, in order."""
    rows, hashes = [words.rows], [words.hashes]
    for size in STEMS:
        long = np.flatnonzero(words.lengths > size)
        at = words.starts[long][:, None] + np.arange(size)
        stem = (_BYTE_VALUE[words.lowered[at]] * powers(size)).sum(axis=1, dtype=np.uint64)
        rows.append(words.rows[long])
        hashes.append(mix(stem + np.uint64(size)))
    packed = np.unique(np.concatenate(rows).astype(np.uint64) << np.uint64(32) | np.concatenate(hashes) >> np.uint64(32))
    return (packed >> np.uint64(32)).astype(np.int64), packed & np.uint64(0xFFFFFFFF)


def margins(model: Model, row: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """Log-odds of ``n`` rows from their known terms (places in the model)."""
    linear = np.bincount(row, model.weights[term], n)
    pairs = np.zeros(n)
    for f in model.factors.T:
        x = f[term]
        pairs += np.bincount(row, x, n) ** 2 - np.bincount(row, x * x, n)
    return model.bias + linear + pairs / 2


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def surprise(seen, toxic, docs: int, rate: float):
    """Squared standard deviations between a term's toxic documents and what chance gives; takes arrays or columns."""
    return (toxic - seen * rate) ** 2 / (seen * rate * (1 - rate) * (1 - seen / docs) + 1e-9)


def paired_terms(row: np.ndarray, place: np.ndarray, label: np.ndarray, seen: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Places of common terms that are toxic, or harmless, beside another term more often than both lead one to expect.

    The odds expected of a pair are those of either term times the other's, over the odds of all documents.
    """
    common = np.argsort(-seen, kind="stable")[:PAIRED]
    common = common[seen[common] >= max(RAREST, COMMON * len(label))]
    column = np.full(len(seen), -1)
    column[common] = np.arange(len(common))
    inside = column[place] >= 0
    row, at = row[inside], column[place[inside]]
    together, bad = np.zeros((2, len(common), len(common)), np.float32)
    for first in range(0, len(label), 1024):
        low, high = np.searchsorted(row, [first, first + 1024])
        has = np.zeros((min(1024, len(label) - first), len(common)), np.float32)
        has[row[low:high] - first, at[low:high]] = 1
        together += has.T @ has
        has = has[label[first:first + 1024] > 0]
        bad += has.T @ has
    log_odds = lambda part, whole: np.log((part + 0.5) / (whole - part + 0.5))
    own = log_odds(toxic[common], seen[common]).astype(np.float32)
    expected = probability(own[:, None] + own - log_odds(label.sum(), len(label)))
    unusual = np.abs(bad - together * expected) >= LEAST_UNUSUAL_PAIR * np.sqrt(together * expected * (1 - expected) + 1)
    np.fill_diagonal(unusual, False)
    return common[unusual.any(axis=1)]


def fit(row: np.ndarray, term: np.ndarray, label: np.ndarray) -> Model:
    """Learn from (row, term) pairs and the 0/1 label of each row.

    Terms spread over toxic and other documents as chance would have it are left
    out, unless they matter beside another.  For the rest, minimise the logistic
    loss by adaptive gradient steps over small batches, in a fixed random order.
    """
    if not len(term) or label.min() == label.max():
        share = (label.sum() + 0.5) / (len(label) + 1)
        return Model(float(np.log(share / (1 - share))), term[:0], np.zeros(0), np.zeros((0, FACTORS)))
    terms, place, seen = np.unique(term, return_inverse=True, return_counts=True)
    toxic = np.bincount(place, label[row], len(terms))
    keep = (seen >= RAREST) & (surprise(seen, toxic, len(label), label.mean()) >= LEAST_UNUSUAL ** 2)
    keep[paired_terms(row, place, label, seen, toxic)] = True
    row, place = row[keep[place]], (np.cumsum(keep) - 1)[place[keep[place]]]
    size, n = int(keep.sum()), len(label)
    rng = np.random.default_rng(7)
    weights, factors = np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))
    bias = float(np.log(label.mean() / (1 - label.mean())))
    squares, factor_squares, bias_square = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3), 1.0
    bounds = np.searchsorted(row, np.arange(n + 1))
    for _ in range(EPOCHS):
        order = rng.permutation(n)
        for first in range(0, n, BATCH):
            docs = order[first:first + BATCH]
            counts = bounds[docs + 1] - bounds[docs]
            own = np.repeat(np.arange(len(docs)), counts)
            at = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[docs], counts)
            t = place[at]
            error = probability(margins(Model(bias, terms, weights, factors), own, t, len(docs))) - label[docs]
            used, local = np.unique(t, return_inverse=True)
            slope = np.bincount(local, error[own], len(used)) / BATCH + DECAY * weights[used]
            squares[used] += slope ** 2
            step = RATE * slope / np.sqrt(squares[used])
            for k in range(FACTORS):
                x = factors[t, k]
                total = np.bincount(own, x, len(docs))
                g = np.bincount(local, error[own] * (total[own] - x), len(used)) / BATCH + DECAY * factors[used, k]
                factor_squares[used, k] += g ** 2
                factors[used, k] -= RATE / 10 * g / np.sqrt(factor_squares[used, k])
            weights[used] -= step
            bias_square += error.mean() ** 2
            bias -= RATE * error.mean() / np.sqrt(bias_square)
    return Model(bias, terms[keep], weights, factors)


@gives_back_memory
def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), ALPHANUMERIC):
            n = len(words.offsets) - 1
            row, term = term_rows(words)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(term.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(words.first_row, n), lists], ["label", "terms"])


def _with_telling_terms(rows: DataFrame) -> DataFrame:
    """The rows with those terms only that a model can use, so that whole vocabularies stay on the executors."""
    docs, rate = rows.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    seen = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("seen"), F.sum("label").alias("toxic"))
    telling = (F.col("seen") >= COMMON * docs) | (surprise(F.col("seen"), F.col("toxic"), docs, rate) >= 0.99 * LEAST_UNUSUAL ** 2)
    chosen = seen.where((F.col("seen") >= RAREST) & telling).orderBy(F.desc("seen"), "term").limit(MOST_TERMS).select("term").toArrow()["term"].to_numpy()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            known = np.isin(lists.flatten().to_numpy(), chosen)
            ends = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists.flatten().filter(pa.array(known)))], ["label", "terms"])

    return rows.mapInArrow(keep, rows.schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_docs: int = TRAINING_DOCS) -> Model:
    """Fit a model to at most ``most_docs`` labelled documents, drawn by a hash of their key.

    Rows without key or label are left out.  Without any labels every document scores one half.
    """
    drawn = labels.where(F.col(label_col).isNotNull() & F.col(key_col).isNotNull()) \
        .select(F.col(key_col), F.col(label_col).cast("double").alias("label")) \
        .orderBy(F.xxhash64(F.col(key_col).cast("string"), F.lit("draw")), key_col, "label").limit(most_docs)
    rows = saved(docs.select(F.col(key_col), F.col(text_col).alias("text" if key_col != "text" else "_text"))
                 .join(F.broadcast(drawn), key_col).select("label", "text").mapInArrow(_terms, "label double, terms array<long>"), "terms")
    rows = _with_telling_terms(rows).toArrow()
    lists = rows["terms"].combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int64()))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(zero_copy_only=False),
               rows["label"].to_numpy())


def scores_of(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; NULL reads as empty."""
    out = np.empty(len(texts))
    for words in words_of(texts, ALPHANUMERIC):
        n = len(words.offsets) - 1
        row, term = term_rows(words)
        place = np.searchsorted(model.terms, term.astype(np.int64))
        known = place < len(model.terms)
        known[known] = model.terms[place[known]] == term[known].astype(np.int64)
        out[words.first_row:words.first_row + n] = probability(margins(model, row[known], place[known], n))
    return out


def toxicity_scores(docs: DataFrame, model: Model, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key and ``score`` (0 to 1) of every row, judged by its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores_of(batch.column(1), own))], [batch.schema.names[0], "score"])

    read = docs.select(F.col(key_col), F.col(text_col))
    return read.mapInArrow(run, f"`{key_col}` {read.dtypes[0][1]}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scores_of(batch.column(text_col), own) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(key_col: str = "doc_id"):
    """A third of all keys, from which no labels are learnt."""
    return F.crc32(F.coalesce(F.col(key_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per document: whether its label was held out, its score and the label predicted."""
    model = learn_toxicity(docs, labels.where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
