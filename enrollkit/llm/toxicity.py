"""Toxicity scores learned from confirmed toxic documents and unlabelled ones.

Labels of clean documents are rarely complete, so the classifier is trained on
confirmed toxic examples and a sample of all text. The risk of the unlabelled part is
corrected by the share of toxic documents, and never allowed below zero
(non-negative positive-unlabelled learning). The model is linear in the words that a
document holds at least once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.staging import staged
from enrollkit.llm.words import ALPHANUMERIC_LOWER, Words, run_hashes, slices, word_hashes

#: Most confirmed and unlabelled documents that a model is trained on.
MOST_CONFIRMED, MOST_UNLABELLED = 5_000, 20_000
#: Words used by the model: those most typical of confirmed documents, each in at least
#: so many and in such a share of them.
MOST_WORDS, LEAST_DOCUMENTS, LEAST_SHARE = 500, 4, 0.005
#: Training documents that agree in the least hash of their runs of so many words are
#: copies, and one of them is used.
COPY_WORDS = 5
#: Hashed words are told apart by so many bits.
WORD_BITS = 20
#: A document is toxic from this score on.
THRESHOLD = 0.7
STEPS, STEP_SIZE = 600, 0.1
#: Penalty on squared weights, shared out over the confirmed documents.
PENALTY = 0.03


class Model(NamedTuple):
    """``weights`` by hashed word; a score is the logistic function of their sum and ``bias``."""

    weights: np.ndarray
    bias: float


def _word_ids(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = word_hashes(part.column("text"), ALPHANUMERIC_LOWER)
            ids, edges = _word_ids(words), list(zip(words.bounds[:-1], words.bounds[1:]))
            found = [np.unique(ids[a:b]) for a, b in edges]
            copies = [run_hashes(words.hashes[a:b], min(COPY_WORDS, b - a)).min() if b > a else 0 for a, b in edges]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("confirmed"),
                    pa.array(np.array(copies, dtype=np.uint64).view(np.int64)),
                    pa.array(found, pa.list_(pa.int32())),
                ],
                ["confirmed", "copy", "words"],
            )


def _share(df: DataFrame, most: int) -> DataFrame:
    """All rows, or a hash sample of about ``most`` of them."""
    share = min(1.0, most / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(rows: np.ndarray, words: np.ndarray, confirmed: np.ndarray, n_words: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias for documents given as (row, word) pairs, by full-batch Adam steps."""
    share_p, share_u = confirmed / max(1, confirmed.sum()), ~confirmed / max(1, (~confirmed).sum())
    weights = np.zeros(n_words + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        x = np.bincount(rows, weights[words], len(confirmed)) + weights[-1]
        p = _logistic(x)
        # Loss log(1 + exp(-x)) for a toxic document and log(1 + exp(x)) for another.
        clean_risk = ((share_u - prior * share_p) * np.logaddexp(0, x)).sum()
        slope = (share_u - prior * share_p) * p
        slope = prior * share_p * (p - 1) + slope if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(words, slope[rows], n_words), slope.sum())
        gradient[:-1] += PENALTY / max(1, confirmed.sum()) * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, learnable: Column) -> Model:
    """A model from the rows of ``documents`` and ``labels (doc_id, toxic)`` that are ``learnable``.

    Without a confirmed toxic document every score is 0. The sample bounds are
    ``MOST_CONFIRMED`` and ``MOST_UNLABELLED``; the share of toxic documents is taken
    from all learnable labels.
    """
    nothing = Model(np.zeros(1 << WORD_BITS, dtype=np.float32), -50.0)
    known = labels.where(learnable & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return nothing
    prior = min(prior, 0.9)
    ids = documents.select("doc_id").where(learnable)
    toxic = _share(known.where("toxic = 1").select("doc_id"), MOST_CONFIRMED).withColumn("confirmed", F.lit(True))
    others = _share(ids, MOST_UNLABELLED).withColumn("confirmed", F.lit(False))
    sample = documents.select("doc_id", "text").join(F.broadcast(toxic.union(others)), "doc_id")
    sample = sample.select("confirmed", "text").mapInArrow(
        _distinct_words, "confirmed boolean, copy long, words array<int>"
    )
    sample = staged(sample.dropDuplicates(["confirmed", "copy"]), "sample")
    sizes = dict(sample.groupBy("confirmed").count().collect())
    if not sizes.get(True):
        return nothing
    n_p, n_u = sizes[True], max(1, sizes.get(False, 0))
    counts = (
        sample.select("confirmed", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("confirmed").alias("p"), F.count_if(~F.col("confirmed")).alias("u"))
        .where(F.col("p") >= max(LEAST_DOCUMENTS, LEAST_SHARE * n_p))
    )
    usual = (F.col("u") + 1) / (n_u + 1)
    typical = (F.col("p") / n_p - usual) / F.sqrt(usual)
    chosen = [r.word for r in counts.where(typical > 0).orderBy(typical.desc(), "word").limit(MOST_WORDS).collect()]
    if not chosen:
        return nothing
    table = sample.select("confirmed", F.array_intersect("words", F.array(*map(F.lit, chosen))).alias("words")).toArrow()
    lists = table.column("words").combine_chunks()
    words = np.searchsorted(np.sort(chosen), lists.flatten().to_numpy())
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    weights, bias = fit(rows, words, table.column("confirmed").to_numpy(), len(chosen), prior)
    nothing.weights[np.sort(chosen)] = weights
    return Model(nothing.weights, bias)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_hashes(part.column("text"), ALPHANUMERIC_LOWER)
                ids = _word_ids(words)
                used = np.flatnonzero(weights[ids])
                rows = np.searchsorted(words.bounds, used, side="right") - 1
                seen = np.unique(rows << WORD_BITS | ids[used])
                x = np.bincount(seen >> WORD_BITS, weights[seen & (1 << WORD_BITS) - 1], part.num_rows) + bias
                yield part.drop_columns(["text"]).append_column("score", pa.array(_logistic(x)))

    return score


def toxicity_scores(documents: DataFrame, labels: DataFrame, learnable: Column | None = None) -> DataFrame:
    """``(doc_id, score, predicted)`` per row of ``documents (doc_id, text)``.

    ``score`` runs from 0 to 1 and ``predicted`` is 1 from ``THRESHOLD`` on. Only rows
    for which ``learnable``, a condition on ``doc_id``, holds are used for training; by
    default all are. A null or empty text gets the score of a text without any typical
    word. Rows without ``doc_id`` and repeated rows are scored like all others; other
    columns are ignored.
    """
    model = train(documents, labels, F.lit(True) if learnable is None else learnable)
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        _score(documents.sparkSession.sparkContext.broadcast(model)), f"doc_id {kind}, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, learnable: Column | None = None) -> DataFrame:
    """``documents`` without those predicted toxic; rows without ``doc_id`` stay."""
    toxic = toxicity_scores(documents, labels, learnable).where("predicted = 1")
    return documents.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
