"""Mixing of sources to target weights by Poisson replication.

Every document is repeated a random number of times. The number is drawn by inverting
a Poisson distribution whose mean is the repetition rate that brings the document's
source to its target share, at a point given by a hash of the document. A draw needs
nothing but the document itself, so the work splits freely and a lost part is drawn
again alike.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from enrollkit.llm.staging import free_names, staged

SEED = 17
#: Sources weigh as their number of documents to this power: below 1, small ones gain.
EVENNESS = 0.7
#: Copies of a document that are listed at once.
BLOCK = 10_000


def poisson_quantiles(points: np.ndarray, mean: float) -> np.ndarray:
    """The inverse of the Poisson distribution's cumulative probabilities at ``points``."""
    if not mean > 0:
        return np.zeros(len(points), dtype=np.int64)
    spread = 12 * math.sqrt(mean) + 30
    low = max(0, int(mean - spread))
    counts = np.arange(low, int(mean + spread) + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    at_low = low * math.log(mean) - mean - math.lgamma(low + 1)
    return low + np.searchsorted(np.cumsum(np.exp(logs + at_low)), points).clip(0, len(counts) - 1)


@F.pandas_udf(LongType())
def _copies(points: pd.Series, means: pd.Series) -> pd.Series:
    counts = np.zeros(len(points), dtype=np.int64)
    for mean in means.unique():
        same = (means == mean).to_numpy()
        counts[same] = poisson_quantiles(points.to_numpy()[same], mean)
    return pd.Series(counts)


def even_weights(documents: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """``(source, weight)`` with weights between those of the input (1) and equal ones (0)."""
    return documents.groupBy("source").agg(F.pow(F.count("*"), F.lit(evenness)).alias("weight"))


def mixed(documents: DataFrame, weights: DataFrame, total: int | None = None, seed: int = SEED) -> DataFrame:
    """``documents`` repeated so that sources have the shares given by ``weights (source, weight)``.

    The result has about ``total`` rows (by default as many as the input) in random
    order, with the columns of ``documents`` and ``copy``, which counts the repetitions
    of a document from 1 and replaces a column of that name. Rows without source are a source of their own. Sources without
    a positive weight are left out; weights of absent sources are spread over the others.
    Equal rows are repeated alike; the text may be null or empty.
    """
    sizes = documents.groupBy("source").agg(F.count("*").alias("size"))
    weights = weights.groupBy(F.col("source").alias("weighted")).agg(F.sum("weight").alias("weight"))
    rates = staged(
        sizes.join(weights, F.col("source").eqNullSafe(F.col("weighted"))).where("weight > 0").drop("weighted"), "rates"
    )
    whole = rates.agg(F.sum("weight")).first()[0]
    if total is None:
        total = documents.count()
    rated, mean, copies, block, nth = free_names(documents, "rated", "mean", "copies", "block", "nth")
    rates = rates.select(
        F.col("source").alias(rated), (F.col("weight") / F.lit(whole) * total / F.col("size")).alias(mean)
    )
    point = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(2**53)
    # Counted in blocks, so that no array grows with the number of copies.
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / BLOCK))).alias(block)
    in_block = F.least(F.lit(BLOCK), F.col(copies) - F.col(block) * BLOCK).cast("long")
    kept = [F.col(f"`{name}`") for name in documents.columns if name != "copy"]
    return (
        documents.join(rates, F.col("source").eqNullSafe(F.col(rated)))
        .select(*kept, _copies(point, F.col(mean)).alias(copies))
        .where(F.col(copies) > 0)
        .select(*kept, copies, blocks)
        .select(*kept, block, F.explode(F.sequence(F.lit(1).cast("long"), in_block)).alias(nth))
        .select(*kept, (F.col(block) * BLOCK + F.col(nth)).alias("copy"))
        .repartition(F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy"))
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "doc_id", "text", "copy"))
    )
