"""Exact order statistics without gathering values into one task.

Values are first reduced to (value, multiplicity).  Approximate quantiles
of that set give a few cut points, which split the value domain into
balanced, ordered buckets.  Per-bucket totals (one row per bucket) give
each bucket's starting rank; a window inside each bucket then gives every
value its exact cumulative rank.  No task ever holds more than one bucket,
and a value repeated on a third of all rows is a single row after the
first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.sinks.writers import checkpointed

# Distinct values per rank bucket, about, and the least and largest number of
# buckets; the only single-partition step handles one row per bucket.
BUCKET_VALUES, LEAST_BUCKETS, MOST_BUCKETS = 1_000_000, 64, 10_000
# Accuracy of the approximate cut points (only their balance depends on it).
CUT_ACCURACY = 1000


def value_ranks(values: DataFrame, column: str, buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column`` with exact cumulative ranks.

    Output: ``value, multiplicity, first_rank, last_rank, n`` where ranks are
    1-based positions in ascending order and ``n`` is the number of values.
    """
    # Checkpointed: the distinct values feed both the cut points and the ranks.
    counted = checkpointed(
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("multiplicity"))
    )
    if buckets is None:
        buckets = min(MOST_BUCKETS, max(LEAST_BUCKETS, counted.count() // BUCKET_VALUES))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts_row = counted.agg(F.percentile_approx("value", fractions, CUT_ACCURACY).alias("cuts")).first()
    cuts = sorted(set(cuts_row["cuts"] or []))
    below = F.filter(F.lit(cuts), lambda cut: cut < F.col("value")) if cuts else F.array()
    bucketed = counted.withColumn("bucket", F.size(below))
    totals = bucketed.groupBy("bucket").agg(F.sum("multiplicity").alias("bucket_rows"))
    all_buckets = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_rows").over(all_buckets), F.lit(0)).alias("rows_before"),
        F.sum("bucket_rows").over(whole).alias("n"),
    )
    within = Window.partitionBy("bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.join(F.broadcast(offsets), "bucket").withColumn(
        "last_rank", F.col("rows_before") + F.sum("multiplicity").over(within)
    )
    return ranked.select(
        "value",
        "multiplicity",
        (F.col("last_rank") - F.col("multiplicity") + 1).alias("first_rank"),
        "last_rank",
        "n",
    )


def exact_median(df: DataFrame, column: str, alias: str = "median") -> DataFrame:
    """One row: the middle value (odd count) or the mean of the two middle
    values (even count) of the non-NULL values; NULL when there is none."""
    ranks = value_ranks(df, column)
    low = F.floor((F.col("n") + 1) / 2)
    high = F.floor(F.col("n") / 2) + 1
    hits_low = (F.col("first_rank") <= low) & (low <= F.col("last_rank"))
    hits_high = (F.col("first_rank") <= high) & (high <= F.col("last_rank"))
    middle = ranks.where(hits_low | hits_high).select(
        F.when(hits_low, F.col("value")).alias("low_value"),
        F.when(hits_high, F.col("value")).alias("high_value"),
    )
    return middle.agg(((F.max("low_value") + F.max("high_value")) / 2).alias(alias))


PRICE_MEDIAN_SQL = """
WITH v AS (SELECT total_price AS x FROM enrollment_raw WHERE total_price IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM v)
SELECT (max(CASE WHEN rn = (n + 1) // 2 THEN x END) + max(CASE WHEN rn = n // 2 + 1 THEN x END)) / 2
       AS median_price
FROM r
"""
