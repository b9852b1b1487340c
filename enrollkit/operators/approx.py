"""Approximate aggregates for inputs too large to count or sort exactly.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) are mergeable partial aggregates: each task
keeps a bounded sketch and only sketches cross the shuffle, however many
rows a hot workshop holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-student estimate.  At 1% a
# 6% error is six standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_students(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact enrollments and estimated distinct students per workshop."""
    return raw.groupBy("workshop").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.approx_count_distinct("student_id", rsd).alias("est_students"),
    )


def approx_price_median(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: an approximate median of total price (rank error <= n / accuracy)."""
    return raw.agg(F.percentile_approx("total_price", 0.5, accuracy).alias("median_price"))


def approx_price_quartiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per workshop with a price: exact priced enrollments and approximate quartiles."""
    q = F.percentile_approx("total_price", [0.25, 0.5, 0.75], accuracy)
    return (
        raw.where(F.col("total_price").isNotNull())
        .groupBy("workshop")
        .agg(F.count(F.lit(1)).alias("enrollments"), q.alias("q"))
        .select(
            "workshop",
            "enrollments",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )
