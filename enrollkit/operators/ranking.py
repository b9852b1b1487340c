"""Rankings, top-k and ordered frequency reports.

Every ordering ends in a total order (ties broken by the line key) so that
limits return the same rows on every run.  Top-k reports compile to
``TakeOrderedAndProject`` (global) and ``WindowGroupLimit`` (per group),
which keep only k rows per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import PRICE_TIER, band, exact_mean
from enrollkit.operators import duck
from enrollkit.operators.joins import join_summary


def _n():
    return F.count(F.lit(1)).alias("enrollments")


def top_prices_per_workshop(raw: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` highest-priced lines of each workshop, with ``price_rank``.

    NULL prices rank last; ties break by extract and line number; a line
    landed twice gives two identical rows that tie fully.  Ranking runs on
    the four key columns only (each task keeps its top ``k`` per workshop
    before the shuffle); the winning lines, at most ``k`` per workshop, are
    then fetched whole with a size-checked semi-join and ranked again, so
    full rows are never sorted.
    """
    w = Window.partitionBy("workshop").orderBy(
        F.col("total_price").desc_nulls_last(), F.col("extract_id").asc(), F.col("line_no").asc()
    )
    winners = (
        raw.select("workshop", "total_price", "extract_id", "line_no")
        .withColumn("price_rank", F.row_number().over(w))
        .where(F.col("price_rank") <= k)
        .select("extract_id", "line_no")
    )
    lines = join_summary(raw, winners, ["extract_id", "line_no"], how="left_semi")
    return (
        lines.withColumn("price_rank", F.row_number().over(w))
        .where(F.col("price_rank") <= k)
        .select(*S.RAW_COLUMNS, "price_rank")
    )


def top_prices(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-priced lines overall (NULL prices last, then workshop)."""
    return (
        raw.select("workshop", "total_price")
        .orderBy(F.col("total_price").desc_nulls_last(), F.col("workshop").asc_nulls_first())
        .limit(k)
    )


def adult_price_ranking(raw: DataFrame, low: int = 25, high: int = 45) -> DataFrame:
    """Mean price and enrollments per workshop for ages in ``[low, high]``, by mean price."""
    return (
        raw.where(F.col("age").between(low, high))
        .groupBy("workshop")
        .agg(exact_mean("total_price").alias("avg_price"), _n())
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("workshop").asc_nulls_first())
    )


def price_tier_counts(raw: DataFrame) -> DataFrame:
    """Enrollments per price tier (below 80 'Bajo', else 'Alto'), larger first."""
    return (
        raw.groupBy(band("total_price", PRICE_TIER).alias("price_tier"))
        .agg(_n())
        .orderBy(F.col("enrollments").desc(), "price_tier")
    )


def district_workshop_ranking(raw: DataFrame, min_enrollments: int = 2) -> DataFrame:
    """(district, workshop) pairs with at least ``min_enrollments`` rows,
    by district, then enrollments descending."""
    return (
        raw.groupBy("district", "workshop")
        .agg(_n())
        .where(F.col("enrollments") >= min_enrollments)
        .orderBy(F.col("district").asc_nulls_first(), F.col("enrollments").desc(),
                 F.col("workshop").asc_nulls_first())
    )


def workshop_popularity(raw: DataFrame) -> DataFrame:
    """Enrollments per workshop, most popular first."""
    return raw.groupBy("workshop").agg(_n()).orderBy(
        F.col("enrollments").desc(), F.col("workshop").asc_nulls_first()
    )


def district_popularity(raw: DataFrame) -> DataFrame:
    """Enrollments per district, largest first."""
    return raw.groupBy("district").agg(_n()).orderBy(
        F.col("enrollments").desc(), F.col("district").asc_nulls_first()
    )


TOP_PRICES_PER_WORKSHOP_SQL = f"""
SELECT * FROM (
  SELECT {duck.RAW_SELECT},
         CAST(row_number() OVER (PARTITION BY workshop
              ORDER BY total_price DESC NULLS LAST, extract_id, line_no) AS INTEGER) AS price_rank
  FROM enrollment_raw
) WHERE price_rank <= 2
"""

TOP_PRICES_SQL = """
SELECT workshop, total_price FROM enrollment_raw
ORDER BY total_price DESC NULLS LAST, workshop ASC NULLS FIRST LIMIT 5
"""

ADULT_PRICE_RANKING_SQL = f"""
SELECT workshop, {duck.exact_mean('total_price')} AS avg_price, count(*) AS enrollments
FROM enrollment_raw WHERE age BETWEEN 25 AND 45 GROUP BY workshop
"""

PRICE_TIER_COUNTS_SQL = """
SELECT CASE WHEN total_price < 80 THEN 'Bajo' ELSE 'Alto' END AS price_tier, count(*) AS enrollments
FROM enrollment_raw GROUP BY 1
"""

DISTRICT_WORKSHOP_RANKING_SQL = """
SELECT district, workshop, count(*) AS enrollments FROM enrollment_raw
GROUP BY district, workshop HAVING count(*) > 1
"""

WORKSHOP_POPULARITY_SQL = "SELECT workshop, count(*) AS enrollments FROM enrollment_raw GROUP BY workshop"

DISTRICT_POPULARITY_SQL = "SELECT district, count(*) AS enrollments FROM enrollment_raw GROUP BY district"
