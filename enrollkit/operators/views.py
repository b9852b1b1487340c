"""Reporting views over the stored (constrained) enrollment table.

Means are exact and rounded half up once to two places, in integers, as a
database computes them over DECIMAL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.functions import FEMALE_LABELS, FIVE_AGE_BANDS, MALE_LABELS, band, half_up_mean
from enrollkit.operators import duck


def _n():
    return F.count(F.lit(1)).alias("enrollments")


def view_enrollment_summary(stored: DataFrame) -> DataFrame:
    """Per workshop: counts, distinct students, mean age, male/female counts, prices."""
    return stored.groupBy("workshop").agg(
        _n(),
        F.count_distinct("student_id").alias("unique_students"),
        half_up_mean("age", 2, 5).alias("avg_age"),
        F.count_if(F.col("sex").isin(list(MALE_LABELS))).alias("male_count"),
        F.count_if(F.col("sex").isin(list(FEMALE_LABELS))).alias("female_count"),
        half_up_mean("total_price", 2, 10).alias("avg_price"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
    ).orderBy(F.col("enrollments").desc(), F.col("workshop").asc_nulls_last())


def view_geographic_distribution(stored: DataFrame) -> DataFrame:
    """Per department, province, district and area code (no subtotals)."""
    keys = ["department", "province", "district", "geo_code"]
    return stored.groupBy(*keys).agg(
        _n(),
        F.count_distinct("student_id").alias("unique_students"),
        F.count_distinct("workshop").alias("unique_workshops"),
        half_up_mean("total_price", 2, 10).alias("avg_price"),
    ).orderBy(F.col("enrollments").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def view_demographic_bands(stored: DataFrame) -> DataFrame:
    """Per five-way age band and sex: enrollments, mean price, workshop variety.

    Sorted by the band's label text, then sex with NULL last.
    """
    return (
        stored.groupBy(band("age", FIVE_AGE_BANDS).alias("age_group"), "sex")
        .agg(
            _n(),
            half_up_mean("total_price", 2, 10).alias("avg_price"),
            F.count_distinct("workshop").alias("unique_workshops"),
        )
        .orderBy("age_group", F.col("sex").asc_nulls_last())
    )


VIEW_ENROLLMENT_SUMMARY_SQL = f"""
SELECT workshop, count(*) AS enrollments, count(DISTINCT student_id) AS unique_students,
       {duck.half_up_mean('age', 2, 5)} AS avg_age,
       count(*) FILTER (WHERE sex IN ('M', 'Masculino')) AS male_count,
       count(*) FILTER (WHERE sex IN ('F', 'Femenino')) AS female_count,
       {duck.half_up_mean('total_price', 2, 10)} AS avg_price,
       min(total_price) AS min_price, max(total_price) AS max_price
FROM enrollment_store GROUP BY workshop
"""

VIEW_GEOGRAPHIC_DISTRIBUTION_SQL = f"""
SELECT department, province, district, geo_code, count(*) AS enrollments,
       count(DISTINCT student_id) AS unique_students, count(DISTINCT workshop) AS unique_workshops,
       {duck.half_up_mean('total_price', 2, 10)} AS avg_price
FROM enrollment_store GROUP BY department, province, district, geo_code
"""

VIEW_DEMOGRAPHIC_BANDS_SQL = f"""
SELECT {duck.band('age', FIVE_AGE_BANDS.cuts, FIVE_AGE_BANDS.labels)} AS age_group, sex,
       count(*) AS enrollments, {duck.half_up_mean('total_price', 2, 10)} AS avg_price,
       count(DISTINCT workshop) AS unique_workshops
FROM enrollment_store GROUP BY 1, 2
"""
