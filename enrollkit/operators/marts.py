"""The five summary marts and the declared workshop-summary table shape.

Marts aggregate landed lines (uncleaned, copies included) and are published
by ``enrollkit.plans.publish``.  Distinct counts are exact; Spark plans two
of them in one aggregate with an ``Expand``, which keeps a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import exact_mean, exact_sum, half_up_mean
from enrollkit.functions.dates import timestamp_literal
from enrollkit.operators import duck
from enrollkit.operators.cleaning import clean_enrollments
from enrollkit.sinks import checkpointed


def _n():
    return F.count(F.lit(1)).alias("enrollments")


def mart_demographic(raw: DataFrame) -> DataFrame:
    """Per workshop and sex label: enrollments, age figures, distinct students."""
    return raw.groupBy("workshop", "sex").agg(
        _n(),
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.count_distinct("student_id").alias("unique_students"),
    )


def mart_pricing(raw: DataFrame) -> DataFrame:
    """Per workshop: enrollments, price range and mean tariffs."""
    return raw.groupBy("workshop").agg(
        _n(),
        exact_mean("total_price").alias("avg_price"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
        exact_mean("resident_price").alias("avg_resident_price"),
        exact_mean("public_price").alias("avg_public_price"),
    )


def mart_geographic(raw: DataFrame) -> DataFrame:
    """Per district and venue: enrollments, workshop variety, mean price, revenue."""
    return raw.groupBy("district", "venue").agg(
        _n(),
        F.count_distinct("workshop").alias("unique_workshops"),
        exact_mean("total_price").alias("avg_price"),
        exact_sum("total_price").alias("revenue"),
    )


def mart_temporal(raw: DataFrame) -> DataFrame:
    """Per term and workshop: enrollments, distinct students, mean age."""
    return raw.groupBy("period", "workshop").agg(
        _n(),
        F.count_distinct("student_id").alias("unique_students"),
        F.avg("age").alias("avg_age"),
    )


def mart_workshop_summary(df: DataFrame) -> DataFrame:
    """Per workshop: enrollments, mean age and price, distinct students and venues."""
    return df.groupBy("workshop").agg(
        _n(),
        F.avg("age").alias("avg_age"),
        exact_mean("total_price").alias("avg_price"),
        F.count_distinct("student_id").alias("unique_students"),
        F.count_distinct("venue").alias("unique_venues"),
    )


def clean_workshop_summary(raw: DataFrame) -> DataFrame:
    """The workshop summary mart over cleaned rows instead of raw lines."""
    return mart_workshop_summary(clean_enrollments(raw))


MARTS = {
    "mart_demographic": mart_demographic,
    "mart_pricing": mart_pricing,
    "mart_geographic": mart_geographic,
    "mart_temporal": mart_temporal,
    "mart_workshop_summary": mart_workshop_summary,
}


def typed_workshop_summary(raw: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """The workshop summary in its declared table shape, and its rejects.

    Returns ``(summary, rejected)``.  ``summary`` has ``id, workshop,
    enrollments INT, avg_age DECIMAL(5,2), avg_price DECIMAL(10,2),
    unique_students INT, analyzed_at``; means are exact and rounded half up.
    ``rejected`` lists groups the table refuses (NULL workshop, or a mean
    outside its decimal type) as ``workshop, enrollments, reason``.  The groups, one
    per workshop, are checkpointed, so both come from one aggregation.
    """
    grouped = raw.groupBy("workshop").agg(
        _n(),
        half_up_mean("age", 2, 38).alias("avg_age_wide"),
        F.count("age").alias("_ages"),
        half_up_mean("total_price", 2, 38).alias("avg_price_wide"),
        F.count("total_price").alias("_prices"),
        F.count_distinct("student_id").alias("unique_students"),
    )
    grouped = checkpointed(grouped)
    avg_age = F.col("avg_age_wide").try_cast(S.AGE_MEAN_TYPE)
    avg_price = F.col("avg_price_wide").try_cast(S.PRICE_TYPE)
    reason = F.array_compact(
        F.array(
            F.when(F.col("workshop").isNull(), F.lit("workshop_not_null")),
            F.when((F.col("_ages") > 0) & avg_age.isNull(), F.lit("avg_age_fits")),
            F.when((F.col("_prices") > 0) & avg_price.isNull(), F.lit("avg_price_fits")),
        )
    )
    checked = grouped.withColumn("reasons", reason)
    summary = checked.where(F.size("reasons") == 0).select(
        F.monotonically_increasing_id().alias("id"),
        "workshop",
        F.col("enrollments").cast("int").alias("enrollments"),
        avg_age.alias("avg_age"),
        avg_price.alias("avg_price"),
        F.col("unique_students").cast("int").alias("unique_students"),
        timestamp_literal(as_of).alias("analyzed_at"),
    )
    rejected = checked.where(F.size("reasons") > 0).select(
        "workshop", "enrollments", F.array_join("reasons", ",").alias("reason")
    )
    return summary, rejected


MART_DEMOGRAPHIC_SQL = """
SELECT workshop, sex, count(*) AS enrollments, avg(age) AS avg_age, min(age) AS min_age,
       max(age) AS max_age, count(DISTINCT student_id) AS unique_students
FROM enrollment_raw GROUP BY workshop, sex
"""

MART_PRICING_SQL = f"""
SELECT workshop, count(*) AS enrollments, {duck.exact_mean('total_price')} AS avg_price,
       min(total_price) AS min_price, max(total_price) AS max_price,
       {duck.exact_mean('resident_price')} AS avg_resident_price,
       {duck.exact_mean('public_price')} AS avg_public_price
FROM enrollment_raw GROUP BY workshop
"""

MART_GEOGRAPHIC_SQL = f"""
SELECT district, venue, count(*) AS enrollments, count(DISTINCT workshop) AS unique_workshops,
       {duck.exact_mean('total_price')} AS avg_price, {duck.exact_sum('total_price')} AS revenue
FROM enrollment_raw GROUP BY district, venue
"""

MART_TEMPORAL_SQL = """
SELECT period, workshop, count(*) AS enrollments, count(DISTINCT student_id) AS unique_students,
       avg(age) AS avg_age
FROM enrollment_raw GROUP BY period, workshop
"""

_SUMMARY_SELECT = f"""
SELECT workshop, count(*) AS enrollments, avg(age) AS avg_age,
       {duck.exact_mean('total_price')} AS avg_price,
       count(DISTINCT student_id) AS unique_students, count(DISTINCT venue) AS unique_venues
"""

MART_WORKSHOP_SUMMARY_SQL = _SUMMARY_SELECT + " FROM enrollment_raw GROUP BY workshop"

CLEAN_WORKSHOP_SUMMARY_SQL = _SUMMARY_SELECT + (
    " FROM enrollment_raw WHERE age BETWEEN 0 AND 120"
    " AND sex IN ('M', 'F', 'MASCULINO', 'FEMENINO') GROUP BY workshop"
)

# Everything but the generated id and analysis time; groups the table refuses
# (NULL workshop, means outside their decimal types) are left out.
TYPED_WORKSHOP_SUMMARY_VALUES_SQL = f"""
SELECT * FROM (
  SELECT workshop, CAST(count(*) AS INTEGER) AS enrollments,
         {duck.half_up_mean('age', 2, 5)} AS avg_age,
         {duck.half_up_mean('total_price', 2, 10)} AS avg_price,
         CAST(count(DISTINCT student_id) AS INTEGER) AS unique_students
  FROM enrollment_raw WHERE workshop IS NOT NULL GROUP BY workshop
)
"""
