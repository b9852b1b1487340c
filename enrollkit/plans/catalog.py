"""Enrollment data and summaries registered as SQL views, views over views included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollkit.sources.tables import enrollment_raw

# Statements defining the session views, in dependency order.
VIEW_DEFINITIONS: dict[str, str] = {
    "workshop_totals": """
        SELECT workshop, count(*) AS enrollments,
               coalesce(CASE WHEN count(total_price) = count(TRY_CAST(total_price AS DECIMAL(38,15)))
                             THEN CAST(try_sum(TRY_CAST(total_price AS DECIMAL(38,15))) AS DOUBLE) END,
                        sum(total_price)) / nullif(count(total_price), 0) AS avg_price
        FROM enrollments GROUP BY workshop""",
    "popular_workshops": """
        SELECT workshop, enrollments, avg_price FROM workshop_totals WHERE enrollments > 5""",
    "age_group_summary": """
        SELECT CASE WHEN age < 25 THEN 'Joven' ELSE 'Adulto' END AS age_group, sex,
               count(*) AS enrollments
        FROM enrollments GROUP BY 1, 2""",
}

# The report run over the views: popular workshops with their distinct students.
POPULAR_WORKSHOP_STUDENTS = """
SELECT p.workshop, p.enrollments, p.avg_price, count(DISTINCT e.student_id) AS unique_students
FROM popular_workshops p JOIN enrollments e ON e.workshop = p.workshop
GROUP BY p.workshop, p.enrollments, p.avg_price
"""


def register_views(spark: SparkSession, raw: DataFrame) -> None:
    """Register ``enrollments`` and the summary views in the session catalog."""
    raw.createOrReplaceTempView("enrollments")
    for name, statement in VIEW_DEFINITIONS.items():
        spark.sql(statement).createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and query the view-over-view by SQL."""
    register_views(spark, enrollment_raw(spark, data_dir))
    return spark.sql(POPULAR_WORKSHOP_STUDENTS)


SQL_OVER_VIEWS_SQL = """
WITH workshop_totals AS (
  SELECT workshop, count(*) AS enrollments,
         CAST(sum(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(38,3))) AS DOUBLE) / count(total_price) AS avg_price
  FROM enrollment_raw GROUP BY workshop
), popular_workshops AS (
  SELECT workshop, enrollments, avg_price FROM workshop_totals WHERE enrollments > 5
)
SELECT p.workshop, p.enrollments, p.avg_price, count(DISTINCT e.student_id) AS unique_students
FROM popular_workshops p JOIN enrollment_raw e ON e.workshop = p.workshop
GROUP BY p.workshop, p.enrollments, p.avg_price
"""
