"""Uptake across terms: per-workshop change and returning students.

Term labels such as ``2024-1`` and ``2024-2`` sort in time order as text.
Lines landed twice count once; lines without a term are left out, as they
cannot be placed in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit import schema as S


def _unique_lines(raw: DataFrame, *columns: str) -> DataFrame:
    return raw.where(F.col("period").isNotNull()).select(*S.LINE_KEY, *columns).dropDuplicates(
        list(S.LINE_KEY)
    )


def term_uptake_trend(raw: DataFrame) -> DataFrame:
    """Enrollments per workshop and term, with the workshop's previous term.

    Output: ``workshop, period, enrollments, previous_period,
    previous_enrollments, change`` where the previous term is the
    workshop's latest earlier term with enrollments (NULL for its first).
    Lines are counted per (workshop, term) before the window, so the
    window sorts one row per term, however many lines a workshop has.
    """
    counts = _unique_lines(raw, "workshop", "period").groupBy("workshop", "period").agg(
        F.count(F.lit(1)).alias("enrollments")
    )
    w = Window.partitionBy("workshop").orderBy("period")
    return counts.select(
        "workshop",
        "period",
        "enrollments",
        F.lag("period").over(w).alias("previous_period"),
        F.lag("enrollments").over(w).alias("previous_enrollments"),
        (F.col("enrollments") - F.lag("enrollments").over(w)).alias("change"),
    )


def returning_students(raw: DataFrame) -> DataFrame:
    """Per term: distinct students, those also enrolled in the previous term, and new ones.

    The previous term is the latest earlier term present in the data.  Each
    student's terms are reduced to one row per (student, term) before a
    single join on (student, term), so no student's history is gathered in
    one place.  Output: ``period, students, returning, new_students``.
    """
    pairs = raw.where("student_id is not null and period is not null").select("student_id", "period").distinct()
    terms = pairs.select("period").distinct()
    previous = terms.select(
        "period",
        F.lag("period").over(Window.partitionBy(F.lit(0)).orderBy("period")).alias("previous_period"),
    )
    earlier = pairs.select("student_id", F.col("period").alias("previous_period"))
    # The term list is small in practice; adaptive execution broadcasts it
    # once its measured size allows.
    with_prev = pairs.join(previous, "period")
    flagged = with_prev.join(
        earlier.withColumn("returning", F.lit(True)), ["student_id", "previous_period"], "left"
    )
    return flagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.coalesce(F.col("returning"), F.lit(False))).alias("returning"),
    ).withColumn("new_students", F.col("students") - F.col("returning"))


TERM_UPTAKE_TREND_SQL = """
WITH c AS (
  SELECT workshop, period, count(*) AS enrollments
  FROM (SELECT DISTINCT extract_id, line_no, workshop, period FROM enrollment_raw WHERE period IS NOT NULL)
  GROUP BY workshop, period
)
SELECT workshop, period, enrollments,
       lag(period) OVER (PARTITION BY workshop ORDER BY period) AS previous_period,
       lag(enrollments) OVER (PARTITION BY workshop ORDER BY period) AS previous_enrollments,
       enrollments - lag(enrollments) OVER (PARTITION BY workshop ORDER BY period) AS change
FROM c
"""

RETURNING_STUDENTS_SQL = """
WITH p AS (
  SELECT DISTINCT student_id, period FROM enrollment_raw
  WHERE period IS NOT NULL AND student_id IS NOT NULL
), t AS (
  SELECT period, lag(period) OVER (ORDER BY period) AS previous_period
  FROM (SELECT DISTINCT period FROM p)
)
SELECT p.period, count(*) AS students,
       count(*) FILTER (WHERE q.student_id IS NOT NULL) AS returning,
       count(*) - count(*) FILTER (WHERE q.student_id IS NOT NULL) AS new_students
FROM p JOIN t ON p.period = t.period
LEFT JOIN p q ON q.student_id = p.student_id AND q.period = t.previous_period
GROUP BY p.period
"""
