"""Reports on course sessions: places taken and bookings that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import compact_text, standard_text
from enrollkit.operators import duck
from enrollkit.sinks import spread

SESSION_KEY = ("venue", "period", "weekdays", "time_slot")
# HH:MM-HH:MM, from 00:00 to 23:59.
TIME_SLOT = "([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]"


def session_texts() -> list[Column]:
    """The four parts that name a session, in one spelling."""
    texts = {"venue": standard_text, "period": standard_text, "weekdays": compact_text, "time_slot": compact_text}
    return [texts[c](c).alias(c) for c in SESSION_KEY]


def venue_slot_occupancy(raw: DataFrame, capacity: DataFrame) -> DataFrame:
    """Enrollments and students per venue, term, days and hours against the places there.

    Spelling differences in case and spacing are ignored, a line landed twice counts once
    and NULL is a value of its own. A student takes one place however often enrolled.
    Sessions found in only one of the tables are kept: without enrollments their counts
    are 0, without known places ``capacity`` is NULL. ``occupancy`` is above 1 when
    overbooked, and NULL when there are no places to compare with.

    Students are counted session by session first, then both tables are stacked and grouped
    once, so NULL keys meet without a join.
    """
    rows = raw.count()
    lines = spread(raw.select(*S.LINE_KEY, *SESSION_KEY, "student_id"), rows, *S.LINE_KEY)
    lines = lines.dropDuplicates(list(S.LINE_KEY)).select(*session_texts(), standard_text("student_id").alias("student_id"))
    by_student = spread(lines, rows, *SESSION_KEY, "student_id").groupBy(*SESSION_KEY, "student_id")
    taken = by_student.agg(F.count(F.lit(1)).alias("enrollments")).select(
        *SESSION_KEY,
        "enrollments",
        F.col("student_id").isNotNull().cast("bigint").alias("students"),
        F.lit(None).cast("bigint").alias("capacity"),
    )
    offered = capacity.select(
        *session_texts(),
        F.lit(0).cast("bigint").alias("enrollments"),
        F.lit(0).cast("bigint").alias("students"),
        F.col("capacity").cast("bigint").alias("capacity"),
    )
    return (
        taken.unionByName(offered)
        .groupBy(*SESSION_KEY)
        .agg(*[F.sum(c).alias(c) for c in ("enrollments", "students", "capacity")])
        .withColumn("occupancy", F.when(F.col("capacity") > 0, F.col("students") / F.col("capacity")))
    )


def _minute(text: str, start: int) -> Column:
    return F.substring(text, start, 2).cast("int") * 60 + F.substring(text, start + 3, 2).cast("int")


def booked_hours(bookings: DataFrame) -> DataFrame:
    """``bookings`` with ``days``, ``starts`` and ``ends`` (in minutes), without those whose hours are not valid."""
    return (
        bookings.where(F.col("time_slot").rlike(f"^{TIME_SLOT}\\z"))
        .withColumn("days", F.array_remove(F.split("weekdays", "-"), ""))
        .withColumn("starts", _minute("time_slot", 1))
        .withColumn("ends", _minute("time_slot", 7))
        .where("starts < ends")
    )


def schedule_clashes(raw: DataFrame) -> DataFrame:
    """Pairs of bookings of one student and term, in different workshops, that overlap.

    Two bookings clash when they share a day code and some minutes of it; hours that only
    touch do not clash. Texts are compared regardless of case and spacing. Bookings with
    a missing part or hours that are not ``HH:MM-HH:MM`` cannot be judged and are left out.
    ``workshop_a`` sorts before ``workshop_b``; ``overlap_minutes`` is for one shared day.
    """
    booking = ("workshop", "weekdays", "time_slot")
    bookings = (
        raw.select("student_id", "period", *booking)
        .distinct()
        .select(
            *[standard_text(c).alias(c) for c in ("student_id", "period", "workshop")],
            *[compact_text(c).alias(c) for c in ("weekdays", "time_slot")],
        )
        .where("student_id <> '' AND period <> '' AND workshop <> '' AND weekdays <> ''")
        .distinct()
    )
    bookings = booked_hours(bookings)
    a, b = (
        bookings.select(
            "student_id", "period", *[F.col(c).alias(f"{c}_{x}") for c in (*booking, "days", "starts", "ends")]
        )
        for x in "ab"
    )
    same_time = (
        (F.col("workshop_a") < F.col("workshop_b"))
        & (F.col("starts_a") < F.col("ends_b"))
        & (F.col("starts_b") < F.col("ends_a"))
        & F.arrays_overlap("days_a", "days_b")
    )
    overlap = F.least("ends_a", "ends_b") - F.greatest("starts_a", "starts_b")
    return (
        a.join(b, ["student_id", "period"])
        .where(same_time)
        .select(
            "student_id", "period", *[f"{c}_{x}" for x in "ab" for c in booking], overlap.alias("overlap_minutes")
        )
    )


# -- the same results stated in DuckDB SQL, for the tests -----------------------

SESSION_SQL = ", ".join(
    f"{(duck.compact_text if c in ('weekdays', 'time_slot') else duck.standard_text)(c)} AS {c}" for c in SESSION_KEY
)

VENUE_SLOT_OCCUPANCY_SQL = f"""
WITH l AS (
  SELECT {SESSION_SQL}, {duck.standard_text('student_id')} AS student_id
  FROM (SELECT DISTINCT ON (extract_id, line_no) * FROM enrollment_raw)
), t AS (
  SELECT venue, period, weekdays, time_slot, count(*) AS enrollments, count(DISTINCT student_id) AS students
  FROM l GROUP BY ALL
), c AS (
  SELECT venue, period, weekdays, time_slot, CAST(sum(capacity) AS BIGINT) AS capacity
  FROM (SELECT {SESSION_SQL}, capacity FROM venue_capacity) GROUP BY ALL
)
SELECT coalesce(t.venue, c.venue) AS venue, coalesce(t.period, c.period) AS period,
       coalesce(t.weekdays, c.weekdays) AS weekdays, coalesce(t.time_slot, c.time_slot) AS time_slot,
       coalesce(enrollments, 0) AS enrollments, coalesce(students, 0) AS students, capacity,
       CASE WHEN capacity > 0 THEN coalesce(students, 0) / capacity END AS occupancy
FROM t FULL JOIN c ON t.venue IS NOT DISTINCT FROM c.venue AND t.period IS NOT DISTINCT FROM c.period
  AND t.weekdays IS NOT DISTINCT FROM c.weekdays AND t.time_slot IS NOT DISTINCT FROM c.time_slot
"""

SCHEDULE_CLASHES_SQL = f"""
WITH t AS (
  SELECT DISTINCT {duck.standard_text('student_id')} AS student_id, {duck.standard_text('period')} AS period,
         {duck.standard_text('workshop')} AS workshop, {duck.compact_text('weekdays')} AS weekdays,
         {duck.compact_text('time_slot')} AS time_slot
  FROM enrollment_raw
), b AS (
  SELECT *, unnest(string_split(weekdays, '-')) AS day,
         CAST(time_slot[1:2] AS INTEGER) * 60 + CAST(time_slot[4:5] AS INTEGER) AS starts,
         CAST(time_slot[7:8] AS INTEGER) * 60 + CAST(time_slot[10:11] AS INTEGER) AS ends
  FROM t WHERE student_id <> '' AND period <> '' AND workshop <> '' AND regexp_full_match(time_slot, '{TIME_SLOT}')
)
SELECT DISTINCT a.student_id, a.period, a.workshop AS workshop_a, a.weekdays AS weekdays_a, a.time_slot AS time_slot_a,
       b.workshop AS workshop_b, b.weekdays AS weekdays_b, b.time_slot AS time_slot_b,
       least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_minutes
FROM b a JOIN b ON a.student_id = b.student_id AND a.period = b.period AND a.day = b.day AND a.day <> ''
  AND a.workshop < b.workshop AND a.starts < b.ends AND b.starts < a.ends
WHERE a.starts < a.ends AND b.starts < b.ends
"""
