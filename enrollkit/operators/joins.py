"""Joins of enrollment lines with their own summaries.

The summaries joined back here have few keys (two age groups; one row per
workshop), so a plain shuffle join would send a third of all lines to one
task.  ``join_summary`` therefore measures the summary side first and
broadcasts it only under a row bound; above the bound it salts the join so
every hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.functions import AGE_GROUP, band
from enrollkit.operators import duck
from enrollkit.operators.reports import age_group_summary, workshop_totals
from enrollkit.sinks.writers import checkpointed

# Summaries up to this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 200_000
# Number of salt values a hot key is spread over when the summary is large.
SALT_BUCKETS = 64


def join_summary(
    lines: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join (inner, or ``left_semi``) of many ``lines`` with a per-key ``summary``.

    The summary is checkpointed and its row count checked first (one small
    job over aggregated data).  Under ``max_broadcast_rows`` it is broadcast; otherwise each
    line draws a salt from its position and each summary row is repeated once
    per salt value, so no key lands on a single task, even when its lines are equal.
    """
    on = list(on)
    # Materialise the summary once: it is both measured and joined, and a
    # reliable checkpoint keeps it across lost executors.
    summary = checkpointed(summary)
    if summary.count() <= max_broadcast_rows:
        return lines.join(F.broadcast(summary), on, how)
    salt = (F.monotonically_increasing_id() % salt_buckets).cast("int")
    salted_lines = lines.withColumn("_salt", salt)
    salted_summary = summary.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_lines.join(salted_summary, on + ["_salt"], how).drop("_salt")


def join_age_group(raw: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Each line joined to the age-group summary rows of its own group.

    Sex is not part of the match, so a line repeats once per sex value of
    its group.  Output: ``workshop, age_group, enrollments``.
    """
    summary = age_group_summary(raw) if summary is None else summary
    lines = raw.select("workshop", band("age", AGE_GROUP).alias("age_group"))
    joined = join_summary(lines, summary.select("age_group", "enrollments"), ["age_group"])
    return joined.select("workshop", "age_group", "enrollments")


def join_popular_workshops(raw: DataFrame, min_enrollments: int = 6, totals: DataFrame | None = None) -> DataFrame:
    """Detail lines of workshops with at least ``min_enrollments`` rows.

    Output: ``workshop, enrollments, student_id``; NULL workshops never match.
    """
    totals = workshop_totals(raw) if totals is None else totals
    popular = totals.where(F.col("enrollments") >= min_enrollments).select("workshop", "enrollments")
    lines = raw.where(F.col("workshop").isNotNull()).select("workshop", "student_id")
    joined = join_summary(lines, popular, ["workshop"])
    return joined.select("workshop", "enrollments", "student_id")


def self_join_districts(raw: DataFrame) -> DataFrame:
    """Pairs of lines in one workshop but different districts, counted.

    Rather than pairing lines (quadratic in a workshop's size), lines are
    counted per (workshop, district) and the counts are paired:
    ``pairs = n(w, a) * n(w, b)`` for every ordered pair of different
    districts ``a``, ``b``.  This is the same multiset as the line self-join.
    """
    counts = (
        raw.where(F.col("workshop").isNotNull() & F.col("district").isNotNull())
        .groupBy("workshop", "district")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = counts.select("workshop", F.col("district").alias("district_a"), F.col("n").alias("n_a"))
    b = counts.select("workshop", F.col("district").alias("district_b"), F.col("n").alias("n_b"))
    return (
        a.join(b, "workshop")
        .where(F.col("district_a") != F.col("district_b"))
        .select("workshop", "district_a", "district_b", (F.col("n_a") * F.col("n_b")).alias("pairs"))
    )


JOIN_AGE_GROUP_SQL = f"""
WITH s AS (
  SELECT {duck.band('age', (25,), ('Joven', 'Adulto'))} AS age_group, sex, count(*) AS enrollments
  FROM enrollment_raw GROUP BY 1, 2
)
SELECT r.workshop, s.age_group, s.enrollments
FROM enrollment_raw r JOIN s ON {duck.band('r.age', (25,), ('Joven', 'Adulto'))} = s.age_group
"""

JOIN_POPULAR_WORKSHOPS_SQL = """
WITH t AS (SELECT workshop, count(*) AS enrollments FROM enrollment_raw GROUP BY workshop)
SELECT t.workshop, t.enrollments, r.student_id
FROM t JOIN enrollment_raw r ON r.workshop = t.workshop
WHERE t.enrollments > 5
"""

SELF_JOIN_DISTRICTS_SQL = """
WITH c AS (
  SELECT workshop, district, count(*) AS n FROM enrollment_raw
  WHERE workshop IS NOT NULL AND district IS NOT NULL GROUP BY workshop, district
)
SELECT a.workshop, a.district AS district_a, b.district AS district_b, a.n * b.n AS pairs
FROM c a JOIN c b ON a.workshop = b.workshop AND a.district <> b.district
"""
