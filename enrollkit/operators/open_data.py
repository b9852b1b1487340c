"""Stored enrollments made fit for publication: counts only, and no group small enough to single anyone out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.functions import FEMALE_LABELS, FIVE_AGE_BANDS, MALE_LABELS, band, standard_text
from enrollkit.operators import duck
from enrollkit.sinks import checkpointed

GROUP = ("period", "workshop", "district", "sex", "age_group")
#: The columns that groups are told apart by, from the finest level to the coarsest.
LEVELS = (GROUP, GROUP[:4], GROUP[:3], GROUP[:2])


def open_data_release(store: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Groups of at least ``k`` students, and the number of enrollments that are in none.

    Enrollments are grouped by term, workshop, district, sex and age group. Those of smaller groups are
    grouped again without the age group, then without the sex, then without the district, until their
    group is large enough. ``level`` tells at which of these four steps a group was formed; the columns
    left out by then are NULL. Case and spacing of student codes do not matter.

    All enrollments of a small group move on together, so each level works on what the one before left:
    at most ``k - 1`` students for each of its groups.
    """
    sex = F.when(F.col("sex").isin(*MALE_LABELS), "M").when(F.col("sex").isin(*FEMALE_LABELS), "F")
    rest = store.select(
        *GROUP[:3],
        sex.alias("sex"),
        band("age", FIVE_AGE_BANDS).alias("age_group"),
        standard_text("student_id").alias("student"),
        F.lit(1).alias("enrollments"),
    )
    released = []
    for level, keys in enumerate(LEVELS, 1):
        rest = checkpointed(rest.groupBy(*keys, "student").agg(F.sum("enrollments").alias("enrollments")))
        groups = checkpointed(
            rest.groupBy(*keys).agg(F.sum("enrollments").alias("enrollments"), F.count("student").alias("students"))
        )
        left_out = [F.lit(None).cast("string").alias(c) for c in GROUP[len(keys) :]]
        released.append(
            groups.where(F.col("students") >= k).select(
                F.lit(level).alias("level"), *keys, *left_out, "enrollments", "students"
            )
        )
        small = groups.where(F.col("students") < k).select(*[F.col(c).alias(f"small_{c}") for c in keys])
        same_group = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in keys))
        rest = rest.join(small, same_group, "left_semi")
    withheld = rest.agg(F.coalesce(F.sum("enrollments"), F.lit(0)).alias("enrollments"))
    return reduce(DataFrame.union, released), withheld


def _release_sql(k: int = 5) -> str:
    parts = [
        f"""WITH rest_1 AS (
    SELECT period, workshop, district,
           CASE WHEN sex IN ('M', 'Masculino') THEN 'M' WHEN sex IN ('F', 'Femenino') THEN 'F' END AS sex,
           {duck.band('age', FIVE_AGE_BANDS.cuts, FIVE_AGE_BANDS.labels)} AS age_group,
           {duck.standard_text('student_id')} AS student
    FROM enrollment_store)"""
    ]
    for level, keys in enumerate(LEVELS, 1):
        same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM g.{c}" for c in keys)
        parts.append(
            f"groups_{level} AS (SELECT {', '.join(keys)}, count(*) AS enrollments, count(DISTINCT student) AS students"
            f" FROM rest_{level} GROUP BY ALL)"
        )
        parts.append(
            f"rest_{level + 1} AS (SELECT r.* FROM rest_{level} r JOIN groups_{level} g ON {same} WHERE g.students < {k})"
        )
    selects = [
        f"SELECT {level} AS level, {', '.join(c if c in keys else f'NULL AS {c}' for c in GROUP)}, enrollments, students"
        f" FROM groups_{level} WHERE students >= {k}"
        for level, keys in enumerate(LEVELS, 1)
    ]
    return ",\n".join(parts) + "\n" + "\nUNION ALL ".join(selects)


OPEN_DATA_RELEASE_SQL = _release_sql()
