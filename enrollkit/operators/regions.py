"""Students and revenue per region, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGION = ("department", "province", "district", "geo_code")
#: Sketches of 2 ** 12 registers estimate students within 3.2 % nineteen times out of twenty.
SKETCH_SIZE = 12


def regional_summaries(store: DataFrame) -> DataFrame:
    """One row per area and cutoff date with a sketch of its students, small enough to be kept.

    Summaries of further loads can be added to those of earlier ones; none of them is read again.
    """
    return store.groupBy("cutoff_date", *REGION).agg(
        F.count("*").alias("enrollments"),
        F.sum("total_price").alias("revenue"),
        F.hll_sketch_agg("student_id", SKETCH_SIZE).alias("students"),
    )


def regional_student_totals(summaries: DataFrame) -> DataFrame:
    """Enrollments, revenue and students of every area, district, province and department, and of all together.

    ``level`` tells how many of the four region columns a row names, from 0 (all regions) to 4 (an
    area); the others are NULL. A NULL region is one of its own. ``enrollments`` and ``revenue`` are
    exact, ``students`` is estimated: a student counts once in every total, however many areas
    and loads the student occurs in.
    """
    return (
        summaries.rollup(*REGION)
        .agg(
            (len(REGION) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
            F.sum("enrollments").alias("enrollments"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"),
        )
        .select("level", *REGION, "enrollments", "revenue", "students")
    )
