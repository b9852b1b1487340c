"""What each delivered extract added, dropped or changed against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit import schema as S
from enrollkit.functions import compact_date
from enrollkit.operators import duck
from enrollkit.sinks import checkpointed, partitions_for
from enrollkit.sources.delimited import CSV_SCAN_SQL

#: The fields by which lines are compared; every extract has its own cutoff date.
COMPARED = tuple(c for c in S.EXTRACT_FIELDS if c != "cutoff_date")
#: Lines compared in one task, which sorts them with all their fields.
LINES_PER_TASK = 250_000
_ENROLLMENT = ("student_id", "workshop", "period")


def extract_sequence(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(extract_id, previous_extract_id, next_extract_id)`` of the listed extracts that have lines.

    They follow each other by cutoff date (texts that name no date come first), delivery time and id.
    One row per extract is ordered in one task; the lines are not.
    """
    order = Window.orderBy(compact_date("cutoff_date").asc_nulls_first(), "delivered_at", "extract_id")
    present = files.join(lines.select("extract_id").distinct(), "extract_id", "left_semi")
    return present.select(
        "extract_id",
        F.lag("extract_id").over(order).alias("previous_extract_id"),
        F.lead("extract_id").over(order).alias("next_extract_id"),
    )


def enrollment_changes(raw: DataFrame, parsed: DataFrame, files: DataFrame) -> DataFrame:
    """One row per extract and distinct line found there more or less often than in the extract before.

    ``copies`` is the difference: an extract's lines are those of ``previous_extract_id`` plus
    ``copies``. ``change`` is 'added' or 'dropped', or 'changed' when the extract both added and dropped
    lines of the same student, workshop and term. Lines compare by the exact text of all fields but the
    cutoff date, and NULL equals NULL. A line landed twice counts once.

    Each line counts for its own extract and against the next one, so a single
    aggregation compares all extracts, however large one of them is.
    """
    lines = (
        raw.select(*S.LINE_KEY, *COMPARED)
        .dropDuplicates(list(S.LINE_KEY))
        .unionByName(parsed.select(*S.LINE_KEY, *COMPARED))
        .drop("line_no")
    )
    sequence = checkpointed(extract_sequence(lines, files))
    counted = F.array(
        F.struct(F.col("extract_id"), F.lit(1).alias("copies")),
        F.struct(F.col("next_extract_id").alias("extract_id"), F.lit(-1).alias("copies")),
    )
    # Lines without a student, workshop or term change nothing, so they need not meet in one task.
    whole = F.lit(True)
    for c in _ENROLLMENT:
        whole = whole & F.col(c).isNotNull()
    enrollment = ("extract_id", *_ENROLLMENT, "apart")
    parts = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        partitions_for(raw, LINES_PER_TASK) + partitions_for(parsed, LINES_PER_TASK),
    )
    changes = (
        lines.join(sequence.select("extract_id", "next_extract_id"), "extract_id")
        .select(F.inline(counted), *COMPARED, F.when(~whole, F.xxhash64(*COMPARED)).alias("apart"))
        .where("extract_id IS NOT NULL")
        # Dealt out once, both for equal lines and for all lines of an enrollment.
        .repartition(parts, *enrollment)
        .groupBy("extract_id", *COMPARED, "apart")
        .agg(F.sum("copies").alias("copies"))
        .where("copies <> 0")
    )
    enrollment = Window.partitionBy(*enrollment)
    both = whole & (F.min("copies").over(enrollment) < 0) & (F.max("copies").over(enrollment) > 0)
    change = F.when(both, "changed").when(F.col("copies") > 0, "added").otherwise("dropped")
    return (
        changes.withColumn("change", change)
        .join(sequence.select("extract_id", "previous_extract_id"), "extract_id")
        .select("extract_id", "previous_extract_id", "change", "copies", *COMPARED)
    )


# -- the same result stated in DuckDB SQL, for the tests -------------------------

_FIELDS = ", ".join(COMPARED)

ENROLLMENT_CHANGES_SQL = f"""
WITH l AS (
  SELECT extract_id, {_FIELDS} FROM (SELECT DISTINCT ON (extract_id, line_no) * FROM enrollment_raw)
  UNION ALL SELECT extract_id, {_FIELDS} FROM ({CSV_SCAN_SQL})
), s AS (
  SELECT extract_id, lag(extract_id) OVER (ORDER BY {duck.compact_date('cutoff_date')} NULLS FIRST, delivered_at, extract_id) AS previous
  FROM extract_files WHERE extract_id IN (SELECT extract_id FROM l)
), n AS (SELECT *, count(*) AS n FROM l GROUP BY ALL),
d AS (
  SELECT extract_id, previous, {_FIELDS}, sum(n) AS copies FROM (
    SELECT s.extract_id, s.previous, n.n, n.* EXCLUDE (extract_id, n) FROM s JOIN n ON n.extract_id = s.extract_id
    UNION ALL SELECT s.extract_id, s.previous, -n.n, n.* EXCLUDE (extract_id, n) FROM s JOIN n ON n.extract_id = s.previous
  ) GROUP BY ALL HAVING sum(n) <> 0
), b AS (
  SELECT extract_id, student_id, workshop, period FROM d GROUP BY ALL HAVING min(copies) < 0 AND max(copies) > 0
)
SELECT d.extract_id, d.previous AS previous_extract_id,
       CASE WHEN b.extract_id IS NOT NULL THEN 'changed' WHEN copies > 0 THEN 'added' ELSE 'dropped' END AS change,
       CAST(copies AS BIGINT) AS copies, {', '.join('d.' + c for c in COMPARED)}
FROM d LEFT JOIN b ON b.extract_id = d.extract_id AND b.student_id = d.student_id
  AND b.workshop = d.workshop AND b.period = d.period
"""
