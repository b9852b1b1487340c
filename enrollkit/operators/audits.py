"""Operational checks around loading: repeat bookings, load coverage, text deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import round_half_up
from enrollkit.operators import duck
from enrollkit.operators.quality import RECAPITALISED_SQL, duck_rules
from enrollkit.sources.delimited import (
    EXTRACT_FIELDS_SQL,
    BYTE_ORDER_MARK,
    MALFORMED_EXTRACT_LINES_SQL,
    classify_extract_lines,
)


def repeat_enrollments(raw: DataFrame) -> DataFrame:
    """Students enrolled more than once in the same workshop and term.

    Lines landed twice are one line.  Lines without a student or workshop
    cannot be attributed and are left out; a NULL term is its own group.
    Output: ``period, workshop, student_id, enrollments`` (distinct lines)
    and ``extracts`` (distinct extracts they came in).
    """
    lines = raw.where(F.col("student_id").isNotNull() & F.col("workshop").isNotNull()).select(
        *S.LINE_KEY, "period", "workshop", "student_id"
    ).dropDuplicates(list(S.LINE_KEY))
    return (
        lines.groupBy("period", "workshop", "student_id")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.count_distinct("extract_id").alias("extracts"),
        )
        .where(F.col("enrollments") > 1)
    )


def store_load_coverage(store: DataFrame, load: DataFrame) -> DataFrame:
    """Per cutoff date: stored rows, rows of a new load, and what the load does.

    ``action`` is 'replace' when both have rows for the date, 'add' when only
    the load has, 'keep' when only the store has.  Both sides are reduced to
    one row per date before they meet.
    """
    stored = store.groupBy("cutoff_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    loaded = load.groupBy("cutoff_date").agg(F.count(F.lit(1)).alias("loaded_rows"))
    zero = F.lit(0).cast("bigint")
    joined = stored.join(loaded, "cutoff_date", "full_outer").select(
        "cutoff_date",
        F.coalesce("stored_rows", zero).alias("stored_rows"),
        F.coalesce("loaded_rows", zero).alias("loaded_rows"),
    )
    action = (
        F.when((F.col("stored_rows") > 0) & (F.col("loaded_rows") > 0), "replace")
        .when(F.col("loaded_rows") > 0, "add")
        .otherwise("keep")
    )
    return joined.withColumn("action", action).orderBy(F.col("cutoff_date").asc_nulls_first())


def text_extract_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered extract: its text lines by kind, parsed rows and malformed lines.

    One row per extract file (zeros for extracts delivered typed).  Lines are
    counted per extract before meeting the small file list.
    """
    kinds = classify_extract_lines(lines).groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("text_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "empty").alias("empty_lines"),
        F.count_if(F.col("kind") == "data").alias("parsed_rows"),
        F.count_if(F.coalesce(F.col("malformed"), F.lit(False))).alias("malformed_lines"),
    )
    zero = F.lit(0).cast("bigint")
    counts = ["text_lines", "header_lines", "empty_lines", "parsed_rows", "malformed_lines"]
    return files.select("extract_id", "file_name").join(kinds, "extract_id", "left").select(
        "extract_id", "file_name", *[F.coalesce(c, zero).alias(c) for c in counts]
    )


REPEAT_ENROLLMENTS_SQL = """
SELECT period, workshop, student_id, count(*) AS enrollments, count(DISTINCT extract_id) AS extracts
FROM (SELECT DISTINCT extract_id, line_no, period, workshop, student_id FROM enrollment_raw
      WHERE student_id IS NOT NULL AND workshop IS NOT NULL)
GROUP BY period, workshop, student_id HAVING count(*) > 1
"""

_VALID_DATES = (
    f"SELECT cutoff_date FROM ({RECAPITALISED_SQL}) WHERE NOT ("
    + " OR ".join(f"({cond})" for _, cond in duck_rules())
    + ")"
)

STORE_LOAD_COVERAGE_SQL = f"""
WITH s AS (SELECT cutoff_date, count(*) AS n FROM enrollment_store GROUP BY cutoff_date),
l AS (SELECT cutoff_date, count(*) AS n FROM ({_VALID_DATES}) GROUP BY cutoff_date)
SELECT coalesce(s.cutoff_date, l.cutoff_date) AS cutoff_date, coalesce(s.n, 0) AS stored_rows,
       coalesce(l.n, 0) AS loaded_rows,
       CASE WHEN coalesce(s.n, 0) > 0 AND coalesce(l.n, 0) > 0 THEN 'replace'
            WHEN coalesce(l.n, 0) > 0 THEN 'add' ELSE 'keep' END AS action
FROM s FULL OUTER JOIN l ON s.cutoff_date IS NOT DISTINCT FROM l.cutoff_date
"""

TEXT_EXTRACT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT extract_id, line_no, regexp_replace(line, '\\r$', '') AS t FROM extract_lines),
c AS (
  SELECT extract_id, count(*) AS text_lines,
         count(*) FILTER (WHERE line_no = 1 OR (t <> '' AND regexp_replace(t, '^{BYTE_ORDER_MARK}', '') = '{S.EXTRACT_HEADER}')) AS header_lines,
         count(*) FILTER (WHERE line_no <> 1 AND t = '') AS empty_lines
  FROM l GROUP BY extract_id
),
p AS (SELECT extract_id, count(*) AS parsed_rows FROM ({EXTRACT_FIELDS_SQL}) GROUP BY extract_id),
m AS (SELECT extract_id, count(*) AS malformed_lines FROM ({MALFORMED_EXTRACT_LINES_SQL}) GROUP BY extract_id)
SELECT f.extract_id, f.file_name, coalesce(c.text_lines, 0) AS text_lines,
       coalesce(c.header_lines, 0) AS header_lines, coalesce(c.empty_lines, 0) AS empty_lines,
       coalesce(p.parsed_rows, 0) AS parsed_rows, coalesce(m.malformed_lines, 0) AS malformed_lines
FROM extract_files f LEFT JOIN c ON f.extract_id = c.extract_id
LEFT JOIN p ON f.extract_id = p.extract_id LEFT JOIN m ON f.extract_id = m.extract_id
"""


def mischarged_enrollments(raw: DataFrame) -> DataFrame:
    """Lines whose total price is neither the resident nor the public tariff.

    Prices are compared at two decimals.  ``expected_price`` is the nearer tariff, the
    lower one when both are equally near, and ``difference`` is positive when too much was
    charged.  A NULL tariff is ignored; lines without a total price or any tariff
    cannot be judged and are absent.  A line landed twice counts once.
    """
    total, low, high = F.col("total_price"), F.least("resident_price", "public_price"), F.greatest("resident_price", "public_price")
    # Outside both tariffs the nearer one is plain; far away, differences would lose it to rounding.
    nearer_low = (total <= low) | (F.round(total - low, 2) <= F.round(high - total, 2))
    expected = F.when(total >= high, high).when(nearer_low, low).otherwise(high)
    prices = {x: round_half_up(x, 2) for x in ("total_price", "resident_price", "public_price")}
    return (
        raw.select(*S.LINE_KEY, "student_id", "workshop", "period", *prices)
        .withColumns(prices)
        .withColumn("expected_price", expected)
        .where(F.col("expected_price") != total)
        .dropDuplicates(list(S.LINE_KEY))
        .select(
            *S.LINE_KEY, "student_id", "workshop", "period", "total_price", "expected_price",
            F.round(total - F.col("expected_price"), 2).alias("difference"),
        )
    )


MISCHARGED_ENROLLMENTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT extract_id, line_no, student_id, workshop, period,
         round({duck.money('total_price')}, 2) AS total, round({duck.money('resident_price')}, 2) AS resident,
         round({duck.money('public_price')}, 2) AS public
  FROM enrollment_raw
), judged AS (
  SELECT *, CASE WHEN resident IS NULL THEN public WHEN public IS NULL THEN resident
                 WHEN abs(total - resident) < abs(total - public) THEN resident
                 WHEN abs(total - resident) > abs(total - public) THEN public
                 ELSE least(resident, public) END AS expected
  FROM lines
)
SELECT extract_id, line_no, student_id, workshop, period, CAST(total AS DOUBLE) AS total_price,
       CAST(expected AS DOUBLE) AS expected_price, CAST(total - expected AS DOUBLE) AS difference
FROM judged WHERE total <> expected
"""
