"""Reconciling delivered extract files with their landed lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.operators.joins import join_summary

DEFAULT_LATE_AFTER = timedelta(days=7)


def extract_reconciliation(
    files: DataFrame, raw: DataFrame, late_after: timedelta = DEFAULT_LATE_AFTER
) -> DataFrame:
    """One row per delivered extract: landed rows, copies, late rows, cutoff mismatches.

    The file list is broadcast to the lines when its measured size allows, and otherwise
    joined in a way that spreads a hot extract over many tasks.
    ``late_rows`` counts rows loaded more than ``late_after`` after the
    file's delivery; ``cutoff_mismatches`` rows whose cutoff text is NULL or
    differs from the file's.
    """
    late_micros = int(late_after.total_seconds() * 1_000_000)
    f = files.select(
        "extract_id",
        "file_name",
        F.col("cutoff_date").alias("file_cutoff"),
        F.unix_micros("delivered_at").alias("delivered_us"),
    )
    lines = raw.select("extract_id", "line_no", "loaded_at", "cutoff_date")
    joined = join_summary(lines, f.select("extract_id", "file_cutoff", "delivered_us"), ["extract_id"])
    per_extract = joined.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if(F.unix_micros("loaded_at") - F.col("delivered_us") > late_micros).alias("late_rows"),
        F.count_if(
            F.col("cutoff_date").isNull() | ~F.col("cutoff_date").eqNullSafe(F.col("file_cutoff"))
        ).alias("cutoff_mismatches"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    zero = F.lit(0).cast("bigint")
    out = f.join(per_extract, "extract_id", "left")
    return out.select(
        "extract_id",
        "file_name",
        F.coalesce("landed_rows", zero).alias("landed_rows"),
        F.coalesce("distinct_lines", zero).alias("distinct_lines"),
        (F.coalesce("landed_rows", zero) - F.coalesce("distinct_lines", zero)).alias("copied_rows"),
        F.coalesce("late_rows", zero).alias("late_rows"),
        F.coalesce("cutoff_mismatches", zero).alias("cutoff_mismatches"),
        "first_loaded_at",
        "last_loaded_at",
    )


EXTRACT_RECONCILIATION_SQL = """
WITH per AS (
  SELECT r.extract_id, count(*) AS landed_rows, count(DISTINCT r.line_no) AS distinct_lines,
         count(*) FILTER (WHERE epoch_us(r.loaded_at) - epoch_us(f.delivered_at) > 604800000000) AS late_rows,
         count(*) FILTER (WHERE r.cutoff_date IS NULL OR r.cutoff_date IS DISTINCT FROM f.cutoff_date) AS cutoff_mismatches,
         min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at
  FROM enrollment_raw r JOIN extract_files f ON r.extract_id = f.extract_id
  GROUP BY r.extract_id
)
SELECT f.extract_id, f.file_name, coalesce(p.landed_rows, 0) AS landed_rows,
       coalesce(p.distinct_lines, 0) AS distinct_lines,
       coalesce(p.landed_rows, 0) - coalesce(p.distinct_lines, 0) AS copied_rows,
       coalesce(p.late_rows, 0) AS late_rows, coalesce(p.cutoff_mismatches, 0) AS cutoff_mismatches,
       timezone('UTC', p.first_loaded_at) AS first_loaded_at,
       timezone('UTC', p.last_loaded_at) AS last_loaded_at
FROM extract_files f LEFT JOIN per p ON f.extract_id = p.extract_id
"""
