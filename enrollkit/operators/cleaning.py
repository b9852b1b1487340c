"""Cleaning: valid ages, allowed sex labels and parsed compact dates.

The cleaning step neither trims nor de-duplicates: rows that pass keep their
exact text, and lines landed twice stay twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import CLEANING_SEX_LABELS, compact_date
from enrollkit.operators import duck


def filter_valid_age(df: DataFrame, low: int = S.AGE_MIN, high: int = S.AGE_MAX) -> DataFrame:
    """Rows whose age lies in ``[low, high]``; NULL age is dropped."""
    return df.where(F.col("age").between(low, high))


def filter_valid_sex(df: DataFrame, labels: Sequence[str] = CLEANING_SEX_LABELS) -> DataFrame:
    """Rows whose sex label is exactly one of ``labels``; NULL is dropped."""
    return df.where(F.col("sex").isin(list(labels)))


def parse_compact_dates(df: DataFrame, columns: Sequence[str] = S.DATE_FIELDS) -> DataFrame:
    """The named ``yyyyMMdd`` text columns as DATE, in place; never drops a row."""
    return df.withColumns({c: compact_date(c) for c in columns})


def clean_enrollments(df: DataFrame) -> DataFrame:
    """Valid age, allowed sex label, parsed dates; the 17 fields with dates last."""
    kept = filter_valid_sex(filter_valid_age(df))
    return parse_compact_dates(kept).select(*S.CLEAN_COLUMNS)


_RAW_SELECT = duck.RAW_SELECT

FILTER_VALID_AGE_SQL = f"SELECT {_RAW_SELECT} FROM enrollment_raw WHERE age BETWEEN 0 AND 120"

FILTER_VALID_SEX_SQL = (
    f"SELECT {_RAW_SELECT} FROM enrollment_raw WHERE sex IN ('M', 'F', 'MASCULINO', 'FEMENINO')"
)

PARSE_COMPACT_DATES_SQL = "SELECT " + ", ".join(
    duck.compact_date(c) + f" AS {c}" if c in S.DATE_FIELDS
    else f"{duck.utc(c)} AS {c}" if c == "loaded_at" else c
    for c in S.RAW_COLUMNS
) + " FROM enrollment_raw"

CLEAN_ENROLLMENTS_SQL = "SELECT " + ", ".join(
    duck.compact_date(c) + f" AS {c}" if c in S.DATE_FIELDS else c for c in S.CLEAN_COLUMNS
) + (
    " FROM enrollment_raw WHERE age BETWEEN 0 AND 120"
    " AND sex IN ('M', 'F', 'MASCULINO', 'FEMENINO')"
)
