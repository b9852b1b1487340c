"""Parquet tables of a data folder, read with their declared columns.

Selecting the declared columns up front keeps every later projection
prunable down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit import schema as S


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, struct) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def enrollment_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed extract lines: key, load time and the 17 uncleaned fields."""
    return _typed(read_table(spark, data_dir, "enrollment_raw"), S.RAW_SCHEMA)


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered extract file."""
    return _typed(read_table(spark, data_dir, "extract_files"), S.EXTRACT_FILES_SCHEMA)


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of delimited extract files."""
    return _typed(read_table(spark, data_dir, "extract_lines"), S.EXTRACT_LINES_SCHEMA)


def enrollment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constrained stored enrollment table."""
    return _typed(read_table(spark, data_dir, "enrollment_store"), S.STORED_SCHEMA)


def venue_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per venue, term, days and time slot."""
    return _typed(read_table(spark, data_dir, "venue_capacity"), S.VENUE_CAPACITY_SCHEMA)
