"""A Parquet table of which each load replaces whole cutoff dates, all at once.

Every load writes its rows to a folder of its own and then appends one small file to
the list of loads. A date's current rows are those of the last listed load that holds it.
Readers therefore see a load completely or not at all, and the rows of a load that was
stopped are never listed. One load may run at a time. Rows that were replaced stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADS_SCHEMA = "number long, load string, cutoff_date date"


def _loads(spark: SparkSession, path: str) -> DataFrame:
    """``(number, load, cutoff_date)`` per finished load and date, and one row without a date per load."""
    try:
        return spark.read.schema(LOADS_SCHEMA).parquet(f"{path}/loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOADS_SCHEMA)


def has_loads(spark: SparkSession, path: str) -> bool:
    """Whether any load into the table has finished."""
    return not _loads(spark, path).isEmpty()


def _commit(loads: DataFrame, path: str) -> None:
    loads.coalesce(1).write.mode("append").parquet(f"{path}/loads")


def replace_dates(df: DataFrame, path: str) -> None:
    """Replace the rows of every ``cutoff_date`` that ``df`` holds with those of ``df``.

    Rows are spread so that a date has few files, and a very large date several tasks.
    """
    spark, load = df.sparkSession, uuid.uuid4().hex
    folder = f"{path}/rows/load={load}"
    df.hint("rebalance", "cutoff_date").write.partitionBy("cutoff_date").parquet(folder)
    number = (_loads(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    dates = spark.read.schema(df.schema).parquet(folder).select("cutoff_date").distinct()
    finished = spark.range(1).select(F.lit(None).cast("date").alias("cutoff_date"))
    listed = {"number": F.lit(number).cast("long"), "load": F.lit(load)}
    _commit(dates.union(finished).withColumns(listed).select("number", "load", "cutoff_date"), path)


def current_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as of the last finished load."""
    latest = (
        _loads(spark, path)
        .where("cutoff_date is not null")
        .groupBy("cutoff_date")
        .agg(F.max_by("load", "number").alias("load"))
    )
    with_load = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    rows = spark.read.schema(with_load).parquet(f"{path}/rows")
    return rows.join(latest, ["load", "cutoff_date"], "left_semi").select(*schema.names)
