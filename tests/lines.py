"""Made-up landed lines for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollkit import schema as S


def landed_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Lines with the given fields; the others are NULL, and lines are numbered as they come."""
    fields = {f.name: None for f in S.RAW_SCHEMA.fields}
    return spark.createDataFrame(
        [tuple({**fields, "extract_id": 1, "line_no": i, **row}.values()) for i, row in enumerate(rows)], S.RAW_SCHEMA
    )
