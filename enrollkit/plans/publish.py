"""Publishing the five summary marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.operators.marts import MARTS
from enrollkit.session import shared_dir, source_key
from enrollkit.sinks import overwrite_jdbc, publish_tables
from enrollkit.sources.tables import enrollment_raw


def published_summary(spark: SparkSession, run_dir: str, names) -> DataFrame:
    """``mart, path, rows`` for tables written under ``run_dir``."""
    parts = [
        spark.read.parquet(f"{run_dir}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("mart"), F.lit(f"{run_dir}/{name}").alias("path"), "rows")
        for name in names
    ]
    return reduce(DataFrame.unionAll, parts)


def publish_marts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compute the five marts from landed lines and publish them as one run.

    Returns ``mart, path, rows`` of the published tables.
    """
    target = target or shared_dir(spark, "marts", source_key(data_dir))
    raw = enrollment_raw(spark, data_dir)
    run_dir = publish_tables(spark, {name: build(raw) for name, build in MARTS.items()}, target)
    return published_summary(spark, run_dir, list(MARTS))


def publish_marts_jdbc(
    spark: SparkSession, data_dir: str, url: str, properties: dict[str, str], truncate: bool = True
) -> list[str]:
    """Replace the five mart tables in a database, one after another.

    Returns the replaced table names; a failure raises and names the tables
    already replaced.
    """
    raw = enrollment_raw(spark, data_dir)
    done: list[str] = []
    for name, build in MARTS.items():
        try:
            overwrite_jdbc(build(raw), url, name, properties, truncate=truncate)
        except Exception as exc:
            raise RuntimeError(f"writing {name} failed; already replaced: {done}") from exc
        done.append(name)
    return done
