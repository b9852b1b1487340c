"""The whole batch run: land, report, clean and store, publish marts.

Reports are written as tables rather than printed.  The input is not
cached: each report scans only the Parquet columns it needs, which at
scale is cheaper than holding the whole table in executor memory.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.operators import joins, ranking, reports
from enrollkit.plans.landing import land_extracts
from enrollkit.plans.publish import published_summary
from enrollkit.plans.store import clean_and_store
from enrollkit.session import fresh_dir
from enrollkit.sinks import publish_tables, run_concurrently
from enrollkit.operators.marts import MARTS
from enrollkit.sources.tables import enrollment_raw

# Reports of a run, by table name.
RUN_REPORTS = {
    "workshop_demographics": reports.workshop_demographics,
    "period_venue_revenue": reports.period_venue_revenue,
    "schedule_demand": reports.schedule_demand,
    "workshop_age_range": reports.workshop_age_range,
    "price_statistics": reports.price_statistics,
    "resident_discount": reports.resident_discount,
    "normalized_price_by_sex": reports.normalized_price_by_sex,
    "hourly_cost_by_district": reports.hourly_cost_by_district,
    "older_enrollments": reports.older_enrollments,
    "enrollments_by_sex": reports.enrollments_by_sex,
    "workshop_avg_age": reports.workshop_avg_age,
    "district_revenue": reports.district_revenue,
    "age_group_summary": reports.age_group_summary,
    "workshop_totals": reports.workshop_totals,
    "age_range_by_sex": reports.age_range_by_sex,
    "venue_variety": reports.venue_variety,
    "period_district_counts": reports.period_district_counts,
    "project_limit": reports.project_limit,
    "age_category": reports.age_category,
    "top_prices_per_workshop": ranking.top_prices_per_workshop,
    "top_prices": ranking.top_prices,
    "adult_price_ranking": ranking.adult_price_ranking,
    "price_tier_counts": ranking.price_tier_counts,
    "district_workshop_ranking": ranking.district_workshop_ranking,
    "join_age_group": joins.join_age_group,
    "join_popular_workshops": joins.join_popular_workshops,
    "self_join_districts": joins.self_join_districts,
}


# Lines, and bytes of shuffled data, that one task of a report groups, and bytes of a file that it reads.
LINES_PER_TASK = 500_000
BYTES_PER_TASK = "16m"
BYTES_PER_READ = "32m"


def grouping_session(spark: SparkSession, lines: int) -> SparkSession:
    """A session set up like ``spark`` that groups in more tasks the more ``lines`` there are.

    What one task holds in memory, such as the students counted per workshop, then stays the same
    as the table grows.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + lines // LINES_PER_TASK)
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", BYTES_PER_TASK)
    session.conf.set("spark.sql.files.maxPartitionBytes", BYTES_PER_READ)
    return session


def workshop_analysis_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run everything once; return ``step, name, path, rows`` of every table written."""
    base = target or fresh_dir(spark, "analysis_run")
    raw = enrollment_raw(grouping_session(spark, enrollment_raw(spark, data_dir).count()), data_dir)
    done = run_concurrently({
        "land": lambda: land_extracts(spark, data_dir, f"{base}/landing"),
        "reports": lambda: publish_tables(
            spark, {n: partial(build, raw) for n, build in RUN_REPORTS.items()}, f"{base}/reports"),
        "clean": lambda: clean_and_store(spark, data_dir, f"{base}/enrollment_clean"),
        "marts": lambda: publish_tables(
            spark, {n: build(raw) for n, build in MARTS.items()}, f"{base}/marts"),
    }, max_parallel=4)
    landed, report_dir, mart_dir = done["land"], done["reports"], done["marts"]

    def step(name: str, df: DataFrame, path: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("step"), F.lit(name).alias("name"), F.lit(path).alias("path"), "rows"
        )

    parts = [
        step("land_extracts", landed, f"{base}/landing/lines"),
        published_summary(spark, report_dir, list(RUN_REPORTS)).select(
            F.lit("reports").alias("step"), F.col("mart").alias("name"), "path", "rows"
        ),
        step("clean_and_store", spark.read.parquet(f"{base}/enrollment_clean"), f"{base}/enrollment_clean"),
        published_summary(spark, mart_dir, list(MARTS)).select(
            F.lit("publish_marts").alias("step"), F.col("mart").alias("name"), "path", "rows"
        ),
    ]
    return reduce(DataFrame.unionAll, parts)
