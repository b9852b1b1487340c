"""Jobs that consolidate deliveries into registers, and reports on sessions and students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollkit.operators import (
    changes,
    forecast,
    identity,
    name_variants,
    open_data,
    regions,
    seats,
    sequences,
    sessions,
    students,
    tariffs,
)
from enrollkit.session import fresh_dir, shared_dir, source_key
from enrollkit.sinks import latest_published, publish_tables, staged
from enrollkit.sources.delimited import parse_extract_lines
from enrollkit.sources.tables import enrollment_raw, enrollment_store, extract_files, extract_lines, venue_capacity


def _register(spark: SparkSession, data_dir: str, name: str, target: str | None, tables: dict[str, DataFrame]) -> str:
    """Publish the tables of a register together and return their folder."""
    path = target or shared_dir(spark, "tables", name, source_key(data_dir))
    publish_tables(spark, tables, path)
    return latest_published(spark, path)


def current_enrollments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the register of current enrollments, built from typed and text deliveries.

    Lines without a student, workshop or term go to the table ``unusable`` beside the
    register. Both become current together. Returns the register read back.
    """
    lines = students.delivered_lines(
        enrollment_raw(spark, data_dir),
        parse_extract_lines(extract_lines(spark, data_dir)),
        extract_files(spark, data_dir),
    )
    lines = staged(lines, "delivered_lines")
    tables = {
        "register": students.current_enrollments(lines),
        "unusable": lines.where("not usable").drop("usable", "delivery"),
    }
    return spark.read.parquet(f"{_register(spark, data_dir, 'current_enrollments', target, tables)}/register")


def student_registry(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the registry of students, one record each, and return it read back."""
    registry = students.student_registry(enrollment_store(spark, data_dir), enrollment_raw(spark, data_dir))
    tables = {"registry": registry}
    return spark.read.parquet(f"{_register(spark, data_dir, 'student_registry', target, tables)}/registry")


def workshop_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` workshops for each student, by likeness to those already taken."""
    taken = [t(spark, data_dir).select("student_id", "workshop") for t in (enrollment_raw, enrollment_store)]
    return students.workshop_recommendations(taken[0].union(taken[1]), k)


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students booked into different workshops of a term at the same time."""
    return sessions.schedule_clashes(enrollment_raw(spark, data_dir))


def venue_slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per session against the places available there."""
    return sessions.venue_slot_occupancy(enrollment_raw(spark, data_dir), venue_capacity(spark, data_dir))


def tariff_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each workshop's tariffs held."""
    return tariffs.tariff_periods(enrollment_raw(spark, data_dir))


def outdated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments charged at a tariff that no longer held."""
    return tariffs.outdated_charges(enrollment_raw(spark, data_dir))


def enrollment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each extract, typed or text, changed against the one before."""
    parsed = parse_extract_lines(extract_lines(spark, data_dir))
    return changes.enrollment_changes(enrollment_raw(spark, data_dir), parsed, extract_files(spark, data_dir))


def workshop_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a workshop name with its usual one."""
    return name_variants.workshop_name_variants(enrollment_raw(spark, data_dir))


def student_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student codes that probably belong to one person."""
    return identity.student_identity_links(enrollment_store(spark, data_dir), enrollment_raw(spark, data_dir))


def seat_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gets a place in each session, in order of arrival, and who waits."""
    return seats.seat_assignment(enrollment_raw(spark, data_dir), venue_capacity(spark, data_dir))


def open_data_release(spark: SparkSession, data_dir: str, k: int = 5, target: str | None = None) -> DataFrame:
    """Replace the published open data: enrollments in groups of at least ``k`` students.

    The table ``withheld`` beside it tells how many enrollments are in no such group. Returns
    the published groups read back.
    """
    release, withheld = open_data.open_data_release(enrollment_store(spark, data_dir), k)
    tables = {"release": release, "withheld": withheld}
    return spark.read.parquet(f"{_register(spark, data_dir, 'open_data_release', target, tables)}/release")


def regional_student_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments, revenue and students per region with subtotals, from stored summaries."""
    path = fresh_dir(spark, "regional_summaries")
    regions.regional_summaries(enrollment_store(spark, data_dir)).write.parquet(path)
    return regions.regional_student_totals(spark.read.parquet(path))


def _taken(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [t(spark, data_dir).select("student_id", "workshop", "period") for t in (enrollment_raw, enrollment_store)]
    return tables[0].union(tables[1])


def term_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students that each workshop may expect in the coming term."""
    return forecast.term_demand_forecast(_taken(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far off the forecast would have been for the latest term, beside repeating the term before."""
    return forecast.forecast_errors(_taken(spark, data_dir))


def workshop_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """The orders in which many students take workshops over the terms."""
    return sequences.workshop_sequences(_taken(spark, data_dir), least_share)
