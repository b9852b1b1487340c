"""Cleaning, validating and storing enrollments.

Built the stored table as: clean -> recapitalise sex -> check the 22 rules
(quarantining failures) -> conform prices -> stamp ids and load times.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.operators import audits, cleaning, marts, quality, views
from enrollkit.session import fresh_dir, shared_dir, source_key
from enrollkit.sinks import (
    checkpointed,
    clustered_write as write_clustered,
    overwrite_jdbc,
    overwrite_parquet,
    run_concurrently,
    snapshots,
)
from enrollkit.sources.tables import enrollment_raw, enrollment_store


def load_time() -> datetime:
    """The current UTC time, without zone, to the second."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _table_path(spark: SparkSession, name: str, target: str | None, data_dir: str) -> str:
    return target or shared_dir(spark, "tables", name, source_key(data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines: valid age, allowed sex label, parsed dates last."""
    return cleaning.clean_enrollments(enrollment_raw(spark, data_dir))


def clean_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning step alone, without replacing a stored table."""
    return clean(spark, data_dir)


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with the names of the stored-table rules it breaks."""
    return quality.validate_constraints(clean(spark, data_dir))


def clean_and_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the cleaned-enrollment table with the cleaned lines; return it read back."""
    path = _table_path(spark, "enrollment_clean", target, data_dir)
    overwrite_parquet(clean(spark, data_dir), path)
    return spark.read.parquet(path).select(*S.CLEAN_COLUMNS)


def clean_and_store_jdbc(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    properties: dict[str, str],
    truncate: bool = True,
) -> None:
    """Replace a database's enrollment table with the cleaned lines over JDBC.

    Truncating (the default) keeps the table's declared columns and the
    views that depend on it; a failed write raises.
    """
    overwrite_jdbc(clean(spark, data_dir), url, table, properties, truncate=truncate)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with prices as DECIMAL(10,2), rounded half up; NULL when a price does not fit."""
    return quality.conform_types(clean(spark, data_dir))


def constraint_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored-table rule (all 22), the cleaned rows that would break it."""
    return quality.constraint_failure_counts(clean(spark, data_dir))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the quarantine table, kept apart from the stored one, and return it read back.

    It holds the cleaned rows that the stored table would refuse, with the names of the
    rules they break.
    """
    path = _table_path(spark, "enrollment_quarantine", None, data_dir)
    overwrite_parquet(quality.quarantined_rows(clean(spark, data_dir)), path)
    return spark.read.parquet(path)


def stamp_rows(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, target: str | None = None
) -> DataFrame:
    """Cleaned rows with a surrogate key and load times, written so the ids stay fixed."""
    path = _table_path(spark, "enrollment_stamped", target, data_dir)
    overwrite_parquet(quality.stamp_rows(clean(spark, data_dir), as_of or load_time()), path)
    return spark.read.parquet(path)


class RejectedRowsError(RuntimeError):
    """Raised in fail-fast mode when a row breaks a stored-table rule."""


def build_stored_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    target: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Build the stored table from cleaned lines, quarantining rule breakers.

    Writes three data sets under ``target``: ``stored`` (valid rows with ids
    and load times), ``quarantine`` (refused rows with ``failed_rules``) and
    ``rule_failures`` (failures per rule).  The checked rows are
    checkpointed once, so the three outputs cost one pass over the input.
    With ``fail_fast`` the job raises on the first refused row and writes
    nothing.  Returns the stored rows read back.
    """
    base = _table_path(spark, "stored_build", target, data_dir)
    checked = checkpointed(quality.with_failed_rules(clean(spark, data_dir)))
    refused = checked.where(quality.is_refused())
    if fail_fast:
        first = refused.select("failed_rules").first()
        if first is not None:
            raise RejectedRowsError(f"row breaks {', '.join(first['failed_rules'])}")
    valid = checked.where(~quality.is_refused()).drop("failed_rules")
    stored = quality.stamp_rows(quality.conform_types(valid), as_of or load_time())
    counts = checked.agg(
        *[F.count_if(F.array_contains("failed_rules", n)).alias(n) for n in quality.RULE_NAMES]
    ).selectExpr(
        f"stack({len(quality.RULE_NAMES)}, "
        + ", ".join(f"'{n}', `{n}`" for n in quality.RULE_NAMES)
        + ") AS (rule, failures)"
    )
    run_concurrently({
        "stored": lambda: overwrite_parquet(stored.select(*S.STORED_COLUMNS), f"{base}/stored"),
        "quarantine": lambda: overwrite_parquet(refused, f"{base}/quarantine"),
        "rule_failures": lambda: overwrite_parquet(counts, f"{base}/rule_failures"),
    })
    return spark.read.schema(S.STORED_SCHEMA).parquet(f"{base}/stored")


def typed_workshop_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, target: str | None = None
) -> DataFrame:
    """Write the declared-shape workshop summary and its rejected groups; return the summary."""
    base = _table_path(spark, "typed_workshop_summary", target, data_dir)
    summary, rejected = marts.typed_workshop_summary(enrollment_raw(spark, data_dir), as_of or load_time())
    overwrite_parquet(summary, f"{base}/summary")
    overwrite_parquet(rejected, f"{base}/rejected")
    return spark.read.parquet(f"{base}/summary")


def snapshot_replace_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Upsert a load into the stored table by whole cutoff dates.

    The load (valid rows built from ``enrollment_raw``) replaces every cutoff date it
    contains, all of them at once, so rows of a replaced date are gone even when the load
    has fewer. New ids start above the store's largest id. A new store, or one whose
    first filling was stopped, is filled from the folder's ``enrollment_store`` first.
    Without ``store_path`` each run uses a new store. Returns the whole store read back.
    """
    path = store_path or fresh_dir(spark, "enrollment_store_snapshots")
    if not snapshots.has_loads(spark, path):
        snapshots.replace_dates(enrollment_store(spark, data_dir), path)
    max_id = snapshots.current_rows(spark, path, S.STORED_SCHEMA).agg(F.max("id")).first()[0]
    offset = (max_id if max_id is not None else -1) + 1
    snapshots.replace_dates(quality.stored_rows(clean(spark, data_dir), as_of or load_time(), offset), path)
    return snapshots.current_rows(spark, path, S.STORED_SCHEMA)


def clustered_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the stored table partitioned by period and cutoff date range, ordered by workshop, age, sex."""
    path = _table_path(spark, "enrollment_store_clustered", target, data_dir)
    write_clustered(enrollment_store(spark, data_dir), path)
    return spark.read.schema(S.STORED_SCHEMA).parquet(path).select(*S.STORED_COLUMNS)


def view_enrollment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-workshop report on the stored table: counts, mean age, male/female counts, prices."""
    return views.view_enrollment_summary(enrollment_store(spark, data_dir))


def view_geographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enrollments per department, province, district and area code."""
    return views.view_geographic_distribution(enrollment_store(spark, data_dir))


def view_demographic_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enrollments per five-way age band and sex, with mean price and variety."""
    return views.view_demographic_bands(enrollment_store(spark, data_dir))


def store_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cutoff date: stored rows, valid rows of the folder's new load, and the load's action."""
    load = quality.valid_rows(clean(spark, data_dir))
    return audits.store_load_coverage(enrollment_store(spark, data_dir), load)


CLUSTERED_WRITE_SQL = f"SELECT {', '.join(S.STORED_COLUMNS)} FROM enrollment_store"
