"""Streaming intake of landed enrollment lines.

Lines arrive as Parquet files in a landing folder, in any order.  A line landed
twice is an exact copy, so copies are dropped on ``(extract_id, line_no)``.  No
watermark forgets keys, so every line counts once however late it arrives; the
state holds one small key per line, spread over the cluster (choose the RocksDB
state store for large streams, which keeps it on disk).

Results go to a folder of versions, one per micro-batch, written by
``foreachBatch``; progress lives in a checkpoint folder, so a restarted
query resumes without counting any line twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import compact_date
from enrollkit.functions.numeric import MONEY_SCALE
from enrollkit.session import shared_dir, source_key

# Cutoff dates this far after the line's arrival are mistakes.
LATEST_CUTOFF = "31 days"
# Lines whose cutoff date is this far behind the newest seen are too late.
CUTOFF_LATENESS = "14 days"
# Width of the cutoff-date windows.
CUTOFF_WINDOW = "7 days"
# Version of the streaming plans' state layout; default state folders include
# it, so a changed plan starts fresh instead of resuming incompatible state.
STATE_VERSION = "v5"


def line_stream(spark: SparkSession, landing_dir: str, table: str = "enrollment_raw",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines of the files or folders ``<landing_dir>/<table>*.parquet`` as a stream."""
    reader = spark.readStream.schema(S.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")


def utc_date(col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / 86_400_000_000).cast("int"))


def _unique_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(list(S.LINE_KEY))


def daily_intake(lines: DataFrame) -> DataFrame:
    """Distinct lines per UTC intake day and workshop (streaming aggregate)."""
    return _unique_lines(lines).groupBy(
        utc_date("loaded_at").alias("intake_day"), "workshop"
    ).agg(F.count(F.lit(1)).alias("lines"))


def workshop_line_deltas(lines: DataFrame) -> DataFrame:
    """Each newly landed distinct line, as a stream (copies dropped)."""
    return _unique_lines(lines).select("workshop", "total_price")


def workshop_new_students(lines: DataFrame) -> DataFrame:
    """Each (workshop, student) pair the first time it is seen, as a stream.

    The pair state is keyed and spread over the cluster; it is what exact
    distinct counting needs, and each batch only looks up its own pairs.  Copies of
    a line have the same pair.
    """
    return (
        lines.where(F.col("student_id").isNotNull())
        .dropDuplicates(["workshop", "student_id"])
        .select("workshop")
    )


def _line_totals(batch: DataFrame) -> DataFrame:
    """Lines and revenue per workshop; values too large for a decimal count in the rough total only."""
    exact = F.col("total_price").try_cast(f"decimal(38,{MONEY_SCALE})")
    return batch.groupBy("workshop").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.sum(exact).alias("revenue"),
        F.count(exact).alias("exact_lines"),
        F.sum("total_price").alias("rough_revenue"),
        F.count("total_price").alias("priced_lines"),
    )


def _student_totals(batch: DataFrame) -> DataFrame:
    return batch.groupBy("workshop").agg(F.count(F.lit(1)).alias("unique_students"))


def _cutoff_midnight() -> Column:
    """UTC midnight of the cutoff date, so windows do not move with the session zone."""
    return F.timestamp_seconds(F.unix_date(compact_date("cutoff_date")).cast("bigint") * 86_400)


def _is_future_cutoff() -> Column:
    late = _cutoff_midnight() > F.col("loaded_at") + F.expr(f"INTERVAL {LATEST_CUTOFF}")
    return F.coalesce(late, F.lit(False))


def future_cutoff_lines(lines: DataFrame) -> DataFrame:
    """Lines whose cutoff date is too far after their arrival to be right, for follow-up."""
    return lines.where(_is_future_cutoff())


def cutoff_window_counts(lines: DataFrame, lateness: str = CUTOFF_LATENESS,
                         width: str = CUTOFF_WINDOW) -> DataFrame:
    """Enrollments per cutoff-date window, closed by a watermark on the cutoff date.

    A line landed twice counts once. Lines without a valid cutoff date have no event time and are left out, and so
    are those dated more than ``LATEST_CUTOFF`` after they arrived (see
    :func:`future_cutoff_lines`), which would close all windows before their time.
    Lines arriving after their window closed are dropped.
    """
    timed = lines.withColumn("cutoff_ts", _cutoff_midnight()).where(
        F.col("cutoff_ts").isNotNull() & ~_is_future_cutoff()
    )
    return (
        _unique_lines(timed)
        .withWatermark("cutoff_ts", lateness)
        .groupBy(F.window("cutoff_ts", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("enrollments"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "enrollments"
        )
    )


def _versioned_writer(out_dir: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform else batch
        result.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id:012d}")
    return write


def _accumulating_writer(out_dir: str, totals, keys: list[str]):
    """foreachBatch writer adding a batch's per-key totals to the previous version.

    Version ``batch_id`` = version before it + this batch's totals, so a
    retried batch rewrites the same version and nothing is counted twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = totals(batch)
        previous = _version_before(spark, out_dir, batch_id)
        if previous is not None:
            measures = [c for c in delta.columns if c not in keys]
            delta = previous.unionByName(delta).groupBy(*keys).agg(
                *[F.sum(c).alias(c) for c in measures]
            )
        delta.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id:012d}")
    return write


def _version_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    try:
        versions = spark.read.parquet(out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    newest = versions.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def latest_version(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete result version written to ``out_dir``."""
    versions = spark.read.parquet(out_dir)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def run_available(query_df: DataFrame, out_dir: str, checkpoint: str, mode: str,
                  transform=None, append: bool = False) -> None:
    """Process everything available now, then stop."""
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if append:
        writer = writer.foreachBatch(
            lambda b, i: b.write.mode("overwrite").parquet(f"{out_dir}/batch_id={i:012d}")
        )
    else:
        writer = writer.foreachBatch(_versioned_writer(out_dir, transform))
    writer.trigger(availableNow=True).start().awaitTermination()


def work_dirs(spark: SparkSession, name: str, data_dir: str, out_dir: str | None,
               checkpoint: str | None):
    base = shared_dir(spark, "streams", name, STATE_VERSION, source_key(data_dir))
    return out_dir or f"{base}/output", checkpoint or f"{base}/checkpoint"


def streaming_daily_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep intake per day and workshop current over the landing folder; return the latest."""
    out_dir, checkpoint = work_dirs(spark, "daily_intake", data_dir, out_dir, checkpoint)
    stream = line_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    run_available(daily_intake(stream), out_dir, checkpoint, "complete")
    return latest_version(spark, out_dir)


def streaming_workshop_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running totals per workshop over the landing folder; return the latest.

    Two queries keep two small per-workshop tables current: one adds each
    batch's distinct lines and revenue, the other each batch's newly seen
    students.  A batch costs work in proportion to its own lines.
    """
    out_dir, checkpoint = work_dirs(spark, "workshop_totals", data_dir, out_dir, checkpoint)
    keys = ["workshop"]
    started = [
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .foreachBatch(_accumulating_writer(f"{out_dir}/{name}", totals, keys))
        .trigger(availableNow=True)
        .start()
        for name, stream, totals in (
            ("lines", workshop_line_deltas(
                line_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)), _line_totals),
            ("students", workshop_new_students(
                line_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)), _student_totals),
        )
    ]
    for query in started:
        query.awaitTermination()
    lines = _latest_or_empty(spark, f"{out_dir}/lines",
                             f"workshop string, enrollments bigint, revenue decimal(38,{MONEY_SCALE}), "
                             "exact_lines bigint, rough_revenue double, priced_lines bigint")
    students = _latest_or_empty(spark, f"{out_dir}/students", "workshop string, unique_students bigint")
    joined = lines.alias("l").join(
        students.alias("s"), F.col("l.workshop").eqNullSafe(F.col("s.workshop")), "left"
    )
    return joined.select(
        F.col("l.workshop").alias("workshop"),
        F.col("l.enrollments").alias("enrollments"),
        F.when(F.col("l.exact_lines") == F.col("l.priced_lines"), F.col("l.revenue").cast("double"))
        .otherwise(F.col("l.rough_revenue")).alias("revenue"),
        F.coalesce(F.col("s.unique_students"), F.lit(0).cast("bigint")).alias("unique_students"),
    )


def _latest_or_empty(spark: SparkSession, out_dir: str, empty_schema: str) -> DataFrame:
    try:
        return latest_version(spark, out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], empty_schema)
        raise


def streaming_cutoff_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed weekly cutoff-date windows over the landing folder; return all emitted.

    They are in the folder ``counts`` of ``out_dir``. Lines left out because their cutoff date is
    too far after their arrival are listed in ``future_lines`` beside it.
    """
    out_dir, checkpoint = work_dirs(spark, "cutoff_windows", data_dir, out_dir, checkpoint)
    stream = line_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    for name, result in (
        ("future_lines", _unique_lines(future_cutoff_lines(stream))),
        ("counts", cutoff_window_counts(stream)),
    ):
        run_available(result, f"{out_dir}/{name}", f"{checkpoint}/{name}", "append", append=True)
    try:
        return spark.read.parquet(f"{out_dir}/counts").drop("batch_id")
    except Exception as exc:  # no window closed yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame(
                [], "window_start timestamp, window_end timestamp, enrollments bigint"
            )
        raise


STREAMING_DAILY_INTAKE_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS intake_day, workshop, count(*) AS lines
FROM (SELECT DISTINCT extract_id, line_no, loaded_at, workshop FROM enrollment_raw)
GROUP BY 1, 2
"""

STREAMING_WORKSHOP_TOTALS_SQL = """
SELECT workshop, count(*) AS enrollments,
       CAST(sum(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(38,3))) AS DOUBLE) AS revenue,
       count(DISTINCT student_id) AS unique_students
FROM (SELECT DISTINCT extract_id, line_no, workshop, student_id, total_price FROM enrollment_raw)
GROUP BY workshop
"""
