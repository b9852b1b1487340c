"""Streaming jobs against batch computations of the same results."""

import pytest
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.sources.tables import enrollment_raw
from enrollkit.streaming import intake
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def dirs(scratch_dir):
    return f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"


def test_daily_intake_counts_each_line_once(spark, small_dir, dirs):
    out, cp = dirs
    got = intake.streaming_daily_intake(spark, small_dir, out_dir=out, checkpoint=cp)
    raw = enrollment_raw(spark, small_dir)
    expected = (
        raw.dropDuplicates(list(S.LINE_KEY))
        .groupBy(F.to_date("loaded_at").alias("intake_day"), "workshop")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    assert _rows(got) == _rows(expected)
    # A restart from the saved progress finds nothing new and counts nothing twice.
    again = intake.streaming_daily_intake(spark, small_dir, out_dir=out, checkpoint=cp)
    assert _rows(again) == _rows(expected)


def test_workshop_totals(spark, small_dir, dirs):
    out, cp = dirs
    got = intake.streaming_workshop_totals(spark, small_dir, out_dir=out, checkpoint=cp)
    lines = enrollment_raw(spark, small_dir).dropDuplicates(list(S.LINE_KEY))
    expected = lines.groupBy("workshop").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.sum(F.col("total_price").cast("decimal(38,3)")).cast("double").alias("revenue"),
        F.count_distinct("student_id").alias("unique_students"),
    )
    assert _rows(got.select("workshop", "enrollments", "revenue", "unique_students")) == _rows(expected)


def test_stream_over_arriving_files(spark, small_dir, scratch_dir):
    """Lines arriving as several files, copies split across them, are counted once."""
    raw = enrollment_raw(spark, small_dir)
    landing = f"{scratch_dir}/landing"
    days = sorted(r[0] for r in raw.select(F.to_date("loaded_at")).distinct().collect())
    half = days[len(days) // 2]
    early = raw.where(F.to_date("loaded_at") < half)
    late = raw.where(F.to_date("loaded_at") >= half)
    early.coalesce(1).write.parquet(f"{landing}/part1")
    copies = early.limit(50)
    late.unionAll(copies).coalesce(1).write.parquet(f"{landing}/part2")
    import glob
    import os
    import shutil

    local = scratch_dir.replace("file:", "")
    os.makedirs(f"{local}/source", exist_ok=True)
    for i, part in enumerate(("part1", "part2")):
        for j, path in enumerate(sorted(glob.glob(f"{local}/landing/{part}/*.parquet"))):
            shutil.copy(path, f"{local}/source/enrollment_raw-{i}-{j}.parquet")
    got = intake.streaming_daily_intake(
        spark, f"{scratch_dir}/source", out_dir=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/cp",
        max_files_per_trigger=1,
    )
    unique = raw.dropDuplicates(list(S.LINE_KEY))
    expected = (
        unique.groupBy(F.to_date("loaded_at").alias("intake_day"), "workshop")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    assert _rows(got) == _rows(expected)
    totals = intake.streaming_workshop_totals(
        spark, f"{scratch_dir}/source", out_dir=f"{scratch_dir}/tout", checkpoint=f"{scratch_dir}/tcp",
        max_files_per_trigger=1,
    )
    expected_totals = unique.groupBy("workshop").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.sum(F.col("total_price").cast("decimal(38,3)")).cast("double").alias("revenue"),
        F.count_distinct("student_id").alias("unique_students"),
    )
    assert _rows(totals) == _rows(expected_totals)
    versions = spark.read.parquet(f"{scratch_dir}/tout/lines").select("batch_id").distinct().count()
    assert versions >= 2


def test_cutoff_windows_are_weekly_counts(spark, small_dir, dirs):
    out, cp = dirs
    got = intake.streaming_cutoff_window_counts(spark, small_dir, out_dir=out, checkpoint=cp)
    for r in got.collect():
        assert (r["window_end"] - r["window_start"]).days == 7
        assert r["enrollments"] > 0


def test_cutoff_windows_equal_closed_batch_windows(spark, odd_dir, dirs):
    from enrollkit.functions import compact_date

    out, cp = dirs
    got = intake.streaming_cutoff_window_counts(spark, odd_dir, out_dir=out, checkpoint=cp)
    timed = enrollment_raw(spark, odd_dir).dropDuplicates(list(S.LINE_KEY)).withColumn(
        "ts", compact_date("cutoff_date").cast("timestamp")
    ).where(F.col("ts").isNotNull())
    newest = timed.agg(F.max("ts")).first()[0]
    lateness_days = int(intake.CUTOFF_LATENESS.split()[0])
    import datetime as dt

    watermark = newest - dt.timedelta(days=lateness_days)
    expected = (
        timed.groupBy(F.window("ts", intake.CUTOFF_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("enrollments"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "enrollments")
        .where(F.col("window_end") <= F.lit(watermark))
    )
    assert _rows(got) == _rows(expected)


def test_intake_days_are_utc_dates_in_any_session_zone(spark, small_dir, scratch_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        got = _rows(intake.streaming_daily_intake(
            spark, small_dir, out_dir=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/cp"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    raw = enrollment_raw(spark, small_dir)
    expected = (
        raw.dropDuplicates(list(S.LINE_KEY))
        .groupBy(F.to_date("loaded_at").alias("intake_day"), "workshop")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    assert got == _rows(expected)
