"""Jobs over input that arrives late, in another order or in other files."""

import os
import time
from urllib.parse import urlparse

from pyspark.sql import functions as F

from enrollkit.operators.audits import mischarged_enrollments
from enrollkit.operators.order_stats import exact_median
from enrollkit.plans import reports, store
from enrollkit.sources.tables import enrollment_raw
from enrollkit.streaming import intake
from tests.compare import normalise
from tests.lines import landed_lines


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _newest_first(raw, folder):
    """Three folders of part files, the newest lines with the oldest file times."""
    cuts = raw.select(F.percentile_approx(F.col("loaded_at").cast("long"), [0.33, 0.66])).first()[0]
    part = F.when(F.col("loaded_at").cast("long") > cuts[1], 0).when(F.col("loaded_at").cast("long") > cuts[0], 1).otherwise(2)
    for i in range(3):
        path = f"{folder}/enrollment_raw_{i}.parquet"
        raw.where(part == i).repartition(2).write.parquet(path)
        for name in os.listdir(urlparse(path).path):
            os.utime(f"{urlparse(path).path}/{name}", (time.time() - 1000 + 100 * i,) * 2)


def test_streams_count_lines_that_arrive_newest_first(spark, small_dir, scratch_dir):
    raw = enrollment_raw(spark, small_dir)
    _newest_first(raw, scratch_dir)
    lines = raw.dropDuplicates(["extract_id", "line_no"]).count()
    daily = intake.streaming_daily_intake(spark, scratch_dir, max_files_per_trigger=2)
    assert daily.agg(F.sum("lines")).first()[0] == lines
    totals = intake.streaming_workshop_totals(spark, scratch_dir, max_files_per_trigger=2)
    assert totals.agg(F.sum("enrollments")).first()[0] == lines
    again = intake.streaming_workshop_totals(spark, scratch_dir)
    assert again.agg(F.sum("enrollments")).first()[0] == lines


def test_a_far_future_cutoff_date_hides_no_lines(spark, small_dir, scratch_dir):
    raw = enrollment_raw(spark, small_dir)
    wrong = raw.limit(1).withColumn("cutoff_date", F.lit("20991231"))
    assert intake.future_cutoff_lines(wrong).count() == 1
    wrong.write.parquet(f"{scratch_dir}/bad/enrollment_raw_0.parquet")
    raw.union(raw).write.parquet(f"{scratch_dir}/bad/enrollment_raw_1.parquet")
    raw.write.parquet(f"{scratch_dir}/good/enrollment_raw.parquet")
    bad, good = (
        intake.streaming_cutoff_window_counts(
            spark, f"{scratch_dir}/{x}", out_dir=f"{scratch_dir}/{x}_out", max_files_per_trigger=1
        )
        for x in ("bad", "good")
    )
    listed = spark.read.parquet(f"{scratch_dir}/bad_out/future_lines").select(raw.columns)
    assert _rows(listed) == _rows(wrong)
    assert _rows(bad) == _rows(good) and good.count() > 0


def test_marts_and_quarantine_replace_their_own_table(spark, small_dir):
    for job in (reports.mart_pricing, reports.mart_temporal, store.quarantined_rows):
        first = _rows(job(spark, small_dir))
        second = job(spark, small_dir)
        assert first == _rows(second) and len({os.path.dirname(f) for f in second.inputFiles()}) == 1


def test_median_with_many_shuffle_partitions(spark):
    values = spark.range(1, 2001).select(F.col("id").cast("double").alias("x"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        assert exact_median(values, "x").first()[0] == 1000.5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_huge_charges_are_held_against_the_nearer_tariff(spark):
    prices = [(80.0, 100.0, t) for t in (1e18, -1e18, 90.0, 91.0, 89.0)] + [(100.0, 80.0, 1e18), (None, 80.0, 1e18), (80.0, 100.0, None)]
    names = ("resident_price", "public_price", "total_price")
    found = mischarged_enrollments(landed_lines(spark, [dict(zip(names, p)) for p in prices]))
    assert [r.expected_price for r in found.orderBy("line_no").collect()] == [100, 80, 80, 100, 80, 100, 80]
