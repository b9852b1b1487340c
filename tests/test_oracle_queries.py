"""Each report job against an independent DuckDB statement over the same tables."""

import pytest

from enrollkit.operators import (
    marts,
)
from enrollkit.plans import store
from enrollkit.streaming import intake
from tests.compare import assert_same

# Sample standard deviations are floating-point sums of squares; compare to 12 digits.
TOLERANT = {"price_statistics": 1e-12, "describe_prices": 1e-12}


def test_typed_workshop_summary_values(spark, small_dir, scratch_dir):
    import datetime as dt

    as_of = dt.datetime(2025, 1, 31, 8, 0)
    out = store.typed_workshop_summary(spark, small_dir, as_of=as_of, target=scratch_dir)
    assert out.select("id").distinct().count() == out.count()
    assert out.where(out.analyzed_at != as_of).count() == 0
    assert_same(out.drop("id", "analyzed_at"), small_dir, marts.TYPED_WORKSHOP_SUMMARY_VALUES_SQL)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected").collect()
    assert [r["reason"] for r in rejected if r["workshop"] is None] == ["workshop_not_null"]


def test_streaming_totals_match(spark, odd_dir, scratch_dir):
    daily = intake.streaming_daily_intake(spark, odd_dir, out_dir=f"{scratch_dir}/d", checkpoint=f"{scratch_dir}/dc")
    assert_same(daily, odd_dir, intake.STREAMING_DAILY_INTAKE_SQL)
    totals = intake.streaming_workshop_totals(spark, odd_dir, out_dir=f"{scratch_dir}/t", checkpoint=f"{scratch_dir}/tc")
    assert_same(totals, odd_dir, intake.STREAMING_WORKSHOP_TOTALS_SQL)
