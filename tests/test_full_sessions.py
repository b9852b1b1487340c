"""Sessions reported once, when they fill up."""

import os
import time
from urllib.parse import urlparse

from pyspark.sql import functions as F

from enrollkit.sources.tables import enrollment_raw, venue_capacity
from enrollkit.streaming.full_sessions import STREAMING_FULL_SESSIONS_SQL, streaming_full_sessions
from tests.compare import assert_same, normalise


def test_matches_duckdb(spark, small_dir, odd_dir, scratch_dir):
    for i, data_dir in enumerate((small_dir, odd_dir)):
        found = streaming_full_sessions(spark, data_dir, f"{scratch_dir}/{i}", f"{scratch_dir}/{i}_progress")
        assert_same(found, data_dir, STREAMING_FULL_SESSIONS_SQL)


def test_no_session_is_reported_again_after_a_restart(spark, small_dir, scratch_dir):
    """Lines arrive in three files by load time, the last one only after a restart."""
    raw = enrollment_raw(spark, small_dir)
    venue_capacity(spark, small_dir).write.parquet(f"{scratch_dir}/venue_capacity.parquet")
    cuts = raw.select(F.percentile_approx(F.col("loaded_at").cast("long"), [0.3, 0.6])).first()[0]
    part = F.when(F.col("loaded_at").cast("long") <= cuts[0], 0).when(F.col("loaded_at").cast("long") <= cuts[1], 1).otherwise(2)
    reported = []
    for parts in ((0, 1), (2,)):
        for i in parts:
            path = f"{scratch_dir}/enrollment_raw_{i}.parquet"
            raw.where(part == i).coalesce(1).write.parquet(path)
            for name in os.listdir(urlparse(path).path):
                os.utime(f"{urlparse(path).path}/{name}", (time.time() - 1000 + 100 * i,) * 2)
        reported.append(normalise(tuple(r) for r in streaming_full_sessions(spark, scratch_dir, max_files_per_trigger=1).collect()))
    assert set(reported[0]) < set(reported[1])
    assert_same(streaming_full_sessions(spark, scratch_dir), small_dir, STREAMING_FULL_SESSIONS_SQL)
