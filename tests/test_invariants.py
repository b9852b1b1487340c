"""Invariants, brute-force checks and round trips of the jobs."""

import datetime as dt
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.operators import approx, cleaning, joins, marts, order_stats, quality, reports
from enrollkit.plans import publish, store
from enrollkit.session import shared_dir
from enrollkit.sinks import latest_published
from enrollkit.sources.tables import enrollment_raw, enrollment_store
from tests.compare import normalise

AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0)


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return enrollment_raw(spark, small_dir)


def _rows(df, rel_tol=0.0):
    return normalise([tuple(r) for r in df.collect()], rel_tol)


def test_group_counts_sum_to_row_count(raw):
    total = reports.row_count(raw).first()["enrollments"]
    for report in (reports.enrollments_by_sex, reports.workshop_totals, reports.period_district_counts,
                   reports.age_group_summary, marts.mart_demographic):
        assert report(raw).agg(F.sum("enrollments")).first()[0] == total


def test_results_do_not_depend_on_partitioning(raw):
    # Sums and means are exact; only the sample standard deviation is a
    # floating-point aggregate, compared to 12 significant digits.
    for report, tol in ((marts.mart_pricing, 0.0), (marts.mart_geographic, 0.0),
                        (reports.resident_discount, 0.0), (reports.describe_prices, 1e-12)):
        a = _rows(report(raw.repartition(1)), tol)
        b = _rows(report(raw.repartition(13, "venue")), tol)
        assert a == b


def test_district_pairs_equal_the_line_self_join(raw):
    a = raw.alias("a")
    b = raw.alias("b")
    brute = (
        a.join(b, F.col("a.workshop") == F.col("b.workshop"))
        .where(F.col("a.district") != F.col("b.district"))
        .groupBy(F.col("a.workshop").alias("workshop"), F.col("a.district").alias("district_a"),
                 F.col("b.district").alias("district_b"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    assert _rows(joins.self_join_districts(raw)) == _rows(brute)


def test_summary_joins_fan_out_like_plain_joins(raw):
    plain = joins.join_summary(raw.select("workshop", "student_id"),
                               reports.workshop_totals(raw).select("workshop", "enrollments"),
                               ["workshop"], max_broadcast_rows=0, salt_buckets=7)
    broadcast = joins.join_summary(raw.select("workshop", "student_id"),
                                   reports.workshop_totals(raw).select("workshop", "enrollments"),
                                   ["workshop"])
    assert _rows(plain) == _rows(broadcast)
    assert broadcast.count() == raw.where(F.col("workshop").isNotNull()).count()


@pytest.mark.parametrize("values", [
    [], [5.0], [3.0, 1.0], [2.0, 2.0, 2.0, 9.0], [1.5, None, -4.0, 1e8, 1.5, 0.0, None, 7.25],
    [float(v) for v in range(1001)] + [7.0] * 500,
])
def test_exact_median_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = order_stats.exact_median(df, "x").first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        assert got == float(np.median(present))


def test_exact_median_of_prices(raw):
    prices = [r[0] for r in raw.select("total_price").collect() if r[0] is not None]
    assert order_stats.exact_median(raw, "total_price").first()[0] == float(np.median(prices))


def test_approximate_distinct_students_within_tolerance(spark, data_root):
    raw = enrollment_raw(spark, f"{data_root}/sf0.01")
    est = {r["workshop"]: (r["enrollments"], r["est_students"])
           for r in approx.approx_unique_students(raw).collect()}
    exact = {r["workshop"]: (r["enrollments"], r["unique_students"])
             for r in marts.mart_workshop_summary(raw).collect()}
    assert est.keys() == exact.keys()
    for w, (n, e) in est.items():
        assert n == exact[w][0]
        true = exact[w][1]
        assert abs(e - true) <= max(0.06 * true, 3)


def test_approximate_quartiles_are_close_in_rank(raw):
    out = approx.approx_price_quartiles(raw).collect()
    by_workshop = {}
    for r in raw.where(F.col("total_price").isNotNull()).select("workshop", "total_price").collect():
        by_workshop.setdefault(r[0], []).append(r[1])
    for r in out:
        values = sorted(by_workshop[r["workshop"]])
        n = len(values)
        assert r["enrollments"] == n and r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_approximate_median_rank(raw):
    values = sorted(r[0] for r in raw.select("total_price").collect() if r[0] is not None)
    got = approx.approx_price_median(raw).first()[0]
    target = math.ceil(len(values) / 2)
    positions = [i + 1 for i, x in enumerate(values) if x == got]
    assert min(abs(p - target) for p in positions) <= max(1, 0.001 * len(values))


def test_valid_and_quarantined_rows_make_up_the_cleaned_rows(raw):
    clean = cleaning.clean_enrollments(raw)
    assert quality.valid_rows(clean).count() + quality.quarantined_rows(clean).count() == clean.count()


def test_build_stored_table(spark, small_dir, scratch_dir):
    stored = store.build_stored_table(spark, small_dir, as_of=AS_OF, target=scratch_dir)
    clean = cleaning.clean_enrollments(enrollment_raw(spark, small_dir))
    assert stored.columns == list(S.STORED_COLUMNS)
    assert stored.schema == S.STORED_SCHEMA
    n = stored.count()
    assert n == quality.valid_rows(clean).count()
    assert stored.select("id").distinct().count() == n
    assert stored.where((F.col("created_at") != AS_OF) | (F.col("updated_at") != AS_OF)).count() == 0
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantine.count() + n == clean.count()
    counts = spark.read.parquet(f"{scratch_dir}/rule_failures")
    assert counts.count() == 22
    assert _rows(counts) == _rows(quality.constraint_failure_counts(clean))
    with pytest.raises(store.RejectedRowsError):
        store.build_stored_table(spark, small_dir, as_of=AS_OF, target=f"{scratch_dir}/again",
                                 fail_fast=True)


def test_load_times_do_not_shift_with_the_session_zone(spark, small_dir, scratch_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        stamped = store.stamp_rows(spark, small_dir, as_of=AS_OF, target=scratch_dir)
        values = {r[0] for r in stamped.select("created_at").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert values == {AS_OF}


def test_stamp_rows_ids_are_unique_and_stable(spark, small_dir, scratch_dir):
    stamped = store.stamp_rows(spark, small_dir, as_of=AS_OF, target=scratch_dir)
    first = _rows(stamped.select("id", "student_id"))
    assert stamped.select("id").distinct().count() == stamped.count()
    assert _rows(stamped.select("id", "student_id")) == first


def test_snapshot_replace_load(spark, small_dir, scratch_dir):
    result = store.snapshot_replace_load(spark, small_dir, as_of=AS_OF, store_path=f"{scratch_dir}/store")
    old = enrollment_store(spark, small_dir)
    clean = cleaning.clean_enrollments(enrollment_raw(spark, small_dir))
    new = quality.valid_rows(clean)
    new_dates = {r[0] for r in new.select("cutoff_date").distinct().collect()}
    kept = old.where(~F.col("cutoff_date").isin(list(new_dates)))
    assert result.count() == kept.count() + new.count()
    assert result.select("id").distinct().count() == result.count()
    assert _rows(result.join(kept.select("id"), "id", "left_semi")) == _rows(kept)
    first_load = _rows(result.drop("id"))
    again = store.snapshot_replace_load(spark, small_dir, as_of=AS_OF, store_path=f"{scratch_dir}/store")
    assert _rows(again.drop("id")) == first_load


def test_clustered_write_round_trip_and_layout(spark, small_dir, scratch_dir):
    import glob
    import pyarrow.parquet as pq

    out = store.clustered_write(spark, small_dir, target=scratch_dir)
    assert _rows(out) == _rows(enrollment_store(spark, small_dir))
    local = scratch_dir.replace("file:", "")
    folders = glob.glob(f"{local}/period_folder=*")
    assert folders
    for path in glob.glob(f"{local}/period_folder=*/*.parquet"):
        table = pq.read_table(path, columns=["workshop", "age", "sex"]).to_pylist()
        keys = [((r["workshop"] is not None, r["workshop"]), (r["age"] is not None, r["age"]),
                 (r["sex"] is not None, r["sex"])) for r in table]
        assert keys == sorted(keys)


def test_clustered_write_keeps_empty_periods_and_narrow_date_ranges(spark, small_dir, scratch_dir):
    import glob
    import pyarrow.parquet as pq

    from enrollkit.sinks import clustered_write

    rows = enrollment_store(spark, small_dir)
    rows = rows.withColumn("period", F.when(F.col("id") % 3 == 0, "").when(F.col("id") % 3 == 1, "2024-1"))
    clustered_write(rows, scratch_dir, num_partitions=12)
    written = spark.read.schema(S.STORED_SCHEMA).parquet(scratch_dir).select(*rows.columns)
    assert _rows(written) == _rows(rows)
    dates = rows.select("cutoff_date").distinct().count()
    files = glob.glob(f"{scratch_dir}/period_folder=*/*.parquet")
    ranges = [len(set(pq.read_table(f, columns=["cutoff_date"], partitioning=None)["cutoff_date"].to_pylist())) for f in files]
    assert len(files) >= 12 and sum(ranges) / len(ranges) < dates / 2


def test_snapshot_load_stopped_half_way_changes_nothing(spark, small_dir, scratch_dir, monkeypatch):
    from enrollkit.sinks import snapshots

    def stop(*_):
        raise KeyboardInterrupt

    path, expected = f"{scratch_dir}/store", store.snapshot_replace_load(spark, small_dir, as_of=AS_OF)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(snapshots, "_commit", stop)  # rows of the first filling are written, but not committed
        store.snapshot_replace_load(spark, small_dir, as_of=AS_OF, store_path=path)
    assert not snapshots.has_loads(spark, path)
    snapshots.replace_dates(enrollment_store(spark, small_dir), path)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(snapshots, "_commit", stop)  # now the new load is written, but not committed
        store.snapshot_replace_load(spark, small_dir, as_of=AS_OF, store_path=path)
    assert _rows(snapshots.current_rows(spark, path, S.STORED_SCHEMA)) == _rows(enrollment_store(spark, small_dir))
    again = store.snapshot_replace_load(spark, small_dir, as_of=AS_OF, store_path=path)
    assert _rows(again.drop("id")) == _rows(expected.drop("id"))


def test_publish_marts_round_trip(spark, small_dir, scratch_dir):
    summary = publish.publish_marts(spark, small_dir, target=scratch_dir)
    assert summary.count() == 5
    run_dir = latest_published(spark, scratch_dir)
    raw = enrollment_raw(spark, small_dir)
    for name, build in marts.MARTS.items():
        assert _rows(spark.read.parquet(f"{run_dir}/{name}")) == _rows(build(raw))


def test_a_cluster_must_name_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session, "tables")


def test_failed_publish_keeps_the_previous_run(spark, raw, scratch_dir):
    from enrollkit.sinks import latest_published, publish_tables

    good = {"workshop_totals": reports.workshop_totals(raw), "row_count": reports.row_count(raw)}
    first = publish_tables(spark, good, scratch_dir)
    assert latest_published(spark, scratch_dir) == first
    failing = raw.select(F.when(F.col("line_no") > 0, F.raise_error(F.lit("write failed"))).alias("x"))
    with pytest.raises(Exception):
        publish_tables(spark, {**good, "broken": failing}, scratch_dir)
    assert latest_published(spark, scratch_dir) == first
