"""Tariff periods and changes between extracts."""

import datetime as dt
import random
from collections import Counter

import pytest

from enrollkit.operators import changes, tariffs
from enrollkit.plans import registers
from tests.compare import assert_same
from tests.lines import landed_lines

CASES = {
    "tariff_periods": (registers.tariff_periods, tariffs.TARIFF_PERIODS_SQL),
    "enrollment_changes": (registers.enrollment_changes, changes.ENROLLMENT_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_dir, odd_dir, name):
    job, sql = CASES[name]
    for data_dir in (small_dir, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def test_outdated_charges_add_up_to_the_periods(spark, small_dir):
    periods = registers.tariff_periods(spark, small_dir)
    late = registers.outdated_charges(spark, small_dir)
    key = ["workshop", "venue", "valid_from"]
    counts = {tuple(r[:3]): r[3] for r in late.groupBy(key).count().collect()}
    assert counts == {tuple(r[:3]): r[3] for r in periods.where("outdated > 0").select(*key, "outdated").collect()}
    assert late.select("extract_id", "line_no").distinct().count() == sum(counts.values())


def test_periods_equal_a_scan_of_each_workshop(spark):
    rng = random.Random(8)
    days = [f"2024{m:02}01" for m in range(1, 10)] + ["20240231", None]
    rows = [
        {
            "workshop": rng.choice(["Yoga", " yoga ", "Chess", None]), "venue": "A", "cutoff_date": rng.choice(days),
            "resident_price": rng.choice([10.0, 10.004, 20.0, None]), "public_price": rng.choice([30.0, 40.0]),
            "total_price": rng.choice([10.0, 20.0, 30.0, 40.0, 50.0, None]),
        }
        for _ in range(160)
    ]
    expected = {}
    for name in ("YOGA", "CHESS"):
        lines = [
            (dt.datetime.strptime(r["cutoff_date"], "%Y%m%d").date(), r["resident_price"] and round(r["resident_price"], 2),
             r["public_price"], r["total_price"])
            for r in rows
            if (r["workshop"] or "").strip().upper() == name and r["cutoff_date"] not in ("20240231", None)
        ]
        held, used, current = None, set(), None
        for day in sorted({x[0] for x in lines}):
            seen = Counter((x[2], x[1]) for x in lines if x[0] == day and x[1] is not None)
            if seen and min((-n, *p) for p, n in seen.items())[1:] != held:
                used |= set(held or ())
                held = min((-n, *p) for p, n in seen.items())[1:]
                if current:
                    expected[current][0] = day - dt.timedelta(days=1)
                current = (name, day)
                expected[current] = [None, held[1], held[0], 0, 0]
            if current:
                today = [x[3] for x in lines if x[0] == day]
                expected[current][3] += len(today)
                expected[current][4] += sum(t in used and t not in held for t in today)
    raw = landed_lines(spark, rows)
    found = tariffs.tariff_periods(raw.union(raw)).collect()
    assert {(r.workshop, r.valid_from): [r.valid_to, *r[4:]] for r in found} == expected


def test_lines_are_dealt_out_once_to_be_compared(spark, small_dir):
    found = registers.enrollment_changes(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # By line to drop copies, then by enrollment.
    assert plan.count("Exchange hashpartitioning") == 2
