"""Sums and means of money against values worked out by hand."""

from decimal import Decimal

import pytest

from enrollkit.functions import exact_mean, exact_sum, half_up_mean
from enrollkit.operators.audits import mischarged_enrollments


@pytest.mark.parametrize(
    "values, total, mean, rounded",
    [
        ([0.004, 0.004, 0.007], 0.015, 0.005, "0.01"),
        ([10.005, 10.0], 20.005, 10.0025, "10.00"),
        ([0.0004, 0.0004, None], 0.0008, 0.0004, "0.00"),
        ([-0.005], -0.005, -0.005, "-0.01"),
        ([0.1, 0.2], 0.3, 0.15, "0.15"),
        ([1e36, 1e36], 2e36, 1e36, None),
        ([None], None, None, None),
    ],
)
def test_hand_worked_values(spark, values, total, mean, rounded):
    df = spark.createDataFrame([(x,) for x in values], "x double")
    row = df.agg(exact_sum("x"), exact_mean("x"), half_up_mean("x")).first()
    assert tuple(row) == (total, mean, rounded and Decimal(rounded))


def test_mischarged_lines(spark):
    # Made-up charges: total, resident and public price, then the expected price and difference.
    cases = [
        (79.995, 80.0, 90.0, None), (85.0, 80.0, 90.0, (80.0, 5.0)), (85.0, 90.0, 80.0, (80.0, 5.0)),
        (89.0, 80.0, 90.0, (90.0, -1.0)), (0.0, None, 5.0, (5.0, -5.0)), (7.0, 5.0, None, (5.0, 2.0)),
        (None, 1.0, 2.0, None), (3.0, None, None, None), (80.1, 79.95, 99.0, (79.95, 0.15)), (0.0, 0.0, 5.0, None),
    ]
    rows = [(1, i, "s", "w", None, *case[:3]) for i, case in enumerate(cases)]
    names = "extract_id long, line_no int, student_id string, workshop string, period string, total_price double, resident_price double, public_price double"
    found = mischarged_enrollments(spark.createDataFrame(rows + rows[:3], names)).collect()
    assert {r.line_no: (r.expected_price, r.difference) for r in found} == {i: c[3] for i, c in enumerate(cases) if c[3]}
    assert len(found) == 6
