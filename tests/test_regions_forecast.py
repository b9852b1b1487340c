"""Regional totals and term forecasts."""

import pytest

from enrollkit.operators import regions
from enrollkit.operators.forecast import forecast_errors, term_demand_forecast
from enrollkit.plans import registers
from enrollkit.sources.tables import enrollment_store
from tests.compare import duck_rows

REGIONS_SQL = """
SELECT 4 - bit_count(grouping_id(department, province, district, geo_code)) AS level, department, province, district,
       geo_code, count(*) AS enrollments, sum(total_price) AS revenue, count(DISTINCT student_id) AS students
FROM enrollment_store GROUP BY ROLLUP (department, province, district, geo_code)
"""


def test_regional_totals(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        expected = {tuple(r[:5]): r[5:] for r in duck_rows(data_dir, REGIONS_SQL)[1]}
        found = {tuple(r[:5]): tuple(r[5:]) for r in registers.regional_student_totals(spark, data_dir).collect()}
        assert found.keys() == expected.keys()
        for key, (enrollments, revenue, students) in expected.items():
            assert found[key][:2] == (enrollments, revenue)
            assert abs(found[key][2] - students) <= 1 + 0.05 * students


def test_summaries_of_two_loads_add_up(spark, small_dir):
    store = enrollment_store(spark, small_dir)
    old, new = (regions.regional_summaries(store.where(f"id % 2 = {i}")) for i in (0, 1))
    both = regions.regional_student_totals(old.union(new)).where("level = 0").first()
    assert both.enrollments == store.count()
    assert abs(both.students / store.select("student_id").distinct().count() - 1) < 0.05


def taken(spark, students: dict):
    """Made-up enrollments with the given number of students per workshop and term from 2020-1 on."""
    rows = [
        (f"s{n}", workshop, f"{2020 + t // 2}-{t % 2 + 1}")
        for workshop, terms in students.items()
        for t, size in enumerate(terms)
        for n in range(size)
    ]
    return spark.createDataFrame(rows + rows[:9], "student_id string, workshop string, period string")


@pytest.mark.parametrize("terms", [[30] * 6, [30, 10] * 4, [7, 7, 7, 7, 7, 7, 7]])
def test_steady_and_yearly_demand_goes_on(spark, terms):
    sizes = {"A": terms, "B": [3 * n for n in terms]}
    for r in term_demand_forecast(taken(spark, sizes)).collect():
        history = sizes[r.workshop]
        assert r.last_students == history[-1]
        assert r.period == f"{2020 + len(terms) // 2}-{len(terms) % 2 + 1}"
        assert abs(r.forecast / history[-2] - 1) < 0.1 and abs(r.backtest / history[-1] - 1) < 0.1


def test_terms_without_any_lines_are_passed_over(spark):
    found = term_demand_forecast(taken(spark, {"A": [6, 0, 0, 6, 0, 6], "B": [9, 0, 0, 9, 0, 9]})).collect()
    assert {(r.workshop, r.period, round(r.forecast)) for r in found} == {("A", "2023-1", 6), ("B", "2023-1", 9)}


def test_new_ended_and_odd_workshops(spark):
    df = taken(spark, {"old": [5, 5, 5, 5, 0, 0], "new": [0, 0, 0, 0, 0, 8], "going on": [4] * 6})
    odd = spark.createDataFrame([("x", "w", "2030-3"), ("", "w", "2030-1"), (None, "w", None)], df.schema)
    found = {r.workshop: r for r in term_demand_forecast(df.union(odd)).collect()}
    assert set(found) == {"OLD", "NEW", "GOING ON"}
    assert (found["OLD"].last_students, found["OLD"].forecast) == (0, 0)
    assert (found["NEW"].forecast, found["NEW"].backtest) == (8, None)
    assert term_demand_forecast(df.where("false")).count() == 0
    assert tuple(forecast_errors(taken(spark, {"A": [4, 8] * 4})).first())[0::2] == (8, 4)


def test_stored_demand(spark, small_dir):
    rows = registers.term_demand_forecast(spark, small_dir).collect()
    assert rows and all(r.forecast >= 0 for r in rows) and len({r.period for r in rows}) == 1
    errors = registers.forecast_errors(spark, small_dir).first()
    assert 0 < errors.repeat_error < errors.students + sum(r.last_students for r in rows)
