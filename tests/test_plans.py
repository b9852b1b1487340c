"""Plan shape: built-ins only, no Cartesian products, top-k and pushdown where expected."""

import pytest

from enrollkit.operators import marts
from enrollkit.plans import store
from enrollkit.plans import reports as jobs
from enrollkit.sources.tables import enrollment_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.workshop_demographics, jobs.mart_workshop_summary, jobs.join_age_group,
    jobs.join_popular_workshops, jobs.self_join_districts, jobs.top_prices_per_workshop,
    jobs.price_metrics, jobs.describe_prices,
    store.view_enrollment_summary, store.quarantined_rows,
])
def test_no_python_and_no_cartesian_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_top_k_operators(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.top_prices(spark, small_dir))
    assert "WindowGroupLimit" in _plan(jobs.top_prices_per_workshop(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.older_enrollments(spark, small_dir))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,25)]" in plan
    assert "ReadSchema: struct<age:int,workshop:string>" in plan


def test_summary_joins_broadcast_the_checked_summary(spark, small_dir):
    for job in (jobs.join_age_group, jobs.join_popular_workshops):
        plan = _plan(job(spark, small_dir))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_marts_read_only_their_columns(spark, small_dir):
    plan = _plan(marts.mart_workshop_summary(enrollment_raw(spark, small_dir)))
    assert "ReadSchema: struct<student_id:string,age:int,workshop:string,venue:string,total_price:double>" in plan
    plan = _plan(jobs.self_join_districts(spark, small_dir))
    assert "ReadSchema: struct<workshop:string,district:string>" in plan
