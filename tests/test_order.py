"""Display order of the ranked reports (row-set checks elsewhere ignore order)."""

import pytest

from enrollkit.plans import reports as jobs
from enrollkit.plans import store


def _key_none_first(v):
    return (v is not None, v)


def _key_none_last(v):
    return (v is None, v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return keys == sorted(keys)


def test_popularity_largest_first(spark, data_dir):
    for job in (jobs.workshop_popularity, jobs.district_popularity, jobs.price_tier_counts):
        rows = job(spark, data_dir).collect()
        assert _is_sorted(rows, lambda r: -r["enrollments"])


def test_adult_price_ranking_by_mean_price(spark, data_dir):
    rows = jobs.adult_price_ranking(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: (r["avg_price"] is None, -(r["avg_price"] or 0)))


def test_district_workshop_ranking(spark, data_dir):
    rows = jobs.district_workshop_ranking(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: (_key_none_first(r["district"]), -r["enrollments"]))


def test_top_prices_order(spark, data_dir):
    rows = jobs.top_prices(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: (r["total_price"] is None, -(r["total_price"] or 0),
                                       _key_none_first(r["workshop"])))


def test_stored_views_order(spark, data_dir):
    rows = store.view_enrollment_summary(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: -r["enrollments"])
    rows = store.view_geographic_distribution(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: -r["enrollments"])
    rows = store.view_demographic_bands(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: (r["age_group"], _key_none_last(r["sex"])))


def test_preview_order(spark, data_dir):
    rows = jobs.preview(spark, data_dir).collect()
    assert len(rows) == 20
    assert _is_sorted(rows, lambda r: (r["extract_id"], r["line_no"]))
