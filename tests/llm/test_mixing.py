import math
from collections import Counter

import numpy as np
import pytest

from enrollkit.llm.mixing import even_weights, mixed, poisson_quantiles


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 7.3, 90.0])
def test_quantiles_follow_the_distribution(mean):
    points = (np.arange(20_000) + 0.5) / 20_000
    counts = Counter(poisson_quantiles(points, mean).tolist())
    for k in range(int(mean) + 5):
        share = math.exp(-mean) * mean**k / math.factorial(k)
        assert abs(counts[k] / 20_000 - share) < 2e-4


def test_large_means():
    counts = poisson_quantiles(np.linspace(0.001, 0.999, 999), 1e6)
    assert abs(counts.mean() - 1e6) < 20 and 900 < counts.std() < 1100


def test_shares_and_rows(spark):
    # Invented sources, one of which holds most rows.
    rows = [(i, f"text {i}", "big" if i % 10 else "small", i) for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(7)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    out = mixed(documents, weights)
    assert out.columns == ["doc_id", "text", "source", "size", "copy"]
    found = out.collect()
    sizes = Counter(r.source for r in found)
    assert abs(sizes["big"] - 10_000) < 500 and abs(sizes["small"] - 10_000) < 500
    assert all(r.text == f"text {r.doc_id}" for r in found)
    copies = Counter(r.doc_id for r in found)
    assert {(r.doc_id, r.copy) for r in found} == {(i, k + 1) for i, n in copies.items() for k in range(n)}
    assert sorted(found) == sorted(mixed(documents.repartition(3), weights).collect())
    order = [r.doc_id for r in found]
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.05


def test_odd_rows(spark):
    rows = [(None, None, None)] * 50 + [(1, "", "a")] * 50 + [(2, "x", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = even_weights(documents, 1.0).unionByName(spark.createDataFrame([("b", -9.0)], "source string, weight double"))
    assert {r.source for r in mixed(documents, weights, total=5000).collect()} == {None, "a"}
    assert mixed(documents.where("false"), weights).count() == 0
    assert mixed(documents, weights.where("false")).count() == 0


def test_columns_named_like_helpers_stay(spark):
    rows = [(i, "x", "a", i, -i, 0.5, 7, "r", 1) for i in range(50)]
    names = "doc_id long, text string, source string, point int, copies int, mean double, copy int, row string, block int"
    documents = spark.createDataFrame(rows, names)
    out = mixed(documents, even_weights(documents), total=500).collect()
    assert {(r.point, r.copies, r.mean, r.row, r.block) for r in out} <= {(i, -i, 0.5, "r", 1) for i in range(50)}
    assert out and max(r.copy for r in out) > 7


def test_many_copies_of_one_document(spark):
    documents = spark.createDataFrame([(1, "x", "a")], "doc_id long, text string, source string")
    out = mixed(documents, even_weights(documents), total=45_000)
    assert out.count() == out.distinct().count() == out.agg({"copy": "max"}).first()[0] > 40_000
