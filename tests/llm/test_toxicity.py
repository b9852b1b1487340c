import random

from pyspark.sql import functions as F

from enrollkit.llm.toxicity import toxicity_scores, without_toxic
from tests.llm.texts import documents_of, prose

# Invented words that stand for insults.
INSULTS = ["grobnak", "flirzu", "pekdas", "undrol"]


def invented(spark):
    rng = random.Random(4)
    toxic = [rng.random() < 0.2 for _ in range(900)]
    texts = [prose(rng, rng.randrange(5, 60)) + (" ".join(rng.sample(INSULTS, 2)).title() + "!" if t else "") for t in toxic]
    labels = [(i, int(t)) for i, t in enumerate(toxic) if rng.random() < 0.5 or i % 3 == 0]
    return documents_of(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"), toxic


def test_accuracy_on_held_out_documents(spark):
    documents, labels, toxic = invented(spark)
    scores = toxicity_scores(documents, labels, F.col("doc_id") % 3 != 0).where("doc_id % 3 = 0").collect()
    right = sum(r.predicted == toxic[r.doc_id] for r in scores)
    assert right >= 0.98 * len(scores) == 0.98 * 300
    assert all(0 <= r.score <= 1 for r in scores)


def test_labels_outside_the_condition_change_nothing(spark):
    documents, labels, _ = invented(spark)
    turned = labels.withColumn("toxic", F.when(F.col("doc_id") % 3 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    condition = F.col("doc_id") % 3 != 0
    one, two = (sorted(toxicity_scores(documents, x, condition).collect()) for x in (labels, turned))
    assert one == two


def test_odd_rows(spark):
    documents, labels, _ = invented(spark)
    rows = [(None, "grobnak flirzu", 1.0), (7001, None, None), (7002, "", 0.0), (7002, "", 0.0), (7003, "grobnak flirzu", 1.0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    both = documents.withColumn("score", F.lit(None).cast("double")).union(odd)
    scores = toxicity_scores(both, labels.union(spark.createDataFrame([(None, 1), (7002, None)], labels.schema)))
    assert scores.count() == 905
    assert {r.doc_id: r.predicted for r in scores.where("doc_id > 7000 or doc_id is null").collect()} == {
        None: 1, 7001: 0, 7002: 0, 7003: 1,
    }
    kept = without_toxic(both, labels)
    assert kept.columns == both.columns
    assert {r.doc_id for r in kept.where("doc_id > 7000 or doc_id is null").collect()} == {None, 7001, 7002}
    assert toxicity_scores(odd, labels.where("false")).agg(F.max("score")).first()[0] < 1e-6
    assert toxicity_scores(odd.where("false"), labels).count() == 0
