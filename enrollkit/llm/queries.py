"""Corpus jobs over the tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm import (
    contamination,
    licenses,
    mixing,
    near_duplicates,
    phrases,
    repeated_lines,
    repeated_passages,
    simhash,
    toxicity,
    url_rules,
    warc,
)
from enrollkit.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near fingerprints."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of how many items."""
    return contamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, whose labels are kept for measuring accuracy."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = toxicity.toxicity_scores(documents, labels, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without line runs that repeat an earlier place."""
    return repeated_lines.without_repeated_lines(read_table(spark, data_dir, "documents"))


def evenly_mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mixed(documents, mixing.even_weights(documents))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return url_rules.url_verdicts(read_table(spark, data_dir, "pages"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    cut = repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that documents name or quote."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"), licenses.notice_templates(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive records of all pages say, after writing and reading them back."""
    return warc.archived(read_table(spark, data_dir, "pages")).drop("payload")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
