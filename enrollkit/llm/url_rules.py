"""URL filtering by hand-written rules and by rules mined from the URLs that those judge.

URLs covered by a hand-written rule are labelled examples. FP-growth finds the
combinations of URL tokens that go with one verdict; combinations with enough support
and confidence judge the remaining URLs. They are looked up by their rarest token (an
inverted index), once per distinct combination of tokens, not once per URL.

Words of a common path always occur together, and each choice of them would be a
combination of its own. So tokens found in just the same examples are mined as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.staging import staged

#: Least share of examples that a mined combination occurs in, and least share of those
#: that have its verdict.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.8
ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


#: English and some other sections of a few sites.
SITE_RULES = [
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
]


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def ruled(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages (url, ...)`` with ``host``, ``path`` and the ``rule`` and ``verdict`` of the longest fitting rule.

    ``rules`` is a short hand-written list; without a fitting one both columns are null.
    """
    host, path = host_and_path()
    pages = pages.withColumn("host", host).withColumn("path", path)
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        inside = (F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))
        fits = inside & F.startswith("path", F.lit(r.path))
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("verdict", verdict)


def _tokens() -> Column:
    """Distinct tokens of host and path, told apart by where they stand; numbers count as one token."""

    def tokens(column: str, mark: str) -> Column:
        words = F.split(F.regexp_replace(column, "[0-9]+", "0"), "[^\\p{L}0-9]+")
        return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.concat(F.lit(mark), word))

    return F.array_sort(F.array_distinct(F.concat(tokens("host", "host "), tokens("path", "path "))))


def mined_rules(
    examples: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` mined from ``examples (tokens, verdict)``."""
    baskets = examples.select(F.concat("tokens", F.array(F.concat(F.lit("= "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return model.associationRules.where(F.startswith(verdict, F.lit("= "))).select(
        F.col("antecedent").alias("tokens"), F.substring(verdict, 3, 100).alias("verdict"), "confidence", "support"
    )


def common_tokens(examples: DataFrame, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """``(token, item, n)``: tokens that at least this share of ``examples (tokens, verdict)`` has.

    Tokens that occur in just the same examples have the same ``item``, the first of them. ``n``
    counts examples. There are at most as many rows as an average example has tokens, divided by
    ``least_support``.
    """
    counted = staged(examples.groupBy("tokens", "verdict").agg(F.count("*").alias("n")), "url_examples")
    total = counted.agg(F.sum("n")).first()[0] or 0
    # Sets of examples are told apart by the sums of two hashes of their members.
    places = counted.select(
        F.explode("tokens").alias("token"), "n", F.xxhash64("tokens", "verdict").alias("a"), F.xxhash64("verdict", "tokens").alias("b")
    )
    found = places.groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    same = found.where(F.col("n") >= least_support * total).groupBy("n", "a", "b").agg(F.collect_list("token").alias("tokens"))
    return same.select(F.explode("tokens").alias("token"), F.array_min("tokens").alias("item"), "n")


def url_verdicts(
    pages: DataFrame,
    rules: Sequence[Rule] = SITE_RULES,
    least_support: float = LEAST_SUPPORT,
    least_confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, mined)`` per row of ``pages (page_id, url)``.

    The longest fitting rule decides and is named in ``rule``. Elsewhere the mined
    combination with the highest confidence decides (then the one with most support, and
    ``block`` before ``allow``) and is named in ``mined``, where one token stands for all that occur in
    just the same examples, and any of them will do; URLs without any are allowed. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Repeated rows are each
    judged; other columns are ignored.
    """
    judged = ruled(pages.select("page_id", "url"), rules).drop("url").withColumn("tokens", _tokens())
    examples = judged.where("verdict is not null").select("tokens", "verdict")
    common = staged(common_tokens(examples, least_support), "common_url_tokens")
    spare = [r.token for r in common.where("token <> item").select("token").collect()]
    examples = examples.withColumn("tokens", F.filter("tokens", lambda token: ~token.isin(spare)))
    mined = staged(mined_rules(examples, least_support, least_confidence), "mined_url_rules")
    rule = [F.col("tokens").alias("needed"), F.col("verdict").alias("found"), "confidence", "support"]
    index = (
        mined.select(*rule, F.explode("tokens").alias("item"))
        .join(common.where("token = item").select("item", "n"), "item")
        .groupBy("needed", "found", "confidence", "support")
        .agg(F.min_by("item", F.struct("n", "item")).alias("item"))
    )
    combinations = (
        judged.where("verdict is null")
        .select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(common.select("token", "item"), "token")
        .groupBy("tokens")
        .agg(F.collect_set("item").alias("items"))
    )
    strength = F.struct("confidence", "support", "found", "needed")
    best = (
        combinations.select("tokens", "items", F.explode("items").alias("item"))
        .join(index, "item")
        .where(F.size(F.array_except("needed", "items")) == 0)
        .groupBy(F.col("tokens").alias("known"))
        .agg(F.max(strength).alias("best"))
    )
    best = staged(best, "url_combinations")
    open_tokens = F.when(F.col("verdict").isNull(), F.col("tokens"))
    return judged.join(best, open_tokens == F.col("known"), "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.found", F.lit(ALLOW)).alias("verdict"),
        F.array_join("best.needed", ", ").alias("mined"),
    )
