import random
import re
from collections import Counter
from itertools import combinations

from enrollkit.llm.url_rules import SITE_RULES, mined_rules, url_verdicts


def expected(url):
    """Host, path and longest fitting rule of a URL."""
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in SITE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max((r.host + r.path for r in fits), key=len, default=None)


URLS = [
    None, "", "no-scheme.com/en/", "http://com/", "http://COM/x", "http://example.com/en/1", "http://example.com/en",
    "https://WWW.Example.com/en/9?x=/es/", "http://a.www.example.com/en/#top", "http://notexample.com/en/1",
    "http://b.net/es/1", "http://net/fr/", "http://b.net/de/1", "http://b.net?/es/", "http://b.com", "http://É.com/a b",
    "x://y://com/", "http://a.net/fr/\nb", "http://u@b.com:80/", "://com/",
]


def test_rules_decide_by_host_and_path(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_verdicts(pages).collect()}
    assert found == {i: expected(u) for i, u in enumerate(URLS)}


def test_mined_rules_judge_the_rest(spark):
    rng = random.Random(1)
    # Made-up pages: on sites with a rule, French sections of mobile hosts are blocked.
    urls = [f"http://m.{rng.choice('abc')}.net/fr/{i}" for i in range(300)]
    urls += [f"http://{rng.choice('abc')}.com/{rng.choice(['de', 'es'])}/{i}" for i in range(300)]
    urls += [f"http://m.{rng.choice('abc')}.org/fr/{i}" for i in range(50)] + ["http://new.org/x"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = url_verdicts(pages).collect()
    assert len(out) == len(urls)
    by_id = {r.page_id: r for r in out}
    assert all(by_id[i].verdict == "block" and by_id[i].rule is None and by_id[i].mined for i in range(600, 650))
    assert by_id[650].verdict == by_id[651].verdict == "allow" and by_id[650].mined is None


def tokens_of(url):
    host, path, _ = expected(url)
    marked = (("host ", host), ("path ", path))
    return frozenset(mark + w for mark, part in marked for w in re.split("[^a-z0]+", re.sub("[0-9]+", "0", part)) if w)


def counted_verdicts(urls, support, confidence):
    """Verdicts by counting every combination of tokens of every example."""
    by_rule = {r.host + r.path: r.verdict for r in SITE_RULES}
    verdicts = [by_rule.get(expected(u)[2]) for u in urls]
    seen, judged = Counter(), Counter()
    for url, verdict in zip(urls, verdicts):
        if verdict:
            tokens = sorted(tokens_of(url))
            for size in range(1, len(tokens) + 1):
                for some in combinations(tokens, size):
                    seen[some] += 1
                    judged[some, verdict] += 1
    n = sum(v is not None for v in verdicts)
    rules = [(k / seen[s], k, v, set(s)) for (s, v), k in judged.items() if k >= support * n and k >= confidence * seen[s]]
    rules.sort(key=lambda r: r[:3], reverse=True)
    return [v or next((r[2] for r in rules if r[3] <= tokens_of(u)), "allow") for u, v in zip(urls, verdicts)]


def test_verdicts_equal_a_count_of_all_combinations(spark):
    for seed in range(3):
        rng = random.Random(seed)
        # Made-up URLs; "old" and "shop" always stand together under the rules, but not elsewhere.
        words = ["news", "old/shop", "a", "b", "fr", "7"]
        urls = [
            f"http://{rng.choice(['m.', 'www.', ''])}{rng.choice(['x', 'y'])}.{rng.choice(['net', 'com'])}/"
            f"{rng.choice(['es', 'fr', 'en'])}/{'/'.join(rng.sample(words, 2))}"
            for _ in range(150)
        ]
        words += ["old", "shop", "new"]
        urls += [f"http://{rng.choice(['m.', 'net.', ''])}z.org/{rng.choice(['es', 'fr', 'en'])}/{'/'.join(rng.sample(words, rng.randint(0, 3)))}" for _ in range(80)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        found = {r.page_id: r.verdict for r in url_verdicts(pages, least_support=0.05, least_confidence=0.7).collect()}
        want = counted_verdicts(urls, 0.05, 0.7)
        assert [found[i] for i in range(len(urls))] == want
        assert {"allow", "block"} <= set(want[150:])


def test_long_common_path(spark):
    path = "/".join("word" + chr(97 + i) for i in range(25))
    urls = [f"http://a.net/es/{path}/{i}" for i in range(50)] + [f"http://a.com/{i}" for i in range(50)]
    urls += [f"http://a.org/{path}", "http://a.org/wordc", "http://a.org/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_verdicts(pages).collect()}
    assert [found[i] for i in (100, 101, 102)] == ["block", "block", "allow"]


def test_confidence_and_support_of_mined_rules(spark):
    rows = [(["a", "b"], "block")] * 8 + [(["a"], "allow")] * 4 + [(["b"], "allow")] * 1
    rules = mined_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.3, 0.6)
    found = {(tuple(sorted(r.tokens)), r.verdict): round(r.confidence, 3) for r in rules.collect()}
    assert found == {(("a",), "block"): 0.667, (("b",), "block"): 0.889, (("a", "b"), "block"): 1.0}


def test_empty_table(spark):
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string")).count() == 0
