import random
import re
from itertools import permutations

from enrollkit.llm.licenses import NOTICES, license_notices, notice_templates
from tests.llm.texts import documents_of, prose


def runs(text):
    words = re.findall("[0-9a-z]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Licenses of which a template's word runs are in a text for three quarters."""
    return {
        (i, name)
        for i, text in enumerate(texts)
        for name, notices in NOTICES.items()
        for notice in notices
        if len(runs(notice) & runs(text or "")) >= 0.75 * len(runs(notice))
    }


def test_notices_equal_a_search_of_all_templates(spark):
    rng = random.Random(10)
    notices = [x for texts in NOTICES.values() for x in texts]
    texts = [None, "", "MIT", "the GNU General Public License", " ".join(notices), "\n".join(notices * 3)]
    for _ in range(150):
        words = rng.choice(notices).split()
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "other"
        text = prose(rng, rng.randrange(200)) + " ".join(words) + "\n" + prose(rng, rng.randrange(50))
        texts.append(text.upper() if rng.random() < 0.2 else text)
    texts += [prose(rng, 5000) + notices[3]]
    found = license_notices(documents_of(spark, texts), notice_templates(spark)).collect()
    assert {(r.doc_id, r.license_id) for r in found} == expected(texts)
    assert len(found) == len(expected(texts)) and all(0.75 <= r.share <= 1 for r in found)
    assert [r.first_word for r in found if r.doc_id == len(texts) - 1][0] >= 5000


def test_short_notices_are_found_beside_long_ones(spark):
    notices = [x for texts in NOTICES.values() for x in texts]
    texts = [NOTICES["MIT"][0] + " " + NOTICES["ISC"][0], NOTICES["ISC"][0] + " " + NOTICES["MIT"][0]]
    texts += ["\n".join(some) for some in permutations(notices, 3)]
    found = license_notices(documents_of(spark, texts), notice_templates(spark)).collect()
    assert {(r.doc_id, r.license_id) for r in found} == expected(texts)


def test_odd_rows(spark):
    templates = spark.createDataFrame([("X", "one two"), (None, "a b c d e"), ("Y", None), ("Z", " ")], "license_id string, text string")
    rows = [(None, "One, two"), (1, "one two"), (1, "one two"), (2, "one two three")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = sorted(((r.doc_id, r.license_id) for r in license_notices(df, templates).collect()), key=str)
    assert found == [(1, "X"), (None, "X")]
    assert license_notices(df.where("false"), templates).count() == 0
    assert license_notices(df, templates.where("false")).count() == 0
