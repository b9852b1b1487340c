import base64
import gzip
import hashlib
import random

from pyarrow import fs
from pyspark.sql import functions as F

from enrollkit.llm import warc
from tests.llm.texts import prose


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(200)) for _ in range(80)]
    texts += [None, "", None, texts[3], texts[3], texts[5], "a\r\n\r\nWARC/1.1\r\n\r\n", "ü" * 100_000]
    urls = [None, "http://a.org/ü b\r\nX: y"] + [f"http://a.org/{i}" for i in range(len(texts) - 2)]
    rows = [(i, u, t, 0) for i, (u, t) in enumerate(zip(urls, texts))]
    return texts, spark.createDataFrame(rows, "page_id long, url string, html string, offset int").repartition(4)


def test_round_trip(spark, scratch_dir):
    texts, df = pages(spark)
    index = warc.write_archives(df, scratch_dir)
    payloads = [(t or "").encode() for t in texts]
    last = {p: i for i, p in enumerate(payloads)}
    found = {r.page_id: r for r in warc.read_archives(spark, index, scratch_dir).collect()}
    assert len(found) == index.count() == len(texts)
    for i, p in enumerate(payloads):
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(p), digest(p))
        whole = last[p] == i
        assert (r.record_type, r.refers_to) == (("response", None) if whole else ("revisit", last[p]))
        assert r.payload == (p if whole else None)
    some = warc.read_archives(spark, index.where("page_id % 7 = 0"), scratch_dir, with_payload=False)
    assert {r.page_id for r in some.collect()} == set(range(0, len(texts), 7))


def test_archives_are_plain_gzip_files_and_small_payloads_stay_whole(spark, scratch_dir):
    texts, df = pages(spark)
    index = warc.write_archives(df, scratch_dir, least_revisit_bytes=1)
    store, root = fs.FileSystem.from_uri(scratch_dir)
    data = b"".join(gzip.decompress(store.open_input_file(f"{root}/{r.file}").read()) for r in index.select("file").distinct().collect())
    assert data.count(b"WARC-Type: revisit") == 3
    assert data.count(b"WARC-Record-ID: <urn:page:") == len(texts)


def test_odd_rows(spark):
    rows = [(None, "u", "x"), (1, "u", "x"), (2, "u", "x"), (2, "u", "x")]
    out = warc.archived(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in out.collect()), key=str) == [
        (1, "revisit", 2), (2, "response", None), (2, "response", None), (None, "response", None),
    ]
    assert warc.archived(spark.createDataFrame(rows, "page_id int, url string, html string").where(F.lit(False))).count() == 0
