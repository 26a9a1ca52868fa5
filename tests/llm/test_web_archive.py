"""WARC round trip, revisit records and pushed-down header filters."""

import base64
import gzip
import hashlib

from tessera.llm.web_archive import read_archives, write_archives
from tests.conftest import plan_text


def test_round_trip_with_revisits(spark, tmp_path):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/ 2\r\n", "same"), (3, None, "same"), (9, "u", "same"),
            (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\nfake\r\n"), (7, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = f"file://{tmp_path}/archives"
    assert sum(r.records for r in write_archives(pages, folder).collect()) == len(rows)
    got = {int(r.record_id): r for r in read_archives(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}
    for page_id, _, html in rows:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.payload == (None if r.record_type == "revisit" else data)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: "9", 3: "9", 4: "5"}

    revisits = read_archives(spark, folder, payload=False).where("record_type = 'revisit' and refers_to in ('9', '8')")
    assert "EqualTo" not in plan_text(revisits) and sorted(r.record_id for r in revisits.collect()) == ["2", "3"]
    assert read_archives(spark, folder).where("payload_bytes = 4").count() == 3


def test_small_payloads_may_stay_whole(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")],
                                  "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    write_archives(pages, folder, least_revisit_bytes=4).collect()
    assert [r.record_id for r in read_archives(spark, folder).where("record_type = 'revisit'").collect()] == ["3"]


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}"
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder).collect() == []
    assert read_archives(spark, folder).collect() == []


def test_plain_archives(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "page" * i) for i in range(1, 5)], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"file://{tmp_path}/packed").collect()
    (tmp_path / "plain").mkdir()
    for i, file in enumerate((tmp_path / "packed").rglob("*.warc.gz")):
        (tmp_path / "plain" / f"{i}.warc").write_bytes(gzip.decompress(file.read_bytes()))
    found = read_archives(spark, f"file://{tmp_path}/plain").where("record_id <> '2'").collect()
    assert {r.record_id: bytes(r.payload) for r in found} == {str(i): b"page" * i for i in (1, 3, 4)}
