import hashlib

from cinemill.llm import warc
from tests.llm.texts import ODD_TEXTS

SCHEMA = "page_id long, url string, html string, bytes int"


def test_pages_come_back_whole(spark, tmp_path):
    long_page = "<p>" + "héllo wörld\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(i, f"http://a.example/{i}", html, 1) for i, html in enumerate(ODD_TEXTS)]
    rows += [(52, "http://b.example/", long_page, None), (51, None, long_page, 2), (53, "x\r\ny", long_page, 3), (60, "http://c.example/", "z" * 99, 4), (61, "http://c.example/", "z" * 99, 4)]
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder)).select(
        "*", warc.field("metadata", "page").cast("long").alias("page"), warc.field("metadata", "original-page").cast("long").alias("original")
    ).collect()
    found = {c["page"]: c for c in captures}
    assert len(captures) == len(found) == len(rows)
    for page, _, html, _ in rows:
        payload, response = (html or "").encode(), found[page]["response"]
        assert response["payload_digest"] == hashlib.sha256(payload).hexdigest() and response["payload_bytes"] == len(payload)
        assert found[page]["request"]["record_type"] == "request"
        copy = page in (52, 53)
        assert (response["record_type"], found[page]["original"]) == (("revisit", 51) if copy else ("response", None))
        assert response["payload"] == (None if copy else html or "")


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([], SCHEMA), folder)
    assert warc.assemble_captures(warc.read_records(spark, folder)).count() == 0
