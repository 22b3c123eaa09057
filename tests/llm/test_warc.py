"""WARC archives: an exact round trip of odd pages."""

import hashlib

from starmart.llm.warc import archived_pages, read_captures, write_archives
from starmart.session import new_run_dir

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = {5: long, 3: long, 9: long, 4: "short", 6: "short", 7: None, 8: "", 10: "x" * 300000}
    rows = [(i, None if i == 4 else f"http://a.example/{i}\r\nX: y", t, "x") for i, t in pages.items()]
    spark.createDataFrame([*rows, (None, "u", "t", "x")], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path)).collect()}
    want = {}
    for i, t in pages.items():
        data, again = (t or "").encode(), i in (5, 9)
        want[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else None)
    assert got == want


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_records_name_each_other_and_repeated_ids_keep_their_payloads(spark):
    same, path = "same page " * 20, new_run_dir(spark, "test")
    rows = [(1, "u", same, ""), (2, "u", same, ""), (2, "u", same, ""), (3, None, "a", ""), (3, None, "b" * 200, "")]
    write_archives(spark.createDataFrame(rows, SCHEMA), path)
    got = read_captures(spark, path).collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes) for r in got) == [
        ("<urn:page:1>", "response", 200), ("<urn:page:2>", "revisit", 200), ("<urn:page:2>", "revisit", 200),
        ("<urn:page:3>", "response", 1), ("<urn:page:3>", "response", 200),
    ]
    assert {x.record_id for r in got if r.record_id == "<urn:page:1>" for x in r.related} == {"<urn:page:1:metadata>", "<urn:page:1:request>"}
