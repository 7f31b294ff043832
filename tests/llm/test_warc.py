"""Archives written and read back, with payloads that hold archive text (made up for the test)."""

import base64
import hashlib
import re
from pathlib import Path

from moodcast.llm import warc

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: {}\r\n\r\n"


def pages():
    inner = "x" * 40
    return [
        (1, "http://a/", "plain"), (2, "http://b/\r\nX: y", "plain"), (3, None, None), (4, "http://c/", ""),
        (5, "u", "before " + FAKE.format(40) + inner + "\r\n\r\n after"),
        (6, "u", FAKE.format(3) + "abc\r\n\r\n" + FAKE.format(2) + "ab\r\n\r\n"),
        (7, "u", "WARC/1.1\r\nWARC/1.1\r\n"), (8, "u", "é 漢字 \x00 \r\n\r\n\r\n\r\n"), (9, "u", "long " * 30000),
        (None, "u", "no id"), (10, "u", FAKE.format(100000)), (11, "u", "last"), (11, "u", "last"),
    ]


def check(spark, folder):
    rows = pages()
    best = {}
    for i, _, html in rows:
        best[html or ""] = max(best.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, _, html in rows:
        html = html or ""
        data = html.encode()
        first = i is None or i == best[html]
        want.append((f"<urn:page:{'' if i is None else i}>", "response" if first else "revisit",
                     None if first else f"<urn:page:{best[html]}>", len(data),
                     base64.b32encode(hashlib.sha1(data).digest()).decode(), data if first else b""))
    got = [(r["record_id"], r["type"], r["refers_to"], r["payload_bytes"], r["digest"], bytes(r["payload"]))
           for r in warc.read_archives(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_round_trip_rejects_records_inside_payloads(spark, scratch_dir):
    df = spark.createDataFrame(pages(), "page_id long, url string, html string").coalesce(1)
    warc.write_archives(df, f"{scratch_dir}/a", "page_id", "url", "html")
    check(spark, f"{scratch_dir}/a")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        check(spark, f"{scratch_dir}/a")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark, scratch_dir):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(df, f"{scratch_dir}/a", "page_id", "url", "html")
    assert warc.read_archives(spark, f"{scratch_dir}/a").count() == 0


def test_records_after_a_broken_one(spark, scratch_dir):
    """Of 200 records, three have a wrong length: all are returned, and those three are not intact."""
    df = spark.createDataFrame([(i, "u", f"page {i} " * 9) for i in range(200)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(df, f"{scratch_dir}/a", "page_id", "url", "html")
    (file,) = Path(f"{scratch_dir}/a").glob("part-*")
    records = file.read_bytes().split(b"WARC/1.1\r\n")[1:]
    for i, length in ((20, b"7"), (21, b"99999999"), (199, b"5000")):
        records[i] = re.sub(rb"(\nContent-Length: )[0-9]+", rb"\g<1>" + length, records[i], count=1)
    Path(f"{scratch_dir}/b").mkdir()
    Path(f"{scratch_dir}/b/a.warc").write_bytes(b"".join(b"WARC/1.1\r\n" + x for x in records))
    got = {int(r["record_id"][10:-1]): (r["intact"], bytes(r["payload"])) for r in warc.read_archives(spark, f"{scratch_dir}/b").collect()}
    assert sorted(got) == list(range(200))
    assert [i for i, (intact, _) in sorted(got.items()) if not intact] == [20, 21, 199]
    assert all(payload == f"page {i} ".encode() * 9 for i, (_, payload) in got.items())
