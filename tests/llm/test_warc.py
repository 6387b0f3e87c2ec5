"""Pages written as archives and read back."""

import base64
import gzip
import hashlib
import io
import tempfile

import pytest

from salarium.llm import warc


def expected(rows):
    digests = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for _, _, h in rows]
    first = {}
    for (page, _, _), d in sorted(zip(rows, digests), key=lambda x: x[0][0]):
        first.setdefault(d, page)
    return {
        (p, len((h or "").encode()), d, "response" if first[d] == p else "revisit", None if first[d] == p else first[d])
        for (p, _, h), d in zip(rows, digests)
    }


@pytest.mark.parametrize("tables", ["odd"])
def test_report(spark, data_root, tables):
    rows = spark.read.parquet(f"{data_root}/{tables}/pages.parquet").select("page_id", "url", "html").collect()
    got = warc.capture_report(spark, f"{data_root}/{tables}").collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)


def test_odd_pages(spark):
    rows = [
        (3, "http://a/", "same"), (2, "http://b/", "same"), (5, None, None), (6, "http://c\r\nX: y", ""),
        (7, "u", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (8, "é", "é😀\u0000\n\r\n\r\n"), (9, "v", "x" * 300000), (9, "v", "x" * 300000),
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    assert len(captures) == len(rows)
    assert all(c.request.type == "request" and c.metadata.type == "metadata" for c in captures)
    payloads = sorted(bytes(c.response.payload) for c in captures if c.response.type == "response")
    assert payloads == sorted((h or "").encode() for p, _, h in rows if p not in (3, 6))
    assert {c.response.refers_to for c in captures if c.response.type == "revisit"} <= {c.record_id for c in captures}


def test_files_are_archives(spark, tmp_path):
    folder = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame([(1, "http://a/", "hello")], "page_id long, url string, html string"), folder)
    data = b"".join(gzip.open(p).read() for p in tmp_path.glob("archives/*.gz"))
    assert data.count(b"WARC/1.1\r\n") == 3 and data.endswith(b"\r\n\r\n")
    assert [r["headers"]["warc-type"] for r in warc.parse_records(io.BytesIO(data))] == ["request", "response", "metadata"]
    assert all(r["headers"]["warc-date"].endswith("Z") for r in warc.parse_records(io.BytesIO(data)))


def test_archives_of_other_tools(spark, tmp_path):
    """A revisit without a digest, a response without blank line, one gzip member for each record."""
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n",
        b"WARC/1.0\r\nwarc-type:revisit\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 15\r\n\r\nHTTP/1.1 200 OK\r\n\r\n",
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = {r.type: r for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert set(rows) == {"warcinfo", "revisit", "response"}
    assert rows["revisit"].payload_digest is None and rows["response"].payload_bytes == 0
