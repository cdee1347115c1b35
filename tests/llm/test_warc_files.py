"""Archives of web pages: round trips, and streams cut into records whatever they hold."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from tavola.llm.warc_files import archive_pages, normalise_archives, page_records, read_records, write_archives

SCHEMA = "page_id long, url string, html string, archive string, size string, digest int, headers string"


def pages(spark):
    html = ["<p>one</p>", "<p>one</p>", "", None, "line\r\n\r\nbreaks\r\n\r\n", "\r\n\r\n", "é数", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "x" * 20_000_000]
    rows = [(k, f"http://a.example/{k}", h) for k, h in enumerate(html)]
    rows += [rows[0], rows[0], (None, None, "<p>one</p>"), (50, "http://a.example/\r\nX-Injected: 1", "<p>alone</p>"), (50, None, "é数"), (50, None, "é数")]
    return rows, spark.createDataFrame([(*r, "a", "s", 1, "h") for r in rows], SCHEMA).repartition(3)


def test_pages_return_whole_from_their_archives(spark):
    rows, table = pages(spark)
    found = sorted((tuple(r)[:5] for r in archive_pages(table).collect()), key=str)
    groups = {}
    for page_id, _, html in rows:
        groups.setdefault((html or "").encode(), []).append(page_id)
    expected = []
    for content, ids in groups.items():
        ids.sort(key=lambda i: -1 if i is None else i)
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        expected += [(i, len(content), digest, "revisit", ids[-1]) for i in ids[:-1]] + [(ids[-1], len(content), digest, "response", None)]
    assert found == sorted(expected, key=str)


def test_small_pages_may_all_keep_their_content(spark):
    found = archive_pages(pages(spark)[1], least_bytes=11).where("payload_bytes = 10")
    assert {r["record_type"] for r in found.collect()} == {"response"}
    assert found.count() == 5


def test_every_record_is_a_gzip_member_of_its_own(spark, scratch_dir):
    _, table = pages(spark)
    write_archives(page_records(table), f"{scratch_dir}/streams")
    index = normalise_archives(spark, f"{scratch_dir}/streams", f"{scratch_dir}/out").collect()
    assert len(index) == table.count() and all(r["complete"] for r in index)
    for row in index:
        with open(f"{scratch_dir}/out/{row['archive']}", "rb") as file:
            file.seek(row["offset"])
            assert gzip.decompress(file.read(row["length"])).startswith(b"WARC/1.1\r\nWARC-Type: re")
    for name in {r["archive"] for r in index}:
        with gzip.open(f"{scratch_dir}/out/{name}") as file:
            assert file.read().count(b"\r\nWARC-Record-ID: ") == sum(r["archive"] == name for r in index)


def test_foreign_archives_with_a_cut_record(spark, scratch_dir):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\n\xff\x00ab\r\n\r\nz\r\n\r\n"
    os.mkdir(f"{scratch_dir}/in")
    for name, content in (("a", record * 3 + record[:60]), ("b", record)):
        with gzip.open(f"{scratch_dir}/in/{name}.warc.gz", "wb") as file:
            file.write(content)
    index = normalise_archives(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert sorted(r["complete"] for r in index.collect()) == [False, True, True, True, True]
    whole = read_records(index.where("complete"), f"{scratch_dir}/out")
    assert {bytes(r["payload"]) for r in whole.collect()} == {b"\xff\x00ab\r\n\r\nz"}
    assert whole.where(F.col("headers")["warc-type"] == "resource").count() == 4


def test_no_pages(spark):
    assert archive_pages(spark.createDataFrame([], SCHEMA)).count() == 0
