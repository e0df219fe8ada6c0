"""Tests for WARC round trips and normalization of third-party or corrupt archives."""

from __future__ import annotations

import gzip
import hashlib
import json
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cliplake.llm import warc
from tests.support import NOON, make_df, normalize_rows

pytestmark = pytest.mark.side_by_side

COLUMNS = "page_id bigint, url string, html string"


def round_trip(pages_df, base_dir):
    spark = pages_df.sparkSession
    warc.write_archives(pages_df, f"{base_dir}/streams", NOON)
    warc.normalise_archives(spark, f"{base_dir}/streams", f"{base_dir}/archives")
    return warc.read_pages(spark, f"{base_dir}/archives")


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_resolves_revisits(scattered, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # The synthetic payload and URL mimic WARC headers to catch naive parsing.
    header_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀\r\n\r\n"
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        header_like_html,
        "long " * 10**6,
    ]
    rows = [
        (n, None if n % 2 else "http://a/\r\nPage-ID: 5", html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[0], rows[2], (None, "http://b/", large_html)]
    pages_df = make_df(scattered, COLUMNS, rows).withColumns(
        {"id": lit(1), "payload": lit(2)}
    )

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 2)
            if html == large_html and page_id != 2
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            True,
        ] += 1
    base_dir = tmp_path / "a folder 100%"
    assert Counter(normalize_rows(round_trip(pages_df, base_dir))) == expected

    def read_decompressed(subdir):
        return sorted(
            gzip.decompress(path.read_bytes())
            for path in (base_dir / subdir).glob("*.gz")
        )

    assert read_decompressed("archives") == read_decompressed("streams")
    index_entry_df = warc.read_index(scattered, f"{base_dir}/archives").filter(
        "page_id = 7"
    )
    assert (
        warc.read_records(index_entry_df).first().payload == header_like_html.encode()
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(make_df(spark, COLUMNS, []), tmp_path).count() == 0


def test_writes_one_gzip_member_per_record_and_reports_corruption(spark, tmp_path):
    blocks = {
        "warcinfo": b"software: x",
        "resource": bytes(range(256)),
        "metadata": b"",
    }
    records = [record(record_type, block) for record_type, block in blocks.items()]
    warc_bytes = b"".join(records)
    # The last three files are deliberately corrupted for this test.
    files = {
        "good": gzip.compress(warc_bytes),
        "cut": gzip.compress(warc_bytes[:-80]),
        "junk": gzip.compress(warc_bytes + b"junk"),
        "plain": warc_bytes,
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    for _ in range(2):
        report = warc.normalise_archives(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).collect()
    rows = {row.archive.split("-")[0]: row for row in report}
    assert [rows[name].records for name in files] == [3, 1, 3, 0]
    assert [name for name in files if rows[name].error is None] == ["good"]
    assert len(list((tmp_path / "out").iterdir())) == 8

    (archive,) = (tmp_path / "out").glob("good*.gz")
    index = map(json.loads, archive.with_suffix(".gz.idx").read_text().splitlines())
    members = [
        archive.read_bytes()[entry["offset"] :][: entry["length"]] for entry in index
    ]
    assert [gzip.decompress(member) for member in members] == records
    assert b"".join(members) == archive.read_bytes()


@pytest.mark.parametrize("overstated", [False, True])
def test_large_record_is_streamed_and_dropped_if_truncated(tmp_path, overstated):
    info_record = record("warcinfo", b"software: x")
    large_record = record("resource", bytes(2**26))
    # Deliberately overstate Content-Length to simulate a truncated record.
    input_record = (
        large_record.replace(b"LENGTH: ", b"LENGTH: 999")
        if overstated
        else large_record
    )
    (tmp_path / "huge.gz").write_bytes(gzip.compress(info_record + input_record, 1))

    tracemalloc.start()
    try:
        report = warc.normalise_file(f"file:{tmp_path}/huge.gz", f"file:{tmp_path}/out")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(large_record) / 4
    assert (report["records"], bool(report["error"])) == (
        1 if overstated else 2,
        overstated,
    )
    archive, index = sorted((tmp_path / "out").iterdir())
    assert gzip.decompress(archive.read_bytes()) == (
        info_record if overstated else info_record + large_record
    )
    assert len(index.read_text().splitlines()) == report["records"]
