"""Tests for WARC I/O using round trips and hand-built records. All pages and corruption are synthetic."""

import gzip
import hashlib

import pytest

from reelkin.llm import files, queries, queries_sql, warc
from tests.building import make_table
from tests.comparing import as_tuples, assert_matches_sql, assert_rows_equal
from tests.llm.corpora import generate_text, with_conflicting_columns

pytestmark = pytest.mark.side_by_side

PAGE_SCHEMA = "page_id bigint, url string, html string"

LARGE, SMALL = "é" * 500, "x" * 999
PAYLOAD_WITH_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" + generate_text(1, 400_000)
)


def make_gzip_member(block, length=None, digest=None):
    headers = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <file:x>\r\n"
        f"WARC-Block-Digest: sha256:{digest or hashlib.sha256(block).hexdigest()}\r\n"
        f"Content-Length: {length or len(block)}\r\n\r\n"
    )
    return gzip.compress(headers.encode() + block + b"\r\n\r\n", mtime=0)


def test_round_trip_preserves_payloads(either_session, tmp_path):
    ids_and_html = [
        (1, LARGE),
        (1, LARGE),
        (None, LARGE),
        (7, LARGE),
        (7, LARGE),
        (2, SMALL),
    ]
    ids_and_html += [
        (3, SMALL),
        (4, None),
        (5, ""),
        (-(2**63), PAYLOAD_WITH_WARC_HEADER),
    ]
    rows = [
        (page_id, "http://example.com/a b\r\nX: y", html)
        for page_id, html in ids_and_html
    ]
    pages_df = with_conflicting_columns(make_table(either_session, PAGE_SCHEMA, rows))
    output_dir = f"{tmp_path}/w"
    index_df = warc.write_warc(pages_df, output_dir, file_bytes=500)
    records_df = warc.resolve_revisits(
        warc.read_warc(either_session, files.data_folder(output_dir))
    )
    expected = [
        (page_id, (html or "").encode(), 7 if html == LARGE and page_id != 7 else None)
        for page_id, html in ids_and_html
    ]
    assert_rows_equal(records_df.select("page_id", "payload", "refers_to"), expected)
    assert_rows_equal(
        records_df.select("url").distinct(), [("http://example.com/a%20b%0D%0AX:%20y",)]
    )
    assert_rows_equal(
        records_df.select("offset", "length"),
        as_tuples(index_df.select("offset", "length")),
    )
    for _, name, offset, length in index_df.collect():
        gzip_member = (tmp_path / "w/data" / name).read_bytes()[
            offset : offset + length
        ]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\n")


def test_reports_corrupt_records_and_keeps_valid_ones(spark, tmp_path):
    bad_checksum = bytearray(make_gzip_member(b"checksum"))
    bad_checksum[-6] ^= 1
    corrupt = [
        make_gzip_member(b"framing", length=3),
        make_gzip_member(b"digest", digest="00"),
        bad_checksum,
        b"junk",
    ]
    valid = [make_gzip_member(b"%d" % n) for n in range(5)]
    chunks = map(b"".join, zip(valid, [*corrupt, valid[0][:-9]], strict=True))
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(chunks))
    records = (
        warc.read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    )
    assert [(r.payload, r.url) for r in records[::2]] == [
        (b"%d" % n, "file:x") for n in range(5)
    ]
    expected_errors = [
        "Content-Length",
        "block-digest",
        "data check",
        "header check",
        "ends inside",
    ]
    assert all(
        message in r.error
        for message, r in zip(expected_errors, records[1::2], strict=True)
    )
    with pytest.raises(Exception, match="Content-Length"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_limits_decompressed_record_size(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(
        make_gzip_member(bytes(10**6)) + make_gzip_member(b"small")
    )
    records_df = warc.read_warc(
        spark, str(tmp_path), strict=False, max_record_bytes=1000
    )
    expected = [(None, b"small"), ("the record is larger than 1000 bytes", None)]
    assert_rows_equal(records_df.select("error", "payload"), expected)


@pytest.mark.parametrize(
    "rows", [[], [(n, None, [LARGE, SMALL, None, LARGE * n][n % 4]) for n in range(12)]]
)
def test_query_matches_sql(spark, tmp_path, rows):
    make_table(spark, PAGE_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries_sql.ARCHIVED_PAGES)


def test_query_matches_sql_on_sample_data(spark, sample_data):
    result_df = queries.archived_pages(spark, sample_data)
    assert_matches_sql(result_df, sample_data, queries_sql.ARCHIVED_PAGES)
