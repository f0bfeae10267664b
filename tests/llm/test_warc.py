import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from rxledger.llm import queries, warc
from rxledger.llm.frames import local_table
from rxledger.llm.warc_records import pack_record, read_records
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import collect_rows, get_sample_folder

PAGES_SCHEMA = "page_id long, url string, html string"


def build_resource_record(payload: bytes, **fields: str) -> bytes:
    return pack_record({"WARC-Type": "resource", **fields}, payload)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_pages_round_trip_through_archives(spark, tmp_path):
    # These pages are synthetic test data; one mimics a WARC record boundary.
    duplicate_html = "é" * 50
    small_html = "x" * 99
    boundary_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html_bodies = [
        duplicate_html,
        small_html,
        small_html,
        duplicate_html,
        boundary_html,
        "<p>" * 1_000_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (9 - n, f"https://example.test/{n}?é", html)
        for n, html in enumerate(html_bodies)
    ]
    rows += [(None, None, duplicate_html), rows[3], (20, "", small_html)]
    pages_df = corpora.with_conflicting_columns(
        local_table(spark, rows, PAGES_SCHEMA), "payload", "digest"
    )
    folder = tmp_path / "web archive"
    archives_df = warc.write_archives(
        pages_df.coalesce(2), str(folder), archive_bytes=1500
    )
    records_df = warc.read_archives(archives_df)

    expected_pages = Counter((page_id, url, html or "") for page_id, url, html in rows)
    assert Counter(collect_rows(warc.restore_pages(records_df))) == expected_pages
    revisits_df = records_df.filter("record_type = 'revisit'")
    revisit_rows = collect_rows(
        revisits_df.select("page_id", "refers_to", "payload_bytes", "payload_digest")
    )
    digest = hashlib.sha256(duplicate_html.encode()).hexdigest()
    assert Counter(revisit_rows) == Counter(
        [(9, 6, 100, digest), (None, 6, 100, digest)]
    )
    assert archives_df.count() == len(list(folder.glob("*.warc.gz"))) > 2
    assert warc.read_archives(warc.find_archives(spark, str(folder))).count() == len(
        rows
    )


def test_line_break_in_url_cannot_inject_header(spark, tmp_path):
    pages_df = local_table(spark, [(1, "a b\r\nWARC-Type: revisit", "")], PAGES_SCHEMA)
    record = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path / "out"))
    ).first()
    assert (record.record_type, record.url) == (
        "response",
        "a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        local_table(spark, [], PAGES_SCHEMA), str(tmp_path / "out")
    )
    assert warc.read_archives(archives_df).collect() == []


def test_sample_pages_match_reference_sql(spark):
    folder = get_sample_folder("sf0.1")
    result_df = queries.archived_pages(spark, folder)
    corpora.assert_matches_reference_sql(result_df, folder, "pages", "archived_pages")


# Deliberately corrupted records, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block-digest does not match": replace_in_gzip_member(
        build_resource_record(b"hello"), b"hello", b"jello"
    ),
    "payload-digest does not match": build_resource_record(
        b"hello", **{"WARC-Payload-Digest": "sha1:AAAA"}
    ),
    "does not end where": replace_in_gzip_member(
        build_resource_record(b"hello"), b"Length: 5", b"Length: 4"
    ),
    "Content-Length says": replace_in_gzip_member(
        build_resource_record(b"hello"), b"Length: 5", b"Length: 99999999999999"
    ),
    "no valid Content-Length": replace_in_gzip_member(
        build_resource_record(b"hello"), b"Length: 5", b"Length: -5"
    ),
    "incorrect data check": build_resource_record(b"hello")[:-8] + bytes(8),
    "not a WARC record": gzip.compress(b"something else"),
    "incorrect header check": b"noise \x1f\x8b\x08 noise" * 3000,
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_record_is_reported_once_and_reading_continues(complaint):
    first = build_resource_record(random.Random(0).randbytes(100_000))
    last = build_resource_record(b"last")
    _, corrupt_record, next_record = read_records(
        io.BytesIO(first + CORRUPT_RECORDS[complaint] + last)
    )
    assert complaint in corrupt_record.error and corrupt_record.offset == len(first)
    assert (next_record.payload, next_record.offset) == (
        b"last",
        len(first) + len(CORRUPT_RECORDS[complaint]),
    )


def test_truncated_archive_raises_unless_keep_damaged_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        build_resource_record(b"whole") + build_resource_record(b"cut")[:-20]
    )
    archives_df = warc.find_archives(spark, str(tmp_path))
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archives(archives_df).collect()
    records = warc.read_archives(archives_df, keep_damaged=True).collect()
    assert [record.error is None for record in records] == [True, False]


def test_reads_folded_headers_and_base32_digests_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    header = (
        b"WARC/1.0\r\nnote: a\r\n b\r\nWARC-Block-Digest: sha1:%s\r\ncontent-length: 2"
        % digest
    )
    (record,) = read_records(io.BytesIO(gzip.compress(header + b"\r\n\r\nhi\r\n\r\n")))
    assert (record.payload, record.fields["note"], record.error) == (b"hi", "a b", None)
