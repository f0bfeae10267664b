"""Test parsing, quarantining and merging point-of-sale uploads. Malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from rxledger import Store
from rxledger.definitions import load_definition
from rxledger.jobs.uploads import (
    ACCEPTED,
    QUARANTINE,
    SALE_LINES,
    ingest_uploads,
    upsert_sale_item_corrections,
)
from rxledger.sources.uploads import parse_sale_item_uploads, parse_sale_uploads
from tests.builders import build_upload_rows
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    crash_before_commit,
)

EXPECTED_LINE_STATUSES = {
    " 1 , 2 ,3, aB ,-4,5.5,-0.25": "ok",
    "1,,,,,,": "ok",
    "999999999999999999,,,,999999999,9999999999.99,": "ok",
    "1;2;3;B;4;5;6": "field_count",
    "1,2,3,B,4,5,6,": "field_count",
    "\t": "field_count",
    ",x,3,B,4,5,6": "missing_id",
    "-1,2,3,B,4,5,6": "bad_number",
    "1234567890123456789,2,3,B,4,5,6": "bad_number",
    "1,2,3,B,1234567890,5,6": "bad_number",
    "1,2,3,B,+4,5,6": "bad_number",
    "1,2,3,B,4,5.,6": "bad_number",
    "1,2,3,B,4,5.123,6": "bad_number",
    "1,2,3,B,4,5,6\n": "bad_number",
    "१,2,3,B,4,5,6": "bad_number",
    "SALE_ITEM_ID,2,3,B,4,5,6": "bad_number",
}

EXPECTED_LOCAL_TIMESTAMPS = {
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2024-02-29 20:00:00Z": datetime(2024, 3, 1, 1, 30),
    "2025-01-01 00:00:00+18:00": datetime(2024, 12, 31, 11, 30),
    "1900-01-01 00:00:00-00:30": datetime(1900, 1, 1, 6, 0),
    "2025-01-01 00:00:00+18:01": None,
    "2025-01-01 00:00:00+05:60": None,
    "2025-01-01 00:00:00 Z": None,
    "2025-02-29 10:00:00": None,
    "2025-01-01 24:00:00": None,
    "2025-01-01 23:59:60": None,
    "2100-01-01 00:00:00": None,
    "2025-01-01T10:00:00": None,
    "01-02-2025 10:00:00": None,
    "": None,
}


def test_sale_items_are_parsed_or_flagged_with_first_validation_error(make_tables):
    skipped_lines = ["", "   ", " sale_item_id ,sale_id"]
    uploads_df = make_tables(
        sale_item_upload=build_upload_rows(*EXPECTED_LINE_STATUSES, *skipped_lines)
    )["sale_item_upload"]
    parsed_rows = parse_sale_item_uploads(uploads_df).orderBy("line_id").collect()
    assert {row.raw_line: row.status for row in parsed_rows} == EXPECTED_LINE_STATUSES
    assert parsed_rows[0][4:] == (1, 2, 3, "aB", -4, Decimal("5.5"), Decimal("-0.25"))
    assert all(row[4:] == (None,) * 7 for row in parsed_rows if row.status != "ok")


def test_sale_timestamps_are_converted_to_local_time_or_rejected(make_tables):
    raw_lines = [f"1,{timestamp},Retail," for timestamp in EXPECTED_LOCAL_TIMESTAMPS]
    uploads_df = make_tables(sale_upload=build_upload_rows(*raw_lines, "x,,,", "1,,"))[
        "sale_upload"
    ]
    parsed_df = (
        parse_sale_uploads(uploads_df)
        .orderBy("line_id")
        .select("status", "sale_datetime")
    )
    expected = [
        ("ok" if timestamp else "bad_time", timestamp)
        for timestamp in EXPECTED_LOCAL_TIMESTAMPS.values()
    ]
    assert collect_rows(parsed_df) == [
        *expected,
        ("bad_id", None),
        ("field_count", None),
    ]


def test_rerun_ingests_only_new_lines(make_tables, store):
    raw_lines = ["1,2,3,B,4,5,6", "cut,off", "1,2,3,B,4,5,6"]
    for count in (2, 3, 3):
        uploads_df = make_tables(
            sale_item_upload=build_upload_rows(*raw_lines[:count])
        )["sale_item_upload"]
        ingest_uploads(uploads_df, parse_sale_item_uploads, store)
    assert sorted(row.line_id for row in store.read(ACCEPTED).collect()) == [1, 3]
    assert collect_rows(store.read(QUARANTINE)) == [
        (2, "till.csv", "cut,off", "field_count")
    ]


def test_corrections_are_independent_of_batching_and_order(messy, messy_folder, store):
    uploads_df = messy["sale_item_upload"]
    for batch_filter in [
        "line_id BETWEEN 20 AND 40",
        "line_id > 40",
        "line_id < 30",
        "true",
    ]:
        merged_df = upsert_sale_item_corrections(
            messy.lines, uploads_df.filter(batch_filter), store
        )
    assert_matches_sql(merged_df, messy_folder, load_definition("corrected_sale_items"))
    assert {row.origin for row in merged_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }


def test_crash_during_upsert_preserves_previous_table(messy, messy_folder, store):
    uploads_df = messy["sale_item_upload"]
    rows_before_crash = collect_rows(
        upsert_sale_item_corrections(
            messy.lines, uploads_df.filter("line_id < 9"), store
        )
    )
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        upsert_sale_item_corrections(messy.lines, uploads_df, store)
    reopened_store = Store(store.spark, store.folder.root)
    assert_same_rows(
        collect_rows(reopened_store.read(SALE_LINES).drop("line_id")), rows_before_crash
    )
    merged_df = upsert_sale_item_corrections(messy.lines, uploads_df, reopened_store)
    assert_matches_sql(merged_df, messy_folder, load_definition("corrected_sale_items"))
