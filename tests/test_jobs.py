"""Tests that batch jobs can be interrupted and rerun without data loss or duplicates."""

import csv
import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rxledger import Store, Tables
from rxledger.definitions import load_definition
from rxledger.jobs import sales_fact
from rxledger.jobs.cleaning import clean_source_tables, quarantine_name
from rxledger.jobs.export import export_reports, standard_reports
from rxledger.jobs.notices import OUTBOX, digest, reorder_notices
from rxledger.jobs.overview import dashboard_snapshot, executive_summary, snapshot_name
from rxledger.jobs.refresh import (
    DAILY_MEDICINE_SALES,
    MONTHLY_STOCK_LEDGER,
    STOCK_LEDGER,
    RefreshJob,
)
from rxledger.sources.csv_files import read_csv
from rxledger.sources.files import Folder
from rxledger.sources.store import Commit
from tests.builders import generate_dirty_rows, write_tables
from tests.dates import PERIOD, TODAY
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_plan,
    crash_before_commit,
    with_scan_counter,
)


def test_csv_export_is_idempotent_and_preserves_sort_order(
    spark, messy, tmp_path, configure
):
    folder = Folder(spark, str(tmp_path))
    with patch.object(Folder, "move", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        export_reports(messy, folder, PERIOD, TODAY)
    export_reports(messy, folder, PERIOD, TODAY)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_reports(messy, folder, PERIOD, TODAY)

    for name, report in standard_reports(messy, PERIOD, TODAY).items():
        assert not any(entry.is_dir() for entry in (tmp_path / name).iterdir())
        exported_df = read_csv(spark, folder.path(name), report.schema)
        assert_same_rows(collect_rows(exported_df), collect_rows(report))
    files = sorted((tmp_path / "stock_movement").glob("*.csv"))
    names = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            names += [row["name"] for row in csv.DictReader(file) if row["name"]]
    assert len(files) > 1 and names == sorted(names)


def test_parquet_export_scans_sale_lines_three_times(spark, messy, messy_folder, store):
    instrumented_tables, get_scan_count = with_scan_counter(messy)
    summary = export_reports(
        instrumented_tables, store.folder, PERIOD, TODAY, "parquet"
    )
    assert_matches_sql(summary, messy_folder, load_definition("exported_reports"))
    exported_df = spark.read.parquet(store.folder.path("monthly_revenue"))
    assert_matches_sql(exported_df, messy_folder, load_definition("monthly_revenue"))
    assert get_scan_count() == 3


def test_executive_summary_scans_sale_lines_twice(messy):
    instrumented_tables, get_scan_count = with_scan_counter(messy)
    executive_summary(instrumented_tables, TODAY).collect()
    assert get_scan_count() == 2


def test_sales_fact_is_partitioned_by_month_and_rejects_incomplete_rebuild(
    messy, store, monkeypatch
):
    for _ in range(2):
        sales_fact.build_sales_fact(messy, store)
    partitions = {
        path.name for path in Path(store.location(sales_fact.SALES_FACT)).iterdir()
    }
    assert {
        "sale_month=2025-12-01",
        "sale_month=__HIVE_DEFAULT_PARTITION__",
    } <= partitions

    incomplete_df = sales_fact.sales_fact(messy).filter("sale_date IS NOT NULL")
    monkeypatch.setattr(sales_fact, "sales_fact", lambda *_: incomplete_df)
    with pytest.raises(RuntimeError, match="were expected"):
        sales_fact.build_sales_fact(messy, store)
    assert store.read(sales_fact.SALES_FACT).count() == messy.lines.count()


def test_reorder_notices_are_unique_per_supplier_and_day(messy, store):
    first_run = collect_rows(reorder_notices(messy, store, TODAY))
    assert None in [supplier for supplier, *_ in first_run]
    reorder_notices(messy, store, TODAY + timedelta(1))
    assert_same_rows(collect_rows(reorder_notices(messy, store, TODAY)), first_run)
    outbox = store.read(OUTBOX).collect()
    assert (
        len({(row.notice_date, row.supplier_id) for row in outbox})
        == len(outbox)
        > len(first_run)
    )
    bodies = {row.supplier_id: row.body for row in outbox if row.notice_date == TODAY}
    assert all(
        f"by {shortfall} units" in bodies[supplier]
        for supplier, _, shortfall, _ in first_run
    )


def test_digest_lists_medicines_in_numeric_order_across_blocks(spark):
    ids = [10**9, 4096, 9, -1, 4095, 10, -5000]
    lines = spark.range(1).select(
        F.col("id").alias("supplier_id"),
        F.explode(F.lit(ids)).alias("medicine_id"),
        F.lit(2).alias("shortfall"),
    )
    assert collect_rows(digest(lines)) == [
        (0, 7, 14, ",".join(f"{n}:2" for n in sorted(ids)))
    ]


def test_dashboard_rerun_overwrites_only_same_day_snapshot(make_tables, store):
    yesterday = TODAY - timedelta(1)
    for day, name in [(yesterday, "old"), (TODAY, "draft"), (TODAY, "final")]:
        dashboard_snapshot(make_tables(medicine=[(1, name)]), store, day)
    names = [
        collect_rows(store.read(snapshot_name(day)).select("name"))
        for day in (yesterday, TODAY)
    ]
    assert names == [[("old",)], [("final",)]]


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (DAILY_MEDICINE_SALES, "daily_medicine_sales"),
        (MONTHLY_STOCK_LEDGER, "monthly_stock_ledger"),
    ],
    ids=["daily_sales", "stock_ledger"],
)
def test_incremental_refresh_matches_sql_after_loads_crash_and_replay(
    messy, messy_folder, store, tmp_path_factory, job, result
):
    for until in (date(2025, 1, 1), date(2025, 10, 1)):
        assert job.refresh(messy, store, until)
        rows = generate_dirty_rows(seed=1)
        for name in job.growing:
            rows[name] = [row for row in rows[name] if row[-1].date() < until]
        snapshot_folder = write_tables(tmp_path_factory.mktemp("arrived"), **rows)
        assert_matches_sql(job.read(store), snapshot_folder, load_definition(result))

    with crash_before_commit(), pytest.raises(SimulatedCrash):
        job.refresh(messy, store, date(2025, 11, 1))
    store = Store(store.spark, store.folder.root)
    assert not job.refresh(messy, store, date(2025, 10, 1))
    assert job.refresh(messy, store)
    assert not job.refresh(messy, store)
    assert_matches_sql(job.read(store), messy_folder, load_definition(result))


@pytest.mark.parametrize(
    ("plan", "units"),
    [
        ("refresh_daily_medicine_sales", "units"),
        ("refresh_monthly_stock_ledger", "sold_qty"),
    ],
)
def test_refresh_includes_late_arriving_rows(spark, tmp_path_factory, plan, units):
    out_dir = str(tmp_path_factory.mktemp("store"))
    lines = []
    header = (1, "2025-03-01 10:05", None, None, None, "2025-03-01 10:00")

    def append_and_refresh(*new_lines: tuple[int, str]) -> tuple[int, int]:
        lines.extend(
            (1, 1, 1, "B", qty, 1, 0, False, loaded_at) for qty, loaded_at in new_lines
        )
        rows = {
            "medicine": [(1, "A")],
            "pharmacy_sale": [header],
            "pharmacy_sale_item": lines,
        }
        folder = write_tables(tmp_path_factory.mktemp("tables"), **rows)
        [row] = run_plan(plan, spark, folder, out_dir=out_dir).collect()
        return row[units], Store(spark, out_dir).version

    assert append_and_refresh((2, "2025-03-01 10:00")) == (2, 1)
    assert append_and_refresh((5, "2025-03-01 10:00")) == (7, 2)
    assert append_and_refresh() == (7, 2)
    assert append_and_refresh((5, "2025-03-01 10:00"), (1, "2025-04-01 08:00")) == (
        13,
        3,
    )


def test_sale_line_scan_count_does_not_grow_with_backlog_size(
    messy, messy_folder, store
):
    instrumented_tables, get_scan_count = with_scan_counter(messy)
    load_ends = [date(2025, month, 1) for month in (10, 11, 12)]
    assert DAILY_MEDICINE_SALES.refresh(instrumented_tables, store, load_ends=load_ends)
    # Two scans plus a first-row fetch, which counts as a full scan on a table this small.
    assert get_scan_count() <= 3 and store.version == 4
    result = DAILY_MEDICINE_SALES.read(store)
    assert_matches_sql(result, messy_folder, load_definition("daily_medicine_sales"))


def test_backlog_processes_same_loads_as_separate_refreshes(
    spark, make_tables, tmp_path
):
    def collect_loads(as_backlog: bool) -> list[tuple]:
        def record_load(load: Tables, commit: Commit) -> None:
            loads.append(
                (Counter(collect_rows(load.sales)), json.dumps(commit.progress))
            )

        loads = []
        job = RefreshJob(["pharmacy_sale"], record_load, Store.read)
        store = Store(spark, str(tmp_path / f"store-{as_backlog}"))
        for count, until in [
            (0, None),
            (4, None),
            (8, date(2025, 5, 15)),
            (8, None),
            (8, None),
        ]:
            tables = make_tables(
                pharmacy_sale=[{"loaded_at": ts} for ts in timestamps[:count]]
            )
            if as_backlog:
                job.refresh(tables, store, until, load_ends)
            else:
                for end in [
                    *(end for end in load_ends if not until or end < until),
                    until,
                ]:
                    job.refresh(tables, store, end)
        return loads

    load_ends = [date(2025, month, 1) for month in (2, 3, 4, 6)]
    timestamps = [
        None,
        "2025-01-05",
        *["2025-03-01"] * 3,
        "2025-04-01",
        "2025-05-20",
        "2025-06-02",
    ]
    backlog_loads = collect_loads(as_backlog=True)
    assert [rows.total() for rows, _ in backlog_loads] == [0, 1, 2, 1, 1, 1, 1]
    assert backlog_loads == collect_loads(as_backlog=False)


def test_cleaning_deduplicates_repairs_and_quarantines_rows(make_tables, store):
    tables = make_tables(
        medicine=[(1, "A"), (1, "B"), (None, "C")],
        pharmacy_sale=[(1,), (1,)],
        purchase_stock=[
            (1, 1, 1, "AB-1"),
            (2, 1, 1, "C-2"),
            (3, 1, 1, "C2"),
            (4, 1, 1, "gone", None, None, -1),
        ],
        pharmacy_sale_item=[
            (1, 1, 1, "AB-1", 9),
            (1, 1, 1, "ab 1", 2, None, None, None, "2025-02-01"),
            (2, 1, 1, "c 2", 1),
            (3, 1, 1, "gone", 1),
            (4, 2, 1, "AB-1", 1),
            (5, 2, 1, "AB-1", -1),
            (6, 1, 1, "C2", 1),
        ],
    )
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        clean_source_tables(tables, store)
    outcomes = clean_source_tables(tables, store)
    assert sorted(
        row[1:] for row in collect_rows(outcomes) if row[0] == "pharmacy_sale_item"
    ) == [
        (1, "repaired", 2, "AB-1"),
        (1, "superseded", 9, "AB-1"),
        (2, "unmatched", 1, "c 2"),
        (3, "unmatched", 1, "gone"),
        (4, "orphan", 1, "AB-1"),
        (5, "negative_quantity", -1, "AB-1"),
        (6, "kept", 1, "C2"),
    ]
    cleaned = Tables.from_store(store)
    assert (collect_rows(cleaned.medicines.select("name")), cleaned.sales.count()) == (
        [("B",)],
        1,
    )
    repaired_df = store.read("pharmacy_sale_item").select("original_batch_no").dropna()
    assert collect_rows(repaired_df) == [("ab 1",)]
    quarantined_df = store.read(quarantine_name("medicine")).select("name", "outcome")
    assert sorted(collect_rows(quarantined_df)) == [("A", "superseded"), ("C", "no_id")]


def test_backdated_purchase_rewrites_only_affected_medicine_and_months(
    spark, make_tables, store
):
    def make_purchase(medicine: int, day: str, loaded_at: str) -> tuple:
        return (1, medicine, 1, "B", day, None, 10, 1, loaded_at)

    days = ["2025-01-05", "2025-02-05", "2025-03-05"]
    on_time = [make_purchase(medicine, day, day) for medicine in (1, 2) for day in days]
    tables = make_tables(
        purchase_stock=[*on_time, make_purchase(1, "2025-02-20", "2025-06-01")]
    )
    MONTHLY_STOCK_LEDGER.refresh(tables, store, date(2025, 4, 1))
    MONTHLY_STOCK_LEDGER.refresh(tables, store)
    last_write = spark.read.parquet(
        str(max(Path(store.folder.path(STOCK_LEDGER)).iterdir()))
    )
    assert_same_rows(
        [row[:6] for row in collect_rows(last_write)],
        [(1, date(2025, 2, 1), 10, 20, 0, 30), (1, date(2025, 3, 1), 30, 10, 0, 40)],
    )
