"""Test that streaming jobs process new input and handle crashes, replays and late-arriving data."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rxledger import Store
from rxledger.definitions import load_definition
from rxledger.plans.live import follow_inbox
from rxledger.streaming import sales, stock
from rxledger.streaming.live import LiveJob
from rxledger.streaming.monitor import LEDGER, StockMonitor
from tests.builders import build_arrow_table, write_tables
from tests.dates import TODAY
from tests.support import (
    assert_matches_sql,
    collect_rows,
    run_plan,
    crash_before_commit,
)

START = datetime(2025, 3, 5)


class StreamingJobHarness:
    """Write input files to an inbox and process them, starting a new job run each time."""

    def __init__(self, job: LiveJob, store: Store) -> None:
        self.job = job
        self.store = store
        self.numbers = count()
        self.inbox = Path(store.folder.root).with_name("inbox")

    def drop(self, **rows_by_table: list) -> None:
        for name, table_rows in rows_by_table.items():
            staging_path = self.inbox / name / "_arriving"
            staging_path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(build_arrow_table(name, table_rows), staging_path)
            staging_path.rename(staging_path.with_name(f"{next(self.numbers)}.parquet"))

    def send(self, **rows_by_table: list) -> list[tuple]:
        self.drop(**rows_by_table)
        return sorted(collect_rows(self.job.run(str(self.inbox), self.store)))

    def forget_last_batch(self) -> None:
        """Delete Spark's latest commit log entry to simulate a crash after the store commits."""
        commit_log_dir = Path(self.store.folder.path("_stream/commits"))
        last_batch_id = max(int(path.name) for path in commit_log_dir.glob("[0-9]*"))
        (commit_log_dir / str(last_batch_id)).unlink()
        (commit_log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_purchase_row(
    units: int, batch: str = "B", expires_in: int = 30, hour: int = 0
) -> tuple:
    expiry = TODAY + timedelta(expires_in)
    return (1, 1, 1, batch, None, expiry, units, 1, START + timedelta(hours=hour))


def make_sale_item_row(
    units: int, sale_id: int = 1, medicine: int = 1, hour: int = 0
) -> tuple:
    return (
        1,
        sale_id,
        medicine,
        "B",
        units,
        10,
        None,
        False,
        START + timedelta(hours=hour),
    )


def make_sale_header_row(
    sale_id: int, hour: int = 0, sold_at: str = "2025-11-24"
) -> tuple:
    return (sale_id, sold_at, "Retail", "Cash", None, START + timedelta(hours=hour))


WEEKLY_SALES_TABLES = {
    "medicine": [(1, "A")],
    "pharmacy_sale": [
        make_sale_header_row(n, sold_at=str(TODAY - timedelta(weeks=n)))
        for n in range(1, 53)
    ],
    "pharmacy_sale_item": [make_sale_item_row(1, sale_id=n) for n in range(1, 53)],
}


def test_stock_levels_process_files_exactly_once_across_crashes(store):
    harness = StreamingJobHarness(stock.stock_levels(), store)
    assert harness.send(pharmacy_sale_item=[make_sale_item_row(3)]) == [
        (1, "B", 0, 3, -3)
    ]
    with crash_before_commit(), pytest.raises(StreamingQueryException):
        harness.send(purchase_stock=[make_purchase_row(10)])
    assert harness.send() == [(1, "B", 10, 3, 7)]
    harness.forget_last_batch()
    assert harness.send(pharmacy_sale_item=[make_sale_item_row(1)]) == [
        (1, "B", 10, 4, 6)
    ]


def test_monthly_revenue_processes_files_exactly_once_across_crashes(
    make_tables, store
):
    static_tables = make_tables(
        medicine=[(1, "A", 10)], pharmacy_sale=[make_sale_header_row(1)]
    )
    harness = StreamingJobHarness(sales.monthly_revenue(static_tables), store)
    assert harness.send(pharmacy_sale_item=[make_sale_item_row(1)])[0][1:] == (
        10,
        None,
        1,
        11,
    )
    with crash_before_commit(), pytest.raises(StreamingQueryException):
        harness.send(pharmacy_sale_item=[make_sale_item_row(2)])
    assert harness.send()[0][1:] == (30, None, 3, 33)
    harness.forget_last_batch()
    assert harness.send()[0][1:] == (30, None, 3, 33)


def test_watch_list_updates_when_stock_expiry_or_current_date_changes(store):
    def select_batch_status(rows: list[tuple]) -> list[tuple]:
        return [(batch, days_left, units) for _, batch, _, days_left, units in rows]

    harness = StreamingJobHarness(stock.build_expiry_watch_list_job(TODAY), store)
    purchases = [
        make_purchase_row(5),
        make_purchase_row(5, "C"),
        make_purchase_row(5, "D", 0),
        make_purchase_row(5, "E", 61),
    ]
    rows = harness.send(
        purchase_stock=purchases, pharmacy_sale_item=[make_sale_item_row(2)]
    )
    assert select_batch_status(rows) == [("B", 30, 3), ("C", 30, 5), ("D", 0, 5)]
    rows = harness.send(
        purchase_stock=[make_purchase_row(1, "C", -1)],
        pharmacy_sale_item=[make_sale_item_row(3)],
    )
    assert select_batch_status(rows) == [("D", 0, 5)]
    harness.job = stock.build_expiry_watch_list_job(TODAY + timedelta(1))
    assert select_batch_status(
        harness.send(pharmacy_sale_item=[make_sale_item_row(-1)])
    ) == [("B", 29, 1), ("E", 60, 5)]


def test_reorder_alert_is_raised_once_until_stock_recovers(make_tables, store):
    harness = StreamingJobHarness(
        stock.reorder_alerts(make_tables(**WEEKLY_SALES_TABLES), TODAY), store
    )
    assert harness.send(purchase_stock=[make_purchase_row(2)]) == [(1, 2, 2, 0, 1)]
    assert harness.send(pharmacy_sale_item=[make_sale_item_row(1)]) == [(1, 1, 2, 1, 1)]
    assert harness.send(purchase_stock=[make_purchase_row(2)]) == []
    assert harness.send(pharmacy_sale_item=[make_sale_item_row(3)]) == [(1, 0, 2, 2, 4)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("stock_levels", [(1, "B", 10_000, 54, 9946), (1, "idle", 3, 0, 3)]),
        ("expiry_risk", [(1, "B", TODAY, 0, 9946), (1, "idle", TODAY, 0, 3)]),
        ("reorder_alerts", []),
        ("unmatched_batches", []),
    ],
)
def test_stock_jobs_bootstrap_from_source_tables(
    spark, store, tmp_path_factory, job, expected
):
    source_folder = write_tables(
        tmp_path_factory.mktemp("books"),
        purchase_stock=[
            make_purchase_row(10_000, expires_in=0),
            make_purchase_row(3, "idle", expires_in=0),
        ],
        **WEEKLY_SALES_TABLES,
    )
    harness = StreamingJobHarness(stock.stock_levels(), store)
    for _ in range(2):
        harness.drop(pharmacy_sale_item=[make_sale_item_row(1, hour=9)])
        result_df = follow_inbox(
            spark, source_folder, job, str(harness.inbox), store.folder.root, TODAY
        )
    assert sorted(collect_rows(result_df)) == expected


def test_monitor_waits_for_all_feeds_refreshes_reorder_points_and_keeps_history(
    make_tables, store
):
    def to_hour_offset(day: int) -> int:
        return ((TODAY - START.date()).days + day) * 24 + 9

    def make_delivery_row(units: int, hour: int = 0) -> tuple:
        return (
            1,
            1,
            1,
            "B",
            "2024-01-01",
            None,
            units,
            1,
            START + timedelta(hours=hour),
        )

    monitor = StockMonitor(
        make_tables(purchase_stock=[make_delivery_row(55)], **WEEKLY_SALES_TABLES),
        TODAY,
    )
    harness = StreamingJobHarness(monitor.job(), store)
    days = [TODAY + timedelta(n) for n in range(20)]
    # Three units are in stock and the reorder point is 2. One is sold on day 0; its sale header
    # arrives on day 1.
    sale_items = [
        make_sale_item_row(1, sale_id=99, hour=to_hour_offset(0)),
        make_sale_item_row(0, hour=to_hour_offset(2)),
    ]
    assert (
        harness.send(
            pharmacy_sale_item=sale_items,
            purchase_stock=[make_delivery_row(0, to_hour_offset(2))],
        )
        == []
    )
    headers = [
        make_sale_header_row(99, to_hour_offset(1), str(TODAY)),
        make_sale_header_row(98, to_hour_offset(2), str(days[2])),
    ]
    assert harness.send(pharmacy_sale=headers) == [(1, days[2], 2, 2, None)]
    harness.forget_last_batch()
    # A delivery closes the alert. Selling 53 units in one week then raises the reorder point to
    # ceil(4 + 1.65 * 10.2).
    harness.send(
        purchase_stock=[make_delivery_row(60, to_hour_offset(3))],
        pharmacy_sale_item=[make_sale_item_row(52, 98, 1, to_hour_offset(3))],
    )
    assert sorted(collect_rows(monitor.check_through(store, days[9]))) == [
        (1, days[2], 2, 2, days[4]),
        (1, days[7], 10, 21, None),
    ]


def test_monitor_reads_micro_batch_once_and_writes_ledger_once(make_tables, store):
    monitor = StockMonitor(make_tables(**WEEKLY_SALES_TABLES), TODAY)
    harness = StreamingJobHarness(monitor.job(), store)
    hour = ((TODAY - START.date()).days + 9) * 24
    harness.drop(
        purchase_stock=[make_purchase_row(1, hour=hour)],
        pharmacy_sale=[make_sale_header_row(99, hour)],
        pharmacy_sale_item=[make_sale_item_row(1, sale_id=99, hour=hour)],
    )
    query = harness.job.start(str(harness.inbox), store)
    query.awaitTermination()
    monitor.check_through(store, TODAY + timedelta(10))
    assert sum(batch.numInputRows for batch in query.recentProgress) == 3
    assert len(store.folder.names_in(LEDGER)) == 1


def test_reorder_points_use_only_sales_loaded_by_refresh_time(spark, tmp_path):
    def make_header(
        sale_id: int | None, sale_date: str | None, loaded_at: str
    ) -> tuple:
        return (sale_id, sale_date, None, None, None, loaded_at)

    def make_item(
        sale_id: int | None, medicine: int | None, units: int | None, loaded_at: str
    ) -> tuple:
        return (1, sale_id, medicine, "B", units, None, None, None, loaded_at)

    # Each medicine is out of stock for one day in a different week, so its alert shows that
    # week's reorder point.
    medicines = range(18)
    stockout_dates = [
        date(2025, 9, 2) + timedelta(weeks=medicine) for medicine in medicines
    ]
    purchases = [
        (1, medicine, 1, "B", day, None, units)
        for medicine, stockout_date in zip(medicines, stockout_dates)
        for day, units in [
            ("2024-01-01", 9000),
            (stockout_date, -9000),
            (stockout_date + timedelta(1), 9000),
        ]
    ]
    # Sale 1 ages out of the lookback window, sale 2 is resent and has late-arriving items,
    # and the header for sale 3 arrives after its item.
    headers = [
        make_header(1, "2024-09-20", "2024-09-20"),
        make_header(3, "2025-09-03", "2025-10-20"),
    ]
    headers += [
        make_header(2, "2025-08-05", loaded_at)
        for loaded_at in ("2025-08-05", "2025-11-30")
    ]
    headers += [
        make_header(4, None, "2025-09-05"),
        make_header(None, "2025-09-05", "2025-12-30"),
    ]
    sale_items = [(1, 300, "2024-09-20"), (2, 40, "2025-08-05"), (3, 70, "2025-09-03")]
    sale_items += [
        (2, 50, "2025-09-09"),
        (2, 50, "2025-09-09"),
        (2, -20, "2025-09-14 23:00"),
    ]
    sale_items += [
        (2, None, "2025-10-06"),
        (2, 60, "2025-11-03"),
        (1, 10, "2025-11-15"),
    ]
    sale_items += [(4, 5, "2025-09-05"), (None, 5, "2025-12-30")]
    folder = write_tables(
        tmp_path,
        medicine=[(medicine,) for medicine in (*medicines, 0, None)],
        purchase_stock=[*purchases, *({"loaded_at": day} for day in stockout_dates)],
        pharmacy_sale=headers,
        pharmacy_sale_item=[
            make_item(sale_id, medicine, units, loaded_at)
            for medicine in (*medicines, None)
            for sale_id, units, loaded_at in sale_items
        ],
    )
    alerts_df = run_plan("stream_stock_monitor", spark, folder)
    assert alerts_df.count() == len(medicines)
    assert_matches_sql(alerts_df, folder, load_definition("stock_alert_history"))


def test_unmatched_batch_issue_opens_resolves_and_is_retracted_by_late_arriving_purchase(
    store,
):
    def to_timestamp(hour: int) -> datetime:
        return START + timedelta(hours=hour)

    harness = StreamingJobHarness(stock.unmatched_batches(), store)
    rows = harness.send(
        pharmacy_sale_item=[
            make_sale_item_row(2, hour=1),
            make_sale_item_row(3, hour=5),
        ]
    )
    assert rows == [(1, "B", 2, 5, to_timestamp(1), None)]
    rows = harness.send(
        purchase_stock=[make_purchase_row(9, hour=5)],
        pharmacy_sale_item=[make_sale_item_row(1, hour=6)],
    )
    assert rows == [(1, "B", 1, 2, to_timestamp(1), to_timestamp(5))]
    assert harness.send(purchase_stock=[make_purchase_row(9, hour=0)]) == []


def test_late_refund_updates_top_seller_for_past_week(make_tables, store):
    static_tables = make_tables(
        pharmacy_sale=[
            make_sale_header_row(1, sold_at="2023-01-08"),
            make_sale_header_row(2),
        ]
    )
    harness = StreamingJobHarness(
        sales.build_top_sellers_job(static_tables, count=1), store
    )
    harness.send(
        pharmacy_sale_item=[
            make_sale_item_row(5),
            make_sale_item_row(4, medicine=2),
            make_sale_item_row(1, sale_id=2),
        ]
    )
    rows = harness.send(pharmacy_sale_item=[make_sale_item_row(-2)])
    assert [(str(week), *rest) for week, *rest in rows] == [
        ("2023-01-02", 1, 2, 4),
        ("2025-11-24", 1, 1, 1),
    ]


def test_join_state_is_retained_seven_days_for_late_data_then_evicted(store):
    harness = StreamingJobHarness(sales.build_daily_takings_job(), store)
    sale_items = [
        make_sale_item_row(1),
        make_sale_item_row(2, sale_id=2),
        make_sale_item_row(4, sale_id=3, hour=900),
    ]
    assert harness.send(pharmacy_sale_item=sale_items) == []
    assert harness.send(
        pharmacy_sale=[
            make_sale_header_row(1, hour=168),
            make_sale_header_row(2, hour=169),
        ]
    )[0][2:] == (1, 10, 0)
    assert harness.send(pharmacy_sale=[make_sale_header_row(3, hour=732)] * 2)[0][
        2:
    ] == (3, 90, 0)
    state = Store(store.spark, store.folder.root)
    for table in ("waiting_bills", "waiting_headers"):
        assert [row.sale_id for row in state.read(table).collect()] == [3]


def test_running_query_processes_files_as_they_arrive(store):
    harness = StreamingJobHarness(stock.stock_levels(), store)
    query = harness.job.start(str(harness.inbox), store, every_seconds=1)
    try:
        for on_hand in (5, 10):
            harness.drop(purchase_stock=[make_purchase_row(5)])
            query.processAllAvailable()
            result_df = Store(store.spark, store.folder.root).read(harness.job.result)
            assert result_df.first().on_hand == on_hand
    finally:
        query.stop()


def test_job_runs_by_name_and_rejects_replay_over_existing_state(spark, messy, store):
    harness = StreamingJobHarness(stock.stock_levels(), store)
    harness.drop(purchase_stock=[make_purchase_row(5)])
    inbox = str(harness.inbox)
    levels_df = follow_inbox(
        spark, inbox, "stock_levels", inbox, store.folder.root, from_books=False
    )
    assert collect_rows(levels_df) == [(1, "B", 5, 0, 5)]
    with pytest.raises(FileExistsError):
        harness.job.replay(messy, store, instalments=2)
