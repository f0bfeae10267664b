"""Streaming jobs, replayed over historical data or run on files arriving in an inbox directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.money import cast_decimals_to_double
from rxledger.plans.defaults import (
    DEFAULT_REPLAY_BATCHES,
    resolve_date,
    resolve_period,
    get_output_store,
)
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables
from rxledger.streaming import sales, stock
from rxledger.streaming.live import LiveJob
from rxledger.streaming.monitor import INPUT_TABLES, StockMonitor


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay sale lines through the streaming monthly revenue job."""
    history = Tables.from_source(spark, data_dir)
    return cast_decimals_to_double(
        _replay(sales.monthly_revenue(history), spark, history, instalments)
    )


def stream_top_sellers(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay sale lines through the streaming weekly top sellers job."""
    history = Tables.from_source(spark, data_dir)
    return _replay(sales.build_top_sellers_job(history), spark, history, instalments)


def stream_daily_takings(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay sale headers and lines through the streaming job for daily revenue by payment mode."""
    history = Tables.from_source(spark, data_dir)
    return cast_decimals_to_double(
        _replay(sales.build_daily_takings_job(), spark, history, instalments)
    )


def stream_stock_levels(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay purchases and sale lines through the streaming job for stock levels per batch."""
    history = Tables.from_source(spark, data_dir)
    return _replay(stock.stock_levels(), spark, history, instalments)


def stream_expiry_risk(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay purchases and sale lines through the streaming expiry watch list job."""
    history = Tables.from_source(spark, data_dir)
    return _replay(
        stock.build_expiry_watch_list_job(resolve_date(today)),
        spark,
        history,
        instalments,
    )


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay purchases and sale lines through the streaming reorder alerts job."""
    history = Tables.from_source(spark, data_dir)
    alerts = _replay(
        stock.reorder_alerts(history, resolve_date(today)), spark, history, instalments
    )
    return alerts.drop("raised_in")


def stream_unmatched_batches(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay purchases and sale lines to detect batches sold before their purchase was recorded."""
    history = Tables.from_source(spark, data_dir)
    return _replay(stock.unmatched_batches(), spark, history, instalments)


def stream_stock_monitor(
    spark: SparkSession,
    data_dir: str,
    first_check: date | None = None,
    last_check: date | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the daily stock checks from a snapshot as of `first_check` and return all alerts."""
    history = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, None)
    check_period = resolve_period(first_check, last_check)
    in_snapshot = ~check_period.has_begun_at("loaded_at")
    snapshot, incremental_tables = (
        history.replacing(
            **{name: history[name].filter(condition) for name in INPUT_TABLES}
        )
        for condition in (in_snapshot, ~in_snapshot)
    )
    monitor = StockMonitor(snapshot, check_period.start)
    monitor.job(check_period.end).replay(incremental_tables, store, instalments)
    return monitor.check_through(store, check_period.end)


def follow_inbox(
    spark: SparkSession,
    data_dir: str,
    job: str,
    inbox: str,
    out_dir: str,
    as_of: date | None = None,
    from_books: bool = True,
    every_seconds: int | None = None,
    max_files: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a streaming job on the files in `inbox`, once or at a fixed interval until stopped.

    Stock jobs initialize their state from the purchases and sales in `data_dir`, so `inbox` must
    contain only later records. Disable `from_books` if it contains the full history. `as_of`
    overrides the current date.
    """
    static_tables = Tables.from_source(spark, data_dir)
    store = Store(spark, out_dir)
    snapshot = static_tables if from_books else None
    start_date = date.fromisoformat(
        store.progress.get("start", resolve_date(as_of).isoformat())
    )
    jobs = {
        "monthly_revenue": sales.monthly_revenue(static_tables),
        "top_sellers": sales.build_top_sellers_job(static_tables),
        "daily_takings": sales.build_daily_takings_job(),
        "stock_levels": stock.stock_levels(snapshot),
        "expiry_risk": stock.build_expiry_watch_list_job(as_of, books=snapshot),
        "reorder_alerts": stock.reorder_alerts(
            static_tables, resolve_date(as_of), books=snapshot
        ),
        "unmatched_batches": stock.unmatched_batches(snapshot),
    }
    if from_books:
        jobs["stock_monitor"] = StockMonitor(static_tables, start_date).job()
    if job not in jobs:
        raise ValueError(f"unknown live job {job}; the jobs are {', '.join(jobs)}")
    run_options = {
        "every_seconds": every_seconds,
        "max_files": max_files,
        "partitions": partitions,
    }
    return jobs[job].run(inbox, store, **run_options)


def _replay(
    job: LiveJob, spark: SparkSession, history: Tables, instalments: int
) -> DataFrame:
    return job.replay(history, get_output_store(spark, None), instalments)
