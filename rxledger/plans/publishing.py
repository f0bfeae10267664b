"""Exports, summaries and materialized aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.jobs import export, overview, refresh, sales_fact
from rxledger.operators.margins.fallback_costs import get_fallback
from rxledger.plans.defaults import resolve_date, resolve_period, get_output_store
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables


def export_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the ten standard reports to `out_dir` (CSV by default) and return a file manifest."""
    period = resolve_period(start, end)
    tables = Tables.from_source(spark, data_dir)
    export_dir = get_output_store(spark, out_dir).folder
    return export.export_reports(
        tables, export_dir, period, resolve_date(today), file_format
    )


def executive_summary(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the five key findings as a single row."""
    return overview.executive_summary(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write today's snapshot of sales rank, expiry risk and low-stock status per medicine."""
    tables = Tables.from_source(spark, data_dir)
    return overview.dashboard_snapshot(
        tables, get_output_store(spark, out_dir), resolve_date(today)
    )


def build_sales_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost_fallback: str | None = None,
) -> DataFrame:
    """Write the sale line fact table with date, tax, cost and profit, partitioned by month."""
    tables = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return sales_fact.build_sales_fact(tables, store, get_fallback(cost_fallback))


def refresh_daily_medicine_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: date | None = None,
    load_ends: Sequence[date] = (),
) -> DataFrame:
    """Merge the rows loaded before `until` into the stored revenue per day and medicine."""
    tables = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return _refreshed(refresh.DAILY_MEDICINE_SALES, tables, store, until, load_ends)


def refresh_monthly_stock_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: date | None = None,
    load_ends: Sequence[date] = (),
) -> DataFrame:
    """Merge the rows loaded before `until` into the stored stock ledger per medicine and month."""
    tables = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return _refreshed(refresh.MONTHLY_STOCK_LEDGER, tables, store, until, load_ends)


def stored_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Read the current version of a job's output table from `store_dir`."""
    return Store(spark, store_dir).read(table)


def _refreshed(
    job: refresh.RefreshJob,
    tables: Tables,
    store: Store,
    until: date | None,
    load_ends: Sequence[date],
) -> DataFrame:
    """Run an incremental refresh and return the updated table.

    All rows are merged if `until` is None. Use `load_ends` to split a large backlog into
    smaller loads.
    """
    job.refresh(tables, store, until, load_ends)
    return job.read(store)
