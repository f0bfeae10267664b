"""Data quality checks and profiling for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.quality import batches, checks, profiles, reconciliation
from rxledger.sources.tables import Tables


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables with their row counts and columns."""
    return profiles.table_inventory(Tables.from_source(spark, data_dir))


def preview_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "pharmacy_sale_item",
    count: int = 5,
) -> DataFrame:
    """Return the first `count` rows of a table in a deterministic order."""
    return profiles.preview_table(Tables.from_source(spark, data_dir), table, count)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every source column."""
    return profiles.approx_column_profile(Tables.from_source(spark, data_dir))


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing primary keys and negative quantities."""
    return checks.run_data_quality_checks(Tables.from_source(spark, data_dir))


def sales_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sale timestamps."""
    return checks.get_sales_date_range(Tables.from_source(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total units sold and the sale header count for report reconciliation."""
    return checks.compute_control_totals(Tables.from_source(spark, data_dir))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and orphaned rows."""
    return checks.audit_key_integrity(Tables.from_source(spark, data_dir))


def unmatched_sale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines with no matching purchase batch."""
    return batches.unmatched_sale_items(Tables.from_source(spark, data_dir))


def unmatched_line_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines with no matching batch by medicine and cause, with the revenue affected."""
    return batches.classify_unmatched_lines(Tables.from_source(spark, data_dir))


def batch_ledger_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were oversold, sold before delivery or sold after expiry."""
    return batches.find_batch_ledger_exceptions(Tables.from_source(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped or duplicated by each report's joins."""
    return reconciliation.reconcile_reports(Tables.from_source(spark, data_dir))
