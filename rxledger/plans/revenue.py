"""Revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.revenue import sellers, totals, trends
from rxledger.plans.defaults import resolve_period
from rxledger.sources.tables import Tables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue, discount, tax and net revenue per calendar month."""
    return totals.monthly_revenue(Tables.from_source(spark, data_dir))


def monthly_revenue_tax_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, treating selling prices as tax-inclusive."""
    return totals.monthly_revenue(
        Tables.from_source(spark, data_dir), tax_inclusive=True
    )


def gst_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxable value and GST per month and tax rate."""
    return totals.gst_by_rate(Tables.from_source(spark, data_dir))


def revenue_by_customer_payment(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    tax_inclusive: bool = False,
) -> DataFrame:
    """Compute revenue per customer type and payment mode from `start` through `end`."""
    period = resolve_period(start, end)
    tables = Tables.from_source(spark, data_dir)
    return totals.revenue_by_customer_payment(tables, period, tax_inclusive)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, customer type and payment mode, with all subtotals."""
    return totals.revenue_cube(Tables.from_source(spark, data_dir))


def top_medicines_by_quantity(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` medicines by units sold."""
    return sellers.top_medicines_by_quantity(Tables.from_source(spark, data_dir), count)


def top_medicines_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 10, tax_inclusive: bool = False
) -> DataFrame:
    """Return the top `count` medicines by net revenue."""
    tables = Tables.from_source(spark, data_dir)
    return sellers.top_medicines_by_revenue(tables, count, tax_inclusive)


def revenue_concentration(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Compute the share of net revenue from the top `count` medicines."""
    return sellers.revenue_concentration(Tables.from_source(spark, data_dir), count)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue with month-over-month and year-over-year comparisons."""
    return trends.compute_monthly_revenue_trend(Tables.from_source(spark, data_dir))


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of the year by average net revenue to help schedule promotions."""
    return trends.revenue_seasonality(Tables.from_source(spark, data_dir))
