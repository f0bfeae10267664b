"""Stock and expiry reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.stock import capital, expiry, markdowns, movement
from rxledger.plans.defaults import resolve_date, resolve_period
from rxledger.sources.tables import Tables


def stock_movement(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute opening stock, purchases, sales and closing stock per medicine for a period."""
    period = resolve_period(start, end)
    return movement.stock_movement(Tables.from_source(spark, data_dir), period)


def stockout_spells(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Find periods of consecutive days when the ledger shows a medicine as out of stock."""
    return movement.stockout_spells(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def near_expiry_batches(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    days: int = expiry.EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Find batches with remaining stock that expire within `days` days."""
    return expiry.near_expiry_batches(
        Tables.from_source(spark, data_dir), resolve_date(today), days
    )


def expiry_risk_summary(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    days: int = expiry.EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Summarize the count, units and cost of near-expiry batches."""
    return expiry.expiry_risk_summary(
        Tables.from_source(spark, data_dir), resolve_date(today), days
    )


def markdown_candidates(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    days: int = expiry.EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Rank near-expiry batches by markdown priority."""
    return expiry.markdown_candidates(
        Tables.from_source(spark, data_dir), resolve_date(today), days
    )


def batch_markdown_prices(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    days: int = expiry.EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Compute the minimum markdown to clear each near-expiry batch and the units left to return."""
    tables = Tables.from_source(spark, data_dir)
    return markdowns.batch_markdown_prices(tables, resolve_date(today), days)


def expired_stock_losses(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute the units and cost of expired stock per month."""
    return expiry.compute_expired_stock_losses(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def expiry_sell_through(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Estimate each batch's sell-through before expiry at the typical sales rate."""
    return expiry.compute_expiry_sell_through(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def supplier_returns(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    days: int = expiry.EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Plan returns to each supplier for units expected to expire unsold within `days` days."""
    return capital.supplier_returns(
        Tables.from_source(spark, data_dir), resolve_date(today), days
    )


def stock_valuation(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Value each medicine's stock at cost, broken down by remaining shelf life."""
    return capital.stock_valuation(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def slow_moving_stock(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    cover_days: int = capital.LONG_HORIZON_DAYS,
) -> DataFrame:
    """Find medicines whose stock exceeds expected demand over `cover_days`."""
    tables = Tables.from_source(spark, data_dir)
    return capital.slow_moving_stock(tables, resolve_date(today), cover_days)
