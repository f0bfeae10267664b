"""Supplier reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.suppliers import negotiation, performance, sourcing
from rxledger.plans.defaults import resolve_date
from rxledger.sources.tables import Tables


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, spend, distinct medicines, average price and top medicine per supplier."""
    return performance.supplier_performance(Tables.from_source(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's rank and share of total purchase value."""
    return performance.supplier_concentration(Tables.from_source(spark, data_dir))


def supplier_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rate, lead time and return rate per supplier to support negotiations."""
    return performance.build_supplier_delivery_scorecard(
        Tables.from_source(spark, data_dir)
    )


def supplier_price_gaps(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute the past year's potential savings from using each medicine's cheapest supplier."""
    return sourcing.compute_supplier_price_gaps(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def supplier_negotiation_shortlist(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    large_share_pct: float = 80.0,
) -> DataFrame:
    """List major suppliers with late deliveries or high return rates, and their savings targets."""
    tables = Tables.from_source(spark, data_dir)
    return negotiation.supplier_negotiation_shortlist(
        tables, resolve_date(today), large_share_pct
    )


def medicine_sourcing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration per medicine."""
    return sourcing.compute_medicine_sourcing_risk(Tables.from_source(spark, data_dir))


def approx_recent_median_cost(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute each medicine's min, approximate median and max purchase price over the past year."""
    return sourcing.estimate_recent_median_cost(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )
