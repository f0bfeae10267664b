"""Demand forecasting and reorder planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.jobs import evaluation, notices
from rxledger.operators.planning import classes, forecasts, order_optimization, reorder
from rxledger.plans.defaults import resolve_date, get_output_store
from rxledger.sources.tables import Tables


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Classify medicines with sales by revenue (ABC) and demand variability (XYZ)."""
    return classes.abc_xyz_classes(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def reorder_points(
    spark: SparkSession, data_dir: str, today: date | None = None, count: int = 10
) -> DataFrame:
    """Compute safety stock and reorder points for the fastest-moving medicines."""
    return reorder.compute_reorder_points(
        Tables.from_source(spark, data_dir), resolve_date(today), count=count
    )


def reorder_points_measured_lead(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute reorder points for all medicines with sales, using their observed lead times."""
    tables = Tables.from_source(spark, data_dir)
    return reorder.compute_reorder_points_measured_lead(tables, resolve_date(today))


def low_stock_alerts(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Find medicines at or below their reorder point, with the shortfall."""
    return reorder.low_stock_alerts(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def reorder_notices(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one reorder message per supplier and day to the outbox in `out_dir`."""
    tables = Tables.from_source(spark, data_dir)
    return notices.reorder_notices(
        tables, get_output_store(spark, out_dir), resolve_date(today)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Forecast four weeks of demand from each medicine's trend, with the quantity to order."""
    return forecasts.demand_forecast(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def demand_forecast_smoothed(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Forecast next week's demand per medicine using exponential smoothing."""
    return forecasts.demand_forecast_smoothed(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def demand_forecast_learned(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast four weeks of demand with one global model; write error metrics to `out_dir`."""
    tables = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return evaluation.evaluate_learned_forecast(tables, store, resolve_date(today))


def forecast_backtest(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Backtest three baseline forecasts on each of the last four 4-week windows."""
    return forecasts.forecast_backtest(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def purchase_order_plan(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Plan today's order quantities and suppliers to reach each target stock level."""
    return reorder.plan_purchase_orders(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def purchase_order_optimization(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    horizon_days: int = 91,
) -> DataFrame:
    """Optimize order sizes, dates and suppliers for cost, stockouts, waste and sourcing risk."""
    tables = Tables.from_source(spark, data_dir)
    return order_optimization.purchase_order_optimization(
        tables, resolve_date(today), horizon_days
    )
