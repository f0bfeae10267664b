"""Per-medicine demand forecasts and backtesting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.money import or_zero, percentage, total
from rxledger.operators.matching import filter_to_catalogue
from rxledger.operators.planning.demand import (
    HISTORY_WEEKS,
    LinearTrend,
    demand_and_stock,
    demand_history_aggregates,
    aggregate_weekly_demand,
)
from rxledger.sources.tables import Tables

HORIZON_WEEKS = 4
SMOOTHING_WEIGHTS = [tenths / 10 for tenths in range(1, 10)]

# Relative tolerance for comparing squared errors. Ties go to the lowest smoothing weight.
ERROR_TOLERANCE = 1e-9


def sum_units_in_weeks(start_week: int, end_week: int) -> Column:
    """Return an aggregate that sums `units` from `start_week` to `end_week`, inclusive."""
    return total(F.when(F.col("week").between(start_week, end_week), F.col("units")))


def expand_by_forecast_origin(
    demand: DataFrame, origins: list[int], weeks_back: int, horizon: int
) -> DataFrame:
    """Explode weekly `demand` by forecast `origin`, making `week` relative to that origin.

    Only weeks within the origin's lookback period or horizon are kept.
    """
    return (
        demand.withColumn("origin", F.explode(F.lit(origins)))
        .withColumn("week", F.col("week") - F.col("origin"))
        .filter(F.col("week").between(-weeks_back, horizon - 1))
    )


def demand_forecast(
    tables: Tables,
    today: date,
    weeks: int = HISTORY_WEEKS,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return weekly trend forecasts and cumulative stock shortfalls for recently sold medicines."""
    trend = LinearTrend(weeks)

    def forecast_week(week: int) -> Column:
        scaled_shortfall = (
            sum(map(trend.numerator, range(week + 1)))
            - F.col("stock") * trend.denominator
        )
        return F.struct(
            F.lit(today + timedelta(weeks=week)).alias("week_start"),
            trend.value(week).alias("forecast_qty"),
            (F.greatest(scaled_shortfall, F.lit(0)) / trend.denominator).alias(
                "units_to_order"
            ),
        )

    forecasts = F.array(*map(forecast_week, range(horizon)))
    return demand_and_stock(tables, today, weeks).select(
        "medicine_id", F.inline(forecasts)
    )


def demand_forecast_smoothed(
    tables: Tables, today: date, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Forecast next week's demand by exponential smoothing, using each medicine's best `alpha`."""
    weekly_demand = (
        aggregate_weekly_demand(tables, today, weeks)
        .groupBy("medicine_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias(
                "units"
            ),
            (F.sum("units") / weeks).alias("mean"),
        )
    )
    series = F.transform(
        F.sequence(F.lit(-weeks), F.lit(-1)),
        lambda week: or_zero(F.try_element_at("units", week)),
    )
    fits = F.transform(F.lit(SMOOTHING_WEIGHTS), _apply_exponential_smoothing)
    error_threshold = F.array_min("fits.squared_error") * (1 + ERROR_TOLERANCE)
    best_fit = F.filter("fits", lambda fit: fit["squared_error"] <= error_threshold)[0]
    return (
        filter_to_catalogue(weekly_demand, tables.medicines)
        .select("medicine_id", "mean", _prevent_inlining(series).alias("series"))
        .select("medicine_id", _prevent_inlining(fits).alias("fits"))
        .select(
            "medicine_id",
            best_fit["alpha"].alias("alpha"),
            F.greatest(best_fit["level"], F.lit(0.0)).alias("forecast_qty"),
            F.sqrt(best_fit["squared_error"] / weeks).alias("rmse"),
        )
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining `expr` into a lambda and re-evaluating it per element."""
    return F.explode(F.array(expr))


def _apply_exponential_smoothing(alpha: Column) -> Column:
    def build_state(level: Column, squared_error: Column) -> Column:
        return F.struct(level.alias("level"), squared_error.alias("squared_error"))

    def update_state(acc: Column, units: Column) -> Column:
        error = units - acc["level"]
        return build_state(
            acc["level"] + alpha * error, acc["squared_error"] + error * error
        )

    initial_state = build_state(F.col("mean"), F.lit(0.0))
    return F.aggregate(
        "series", initial_state, update_state, lambda acc: acc.withField("alpha", alpha)
    )


def forecast_backtest(
    tables: Tables,
    today: date,
    origin_count: int = 4,
    weeks: int = HISTORY_WEEKS,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Compute `mean`, `last` and `trend` forecast errors over the latest completed horizons."""
    origins = [-horizon * steps for steps in range(1, origin_count + 1)]
    forecast_weeks = range(horizon)
    histories = (
        expand_by_forecast_origin(
            aggregate_weekly_demand(tables, today, weeks - origins[-1]),
            origins,
            weeks,
            horizon,
        )
        .groupBy("medicine_id", "origin")
        .agg(
            *demand_history_aggregates(weeks),
            sum_units_in_weeks(-1, -1).alias("last"),
            F.array(*(sum_units_in_weeks(week, week) for week in forecast_weeks)).alias(
                "actual"
            ),
        )
        .filter(F.col("selling_weeks") > 0)
    )
    actuals = [F.col("actual")[week] for week in forecast_weeks]
    forecasts_by_method = {
        "mean": [F.greatest("mean", F.lit(0.0))] * horizon,
        "last": [F.greatest("last", F.lit(0.0))] * horizon,
        "trend": [LinearTrend(weeks).value(week) for week in forecast_weeks],
    }
    method_metrics = [
        F.struct(
            F.lit(method).alias("method"),
            sum(forecast).alias("forecast"),
            sum(
                F.abs(predicted - actual)
                for predicted, actual in zip(forecast, actuals)
            ).alias("error"),
        )
        for method, forecast in forecasts_by_method.items()
    ]
    return (
        filter_to_catalogue(histories, tables.medicines)
        .select(
            "origin", sum(actuals).alias("sold"), F.inline(F.array(*method_metrics))
        )
        .groupBy(
            F.date_add(F.lit(today), F.col("origin") * 7).alias("origin"), "method"
        )
        .agg(
            F.count("*").alias("medicine_count"),
            F.sum("sold").alias("actual_units"),
            F.sum("forecast").alias("forecast_units"),
            F.sum("error").alias("abs_error"),
            percentage(F.sum("error"), F.sum("sold")).alias("error_pct"),
        )
    )
