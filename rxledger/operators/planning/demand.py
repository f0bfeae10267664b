"""Weekly demand per medicine.

Weeks are offsets from `today`: week 0 starts on that date and week -1 ends the day before. A week
without sales has no row but counts as 0, so all statistics derive from sums and the week count.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of, in_days_before
from rxledger.functions.money import or_zero, total
from rxledger.operators.matching import (
    filter_to_catalogue,
    aggregate_lines_by_header,
    filter_by_sale_id_range,
)
from rxledger.operators.stock.movement import build_movements
from rxledger.sources.tables import Tables

HISTORY_WEEKS = 52


def week_offset(column: str, today: date) -> Column:
    """Return the week offset of a date or timestamp column relative to `today`."""
    return F.floor(F.datediff(day_of(column), F.lit(today)) / 7).cast("int")


def aggregate_weekly_demand(
    tables: Tables,
    today: date,
    weeks_back: int,
    weeks_ahead: int = 0,
    **extra_measures: Column
) -> DataFrame:
    """Sum `units` and `extra_measures` per medicine and `week`.

    Uncatalogued medicines are included. Weeks without sale lines have no row.
    """
    end = today + timedelta(weeks=weeks_ahead)
    in_date_range = in_days_before("sale_datetime", end, 7 * (weeks_back + weeks_ahead))
    headers = tables.sales.filter(in_date_range).select(
        "sale_id", week_offset("sale_datetime", today).alias("week")
    )
    lines = filter_by_sale_id_range(tables.lines, headers)
    measures = {"units": or_zero("sold_quantity"), **extra_measures}
    return aggregate_lines_by_header(lines, headers, ["medicine_id"], measures)


def demand_history_aggregates(weeks: int) -> list[Column]:
    """Return aggregate expressions over `week` and `units` for the `weeks` before week 0.

    These are `selling_weeks`, `mean`, the sample standard deviation `sd`, and the sums used by
    `LinearTrend`. All sums use integer arithmetic, so constant demand has an `sd` of exactly 0.
    """
    if weeks < 2:
        raise ValueError("demand statistics need at least two weeks of history")
    units = F.when(F.col("week").between(-weeks, -1), F.col("units"))
    decimal_units = units.cast("decimal(18,0)")
    variance_numerator = F.sum(decimal_units * decimal_units) * weeks - F.sum(
        decimal_units
    ) * F.sum(decimal_units)
    return [
        F.count(units).alias("selling_weeks"),
        (F.sum(units) / weeks).alias("mean"),
        F.sqrt(variance_numerator.cast("double") / (weeks * (weeks - 1))).alias("sd"),
        F.sum(units).alias("unit_sum"),
        F.sum(units * _centre_week(F.col("week"), weeks)).alias("moment"),
    ]


class LinearTrend:
    """Least-squares trend over `weeks` of `demand_history_aggregates`, as an exact fraction."""

    def __init__(self, weeks: int) -> None:
        self._weeks = weeks
        self.denominator = weeks * (weeks**2 - 1)

    def numerator(self, week: int) -> Column:
        """Return the trend value for `week`, floored at 0 and multiplied by `denominator`."""
        intercept = F.col("unit_sum") * (self._weeks**2 - 1)
        return F.greatest(
            intercept + F.col("moment") * (3 * _centre_week(week, self._weeks)),
            F.lit(0),
        )

    def value(self, week: int) -> Column:
        """Return the trend value for `week`, floored at 0."""
        return self.numerator(week) / self.denominator


def compute_demand_statistics(
    tables: Tables, today: date, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Compute `demand_history_aggregates` over the `weeks` before `today`.

    Only catalogued medicines with sales in that period are included.
    """
    history = aggregate_weekly_demand(tables, today, weeks).groupBy("medicine_id")
    return filter_to_catalogue(
        history.agg(*demand_history_aggregates(weeks)), tables.medicines
    )


def demand_and_stock(
    tables: Tables, today: date, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Like `compute_demand_statistics`, adding opening book `stock` on `today` in the same pass."""

    def week_bucket(column: str) -> Column:
        week = week_offset(column, today)
        return F.when(week >= -weeks, week)

    statistics = (
        build_movements(
            tables, lambda column: F.col(column) < F.lit(today), week_bucket
        )
        .groupBy("medicine_id", F.col("bucket").alias("week"))
        .agg(F.sum("purchased").alias("purchased"), F.sum("sold").alias("units"))
        .groupBy("medicine_id")
        .agg(
            *demand_history_aggregates(weeks),
            (total("purchased") - total("units")).alias("stock")
        )
    )
    return filter_to_catalogue(
        statistics.filter(F.col("selling_weeks") > 0), tables.medicines
    )


def _centre_week(week: Column | int, weeks: int) -> Column | int:
    """Return the offset from the history's midpoint, in half weeks so that it is an integer."""
    return 2 * week + (weeks + 1)
