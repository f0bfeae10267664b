"""Working capital held in stock: valuation, slow-moving stock and supplier returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import within_days_from
from rxledger.functions.money import or_zero, total
from rxledger.operators.matching import get_purchased_batches
from rxledger.operators.stock.expiry import (
    SALES_VELOCITY_DAYS,
    EXPIRY_WARNING_DAYS,
    batch_balances,
    compute_expiry_sell_through,
    get_unexpired_batches,
    compute_sales_velocity,
)
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables

LONG_HORIZON_DAYS = 180


def stock_valuation(tables: Tables, today: date) -> DataFrame:
    """Compute remaining units and their value at cost by medicine and `shelf_life` bucket."""
    days_to_expiry = F.datediff("expiry_date", F.lit(today))
    shelf_life = (
        F.when(days_to_expiry.isNull(), "unknown")
        .when(days_to_expiry < 0, "expired")
        .when(days_to_expiry <= EXPIRY_WARNING_DAYS, "short")
        .when(days_to_expiry <= LONG_HORIZON_DAYS, "medium")
        .otherwise("long")
    )
    return (
        batch_balances(tables)
        .filter(F.col("remaining_qty") > 0)
        .groupBy("medicine_id", shelf_life.alias("shelf_life"))
        .agg(F.count("*").alias("batch_count"), *_stock_aggregates())
    )


def slow_moving_stock(
    tables: Tables, today: date, cover_days: int = LONG_HORIZON_DAYS
) -> DataFrame:
    """Find medicines with over `cover_days` of unexpired stock at the past year's sales velocity.

    `days_of_cover` is null for dead stock, which had no sales in that year.
    """
    yearly_units = F.greatest("yearly_units", F.lit(0))
    required_units = F.ceil(yearly_units * cover_days / SALES_VELOCITY_DAYS)
    return (
        get_unexpired_batches(tables, today)
        .groupBy("medicine_id")
        .agg(*_stock_aggregates())
        .join(compute_sales_velocity(tables, today), "medicine_id", "left")
        .select(
            "medicine_id",
            "units",
            "value_at_cost",
            yearly_units.alias("yearly_units"),
            F.try_divide(F.col("units") * SALES_VELOCITY_DAYS, yearly_units).alias(
                "days_of_cover"
            ),
            (F.col("units") - required_units).alias("excess_units"),
        )
        .filter(F.col("excess_units") > 0)
    )


def supplier_returns(
    tables: Tables, today: date, days: int = EXPIRY_WARNING_DAYS
) -> DataFrame:
    """Plan supplier returns for units projected to expire unsold within `days`.

    Each batch is assigned to the supplier that delivered it first.
    """
    delivery_date = F.col("purchase_date")
    sort_key = F.struct(delivery_date.isNull(), delivery_date, "supplier_id")
    first_suppliers = (
        tables.purchases.dropna(subset=["supplier_id"])
        .groupBy(*BATCH_KEY)
        .agg(F.min_by("supplier_id", sort_key).alias("supplier_id"))
    )
    unit_costs = get_purchased_batches(tables.purchases).select(*BATCH_KEY, "unit_cost")
    projected_waste = F.col("projected_waste")
    return (
        compute_expiry_sell_through(tables, today)
        .filter(within_days_from("expiry_date", today, days) & (projected_waste > 0))
        .join(unit_costs, BATCH_KEY)
        .join(first_suppliers, BATCH_KEY, "left")
        .select(
            "supplier_id",
            *BATCH_KEY,
            "expiry_date",
            projected_waste.alias("return_qty"),
            or_zero(projected_waste * F.col("unit_cost")).alias("credit_value"),
        )
    )


def _stock_aggregates() -> list[Column]:
    return [
        F.sum("remaining_qty").alias("units"),
        total(F.col("remaining_qty") * F.col("unit_cost")).alias("value_at_cost"),
    ]
