"""Near-expiry stock, projected waste and expired stock losses.

All sales are deducted regardless of date, so `today` shifts the expiry window but does not give
point-in-time stock balances.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import in_days_before, month_of, within_days_from
from rxledger.functions.joins import count_by_keys, lookup_join, narrowed_to
from rxledger.functions.money import or_zero, ratio, total
from rxledger.functions.ranking import with_row_number, running_totals
from rxledger.functions.text import or_unknown
from rxledger.operators.margins.profit import compute_medicine_profit
from rxledger.operators.matching import (
    get_purchased_batches,
    sold_batches,
    aggregate_lines_by_header,
    left_join_multiplicity,
    filter_by_sale_id_range,
)
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables

EXPIRY_WARNING_DAYS = 60
SALES_VELOCITY_DAYS = 364


def batch_balances(tables: Tables) -> DataFrame:
    """Return `get_purchased_batches` with `remaining_qty`: units purchased minus units sold."""
    sold = sold_batches(tables.lines).select(*BATCH_KEY, "units")
    return (
        get_purchased_batches(tables.purchases)
        .join(sold, BATCH_KEY, "left")
        .withColumn("remaining_qty", F.col("purchased_qty") - or_zero("units"))
        .drop("units")
    )


def near_expiry_batches(
    tables: Tables,
    today: date | None = None,
    days: int = EXPIRY_WARNING_DAYS,
    sold: DataFrame | None = None,
) -> DataFrame:
    """Return purchases with remaining stock that expire within `days` of `today`, earliest first.

    `today` defaults to the current date. A batch's total sales are deducted from each distinct
    purchase of that batch. Duplicate purchases collapse into one row, with sales counted once per
    copy. Only sale lines for expiring batches are aggregated, unless `sold` already provides the
    full output of `sold_batches`.
    """
    expiring = _get_expiring_purchases(tables, today or date.today(), days, sold)
    return expiring.drop("unit_cost").orderBy("expiry_date", "batch_no", "medicine_id")


def expiry_risk_summary(
    tables: Tables, today: date, days: int = EXPIRY_WARNING_DAYS
) -> DataFrame:
    """Summarise `near_expiry_batches` in one row: row count, remaining units and value at cost."""
    return _get_expiring_purchases(tables, today, days).agg(
        F.count("*").alias("batch_count"),
        total("remaining_qty").alias("units_at_risk"),
        total(F.col("remaining_qty") * F.col("unit_cost")).alias("value_at_risk"),
    )


def _get_expiring_purchases(
    tables: Tables, today: date, days: int, sold: DataFrame | None = None
) -> DataFrame:
    expiring = tables.purchases.filter(within_days_from("expiry_date", today, days))
    sold = sold or sold_batches(narrowed_to(tables.lines, expiring, BATCH_KEY))
    distinct_purchases = (
        expiring.withColumnRenamed("purchase_quantity", "purchased_qty")
        .groupBy(*BATCH_KEY, "expiry_date", "purchased_qty")
        .agg(
            F.count("*").alias("copies"),
            ratio(F.sum("purchase_price"), F.count("purchase_price")).alias(
                "unit_cost"
            ),
        )
    )
    medicine_names = count_by_keys(
        tables.medicines,
        "medicine_id",
        or_unknown("name").alias("name"),
        name="listings",
    )
    purchases_with_sales = lookup_join(distinct_purchases, sold, BATCH_KEY)
    sold_qty = or_zero("units") * F.col("copies") * left_join_multiplicity("listings")
    return (
        lookup_join(purchases_with_sales, medicine_names, ["medicine_id"])
        .select(
            "batch_no",
            "medicine_id",
            or_unknown("name").alias("medicine_name"),
            "expiry_date",
            "purchased_qty",
            sold_qty.alias("sold_qty"),
            (F.col("purchased_qty") - sold_qty).alias("remaining_qty"),
            "unit_cost",
        )
        .filter(F.col("remaining_qty") > 0)
    )


def markdown_candidates(
    tables: Tables, today: date, days: int = EXPIRY_WARNING_DAYS
) -> DataFrame:
    """Rank near-expiry batches for promotion, with the highest-margin medicines first."""
    expiring = batch_balances(tables).filter(
        within_days_from("expiry_date", today, days) & (F.col("remaining_qty") > 0)
    )
    candidates = lookup_join(
        expiring, compute_medicine_profit(tables), ["medicine_id"]
    ).select(
        *BATCH_KEY,
        "expiry_date",
        F.datediff("expiry_date", F.lit(today)).alias("days_left"),
        "remaining_qty",
        "margin_pct",
    )
    sort_order = [F.desc_nulls_last("margin_pct"), "expiry_date", *BATCH_KEY]
    return with_row_number(candidates, sort_order, "priority")


def compute_expired_stock_losses(tables: Tables, today: date) -> DataFrame:
    """Aggregate the batches, units and cost that expired unsold before `today`, by expiry month."""
    remaining_qty = F.col("remaining_qty")
    return (
        batch_balances(tables)
        .filter((F.col("expiry_date") < F.lit(today)) & (remaining_qty > 0))
        .groupBy(month_of("expiry_date").alias("expiry_month"))
        .agg(
            F.count("*").alias("batch_count"),
            F.sum(remaining_qty).alias("units_lost"),
            total(remaining_qty * F.col("unit_cost")).alias("value_lost"),
            total(F.when(F.col("unit_cost").isNull(), remaining_qty)).alias(
                "uncosted_units"
            ),
        )
        .orderBy("expiry_month")
    )


def get_unexpired_batches(tables: Tables, today: date) -> DataFrame:
    """Filter `batch_balances` to batches with remaining stock that expire on or after `today`."""
    return batch_balances(tables).filter(
        (F.col("expiry_date") >= F.lit(today)) & (F.col("remaining_qty") > 0)
    )


def compute_expiry_sell_through(tables: Tables, today: date) -> DataFrame:
    """Project the units sold and wasted for each unexpired batch.

    Assumes each medicine keeps its sales velocity from the past `SALES_VELOCITY_DAYS` and is sold
    first-expired, first-out (FEFO).
    """
    batches = get_unexpired_batches(tables, today).select(
        *BATCH_KEY, "expiry_date", "remaining_qty"
    )
    return with_projected_sales(batches, compute_sales_velocity(tables, today), today)


def with_projected_sales(
    batches: DataFrame, velocity: DataFrame, today: date
) -> DataFrame:
    """Add `projected_sold` and `projected_waste` to unexpired `batches` using sales `velocity`."""
    expiry_keys = ["medicine_id", "expiry_date"]
    remaining_qty = F.col("remaining_qty")
    cumulative_stock = running_totals(
        batches, ["batch_no"], {"queued": remaining_qty}, expiry_keys
    )
    projection = project_sales_until_expiry(cumulative_stock, velocity, today)
    unallocated_demand = F.col("sellable") - (F.col("queued") - remaining_qty)
    sold = F.greatest(F.least(remaining_qty, unallocated_demand), F.lit(0))
    return lookup_join(cumulative_stock, projection, expiry_keys).select(
        *batches.columns,
        sold.alias("projected_sold"),
        (remaining_qty - sold).alias("projected_waste"),
    )


def project_sales_until_expiry(
    batches: DataFrame, velocity: DataFrame, today: date
) -> DataFrame:
    """Project the `expiring` and `sellable` units in `batches` by medicine and `expiry_date`.

    `velocity` provides each medicine's `yearly_units`. Cumulative waste is the running maximum of
    the excess of cumulative expired stock over demand. Two window aggregates over expiry dates
    compute this without iterating over batches.
    """
    expiry_window = Window.partitionBy("medicine_id").orderBy("expiry_date")
    days = F.datediff("expiry_date", F.lit(today)) + 1
    demand = F.call_function(
        "div", F.greatest("yearly_units", F.lit(0)) * days, F.lit(SALES_VELOCITY_DAYS)
    )
    incremental_waste = F.col("wasted") - F.lag("wasted", 1, 0).over(expiry_window)
    return (
        batches.groupBy("medicine_id", "expiry_date")
        .agg(F.sum("remaining_qty").alias("expiring"))
        .join(velocity, "medicine_id", "left")
        .withColumn(
            "excess",
            F.greatest(F.sum("expiring").over(expiry_window) - demand, F.lit(0)),
        )
        .withColumn("wasted", F.max("excess").over(expiry_window))
        .select(
            "medicine_id",
            "expiry_date",
            "expiring",
            (F.col("expiring") - incremental_waste).alias("sellable"),
        )
    )


def compute_sales_velocity(tables: Tables, today: date) -> DataFrame:
    """Compute `yearly_units` sold per medicine over the `SALES_VELOCITY_DAYS` before `today`."""
    recent_sales = tables.sales.filter(
        in_days_before("sale_datetime", today, SALES_VELOCITY_DAYS)
    ).select("sale_id")
    lines = filter_by_sale_id_range(tables.lines, recent_sales)
    return aggregate_lines_by_header(
        lines, recent_sales, ["medicine_id"], {"yearly_units": F.col("sold_quantity")}
    )
