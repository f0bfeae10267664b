"""Gross profit based on the cost of the batch each line was sold from.

Missing costs default to 0, which gives a 100% margin; see `fallback_costs` for alternatives.
Profit ignores discount and tax, and percentages are ratios of sums.

Reports use `compute_medicine_profit` by default. Pass a precomputed DataFrame as `profit` to share
it across reports or to include fallback costs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.functions.money import (
    cast_decimals_to_double,
    line_gross,
    or_zero,
    percentage,
    times,
    total,
)
from rxledger.functions.text import or_unknown
from rxledger.operators.matching import (
    get_purchased_batches,
    sold_batches,
    left_join_multiplicity,
)
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables


def compute_medicine_profit(
    tables: Tables, batch_sales: DataFrame | None = None
) -> DataFrame:
    """Compute exact `units`, `gross`, `discount` and `profit`, plus `margin_pct`, per medicine.

    A line counts once per purchase record for its batch, or once if there are none. Pass
    `batch_sales` to reuse a precomputed `sold_batches` result.
    """
    multiplicity = left_join_multiplicity("bookings")
    cost = or_zero("price_sum") * F.col("priced_units")
    return (
        (batch_sales or sold_batches(tables.lines))
        .join(get_purchased_batches(tables.purchases), BATCH_KEY, "left")
        .groupBy("medicine_id")
        .agg(
            F.sum(F.col("units") * multiplicity).alias("units"),
            F.sum(F.col("gross") * multiplicity).alias("gross"),
            total(F.col("discount") * multiplicity).alias("discount"),
            F.sum(F.col("gross") * multiplicity - cost).alias("profit"),
        )
        .withColumn("margin_pct", percentage("profit", "gross"))
    )


def medicine_margins(tables: Tables, profit: DataFrame | None = None) -> DataFrame:
    """Return profit, units and margin per catalogued medicine with sales, highest margin first."""
    listing_counts = count_by_keys(
        tables.medicines, "medicine_id", "name", name="listings"
    )
    margins = (
        (profit or compute_medicine_profit(tables))
        .join(listing_counts, "medicine_id")
        .select(
            "medicine_id",
            "name",
            (F.col("profit") * F.col("listings")).alias("total_gross_profit"),
            (F.col("units") * F.col("listings")).alias("total_units_sold"),
            F.col("margin_pct").alias("avg_margin_pct"),
        )
    )
    return cast_decimals_to_double(margins).orderBy(
        F.desc_nulls_last("avg_margin_pct"), "medicine_id", "name"
    )


def compute_discount_impact(
    tables: Tables, profit: DataFrame | None = None
) -> DataFrame:
    """Compute exact discount and profit per medicine with positive sales, catalogued or not."""
    listing_counts = count_by_keys(
        tables.medicines,
        "medicine_id",
        or_unknown("name").alias("name"),
        name="listings",
    )
    multiplicity = left_join_multiplicity("listings")
    return (
        (profit or compute_medicine_profit(tables))
        .filter(F.col("gross") > 0)
        .join(listing_counts, "medicine_id", "left")
        .select(
            "medicine_id",
            or_unknown("name").alias("name"),
            (F.col("gross") * multiplicity).alias("gross_sales_value"),
            (F.col("discount") * multiplicity).alias("total_discount"),
            percentage("discount", "gross").alias("avg_discount_pct"),
            (F.col("units") * multiplicity).alias("total_qty_sold"),
            (F.col("profit") * multiplicity).alias("total_profit"),
            "margin_pct",
        )
    )


def high_discount_impact(
    tables: Tables, top_n: int = 20, profit: DataFrame | None = None
) -> DataFrame:
    """Return the `top_n` medicines by discount as a percentage of gross sales."""
    order_by = [
        F.desc("avg_discount_pct"),
        F.asc_nulls_last("medicine_id"),
        F.asc("name"),
    ]
    return (
        cast_decimals_to_double(compute_discount_impact(tables, profit))
        .orderBy(*order_by)
        .limit(top_n)
    )


def discount_margin_flags(
    tables: Tables,
    min_discount_pct: float = 5.5,
    max_margin_pct: float = 30.0,
    profit: DataFrame | None = None,
) -> DataFrame:
    """Return medicines with discount above `min_discount_pct` and margin below `max_margin_pct`."""
    gross = F.col("gross_sales_value")
    flagged = compute_discount_impact(tables, profit).filter(
        (F.col("total_discount") * 100 > gross * Decimal(str(min_discount_pct)))
        & (F.col("total_profit") * 100 < gross * Decimal(str(max_margin_pct)))
    )
    return cast_decimals_to_double(
        flagged.select("medicine_id", "name", gross, "avg_discount_pct", "margin_pct")
    )


def sales_below_cost(tables: Tables) -> DataFrame:
    """Summarise, per medicine, lines whose revenue after discount is below their mean batch cost.

    `discount_driven_lines` would have covered their cost at full price; the rest are mispriced.
    """
    units = F.col("sold_quantity")
    purchase_count = F.col("priced_bookings")
    net_revenue = line_gross() - or_zero("discount_amount")
    # Scale both sides by the purchase count to avoid division and keep the comparison exact.
    scaled_cost = F.col("price_sum") * units
    return (
        lookup_join(
            tables.lines.filter(units > 0),
            get_purchased_batches(tables.purchases),
            BATCH_KEY,
            "inner",
        )
        .filter(times(net_revenue, purchase_count) < scaled_cost)
        .groupBy("medicine_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(times(line_gross(), purchase_count) >= scaled_cost).alias(
                "discount_driven_lines"
            ),
            F.sum(units).alias("units"),
            F.sum(F.col("unit_cost") * units - net_revenue).alias("loss"),
        )
    )
