"""Measure volume and profit uplift in discounted weeks."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of, week_of
from rxledger.functions.joins import lookup_join
from rxledger.functions.money import line_gross, or_zero
from rxledger.operators.margins.fallback_costs import CostFallback, with_fallback_costs
from rxledger.operators.matching import get_purchased_batches, aggregate_lines_by_header
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables


def aggregate_weekly_sales(
    tables: Tables, fallback: CostFallback | None = None
) -> DataFrame:
    """Sum `units`, `gross`, `discount`, `cost` and `costed_units` per medicine and `week_start`.

    Only lines with a sale date and a positive price and quantity are included. Unit cost is the
    batch's mean purchase price, defaulting to the `fallback` price and then to 0.
    """
    lines = tables.lines.filter(
        F.col("medicine_id").isNotNull()
        & (F.col("selling_price") > 0)
        & (F.col("sold_quantity") > 0)
    )
    # Fallback prices need daily granularity; otherwise weekly granularity is enough.
    sale_date = day_of("sale_datetime") if fallback else week_of("sale_datetime")
    headers = tables.sales.select("sale_id", sale_date.alias("sale_date")).dropna()
    measures = {
        "units": F.col("sold_quantity"),
        "gross": line_gross(),
        "discount": or_zero("discount_amount"),
    }
    batch_sales = aggregate_lines_by_header(lines, headers, BATCH_KEY, measures)
    batch_costs = get_purchased_batches(tables.purchases).select(
        *BATCH_KEY, "unit_cost"
    )
    units = F.col("units")
    return (
        with_fallback_costs(
            lookup_join(batch_sales, batch_costs, BATCH_KEY), tables, fallback
        )
        .groupBy("medicine_id", week_of("sale_date").alias("week_start"))
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.sum(or_zero("unit_cost") * units).alias("cost"),
            F.sum(F.when(F.col("unit_cost").isNotNull(), units)).alias("costed_units"),
        )
    )


def discount_uplift(
    tables: Tables,
    offer_discount_pct: float = 5.0,
    fallback: CostFallback | None = None,
) -> DataFrame:
    """Compare each medicine's mean units and profit after discount in offer and baseline weeks.

    In an offer week, discounts total at least `offer_discount_pct` percent of gross sales.
    Medicines without both offer and baseline weeks cannot be compared and are excluded.
    """
    meets_threshold = F.col("discount") * 100 >= F.col("gross") * Decimal(
        str(offer_discount_pct)
    )
    profit = F.col("gross") - F.col("discount") - F.col("cost")
    is_offer = F.col("is_offer")
    is_baseline = ~F.col("is_offer")
    return (
        aggregate_weekly_sales(tables, fallback)
        .withColumns({"is_offer": meets_threshold, "profit": profit})
        .groupBy("medicine_id")
        .agg(
            F.count_if(is_offer).alias("offer_weeks"),
            F.count_if(is_baseline).alias("plain_weeks"),
            F.avg(F.when(is_offer, F.col("units"))).alias("offer_units"),
            F.avg(F.when(is_baseline, F.col("units"))).alias("plain_units"),
            F.avg(F.when(is_offer, F.col("profit"))).alias("offer_profit"),
            F.avg(F.when(is_baseline, F.col("profit"))).alias("plain_profit"),
        )
        .filter((F.col("offer_weeks") > 0) & (F.col("plain_weeks") > 0))
    )
