"""Margins with missing batch costs imputed from other purchases of the same medicine."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import month_of
from rxledger.functions.joins import count_by_keys, lookup_join, union_by_name
from rxledger.functions.money import cast_decimals_to_double, or_zero, percentage
from rxledger.operators.margins.profit import compute_medicine_profit
from rxledger.operators.matching import (
    get_purchased_batches,
    left_join_multiplicity,
    with_sale_date,
)
from rxledger.session import materialize
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables

SALE_DAY_KEY = ["medicine_id", "sale_date"]

# Histogram resolution for the median search: each bucket spans a price range of about 1%.
BUCKETS_PER_LOG_UNIT = 100

# Adds `fallback_price` to rows unique on `SALE_DAY_KEY`, given purchases with a price and date.
CostFallback = Callable[[DataFrame, DataFrame], DataFrame]


def latest_price(days: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the latest purchase price as of each sale date, breaking ties by highest ID, then price.

    Both sides have one row per medicine and date, so the date range bounds each window partition.
    """
    last_daily_price = F.max(F.struct("purchase_id", "purchase_price"))[
        "purchase_price"
    ]
    daily_prices = purchases.groupBy(
        "medicine_id", F.col("purchase_date").alias("sale_date")
    ).agg(last_daily_price.alias("fallback_price"))
    as_of_window = Window.partitionBy("medicine_id").orderBy(
        F.asc_nulls_first("sale_date"), F.asc_nulls_first("is_sale")
    )
    return (
        union_by_name([days.withColumn("is_sale", F.lit(True)), daily_prices])
        .withColumn(
            "fallback_price",
            F.last("fallback_price", ignorenulls=True).over(as_of_window),
        )
        .filter("is_sale")
        .drop("is_sale")
    )


def median_price(
    days: DataFrame, purchases: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Add the exact median purchase price over each sale date and the preceding `lookback_days`.

    Joining each date to every purchase in its lookback window would explode the row count for
    high-volume medicines. Instead, a first pass over daily counts per price bucket finds the
    buckets containing the median ranks, and a second examines individual prices in those only.
    """
    days = materialize(days)
    price = F.col("purchase_price")
    bucket = F.floor(F.signum(price) * F.log1p(F.abs(price)) * BUCKETS_PER_LOG_UNIT)
    bucketed_purchases = purchases.withColumns(
        {"band": bucket, "month": month_of("purchase_date")}
    )
    in_lookback = F.datediff("sale_date", "purchase_date").between(0, lookback_days)

    first_month = F.trunc(F.date_sub("sale_date", lookback_days), "month")
    months = F.sequence(first_month, month_of("sale_date"), F.expr("INTERVAL 1 MONTH"))
    bucket_counts = count_by_keys(
        bucketed_purchases, "medicine_id", "month", "purchase_date", "band"
    )
    purchase_count = F.sum("copies").over(Window.partitionBy(*SALE_DAY_KEY))
    bucket_histogram = (
        days.select(*SALE_DAY_KEY, F.explode(months).alias("month"))
        .join(bucket_counts, ["medicine_id", "month"])
        .filter(in_lookback)
        .groupBy(*SALE_DAY_KEY, "band")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "middle",
            F.array_distinct(
                F.array(F.ceil(purchase_count / 2), F.floor(purchase_count / 2) + 1)
            ),
        )
    )
    median_buckets = _find_median_buckets(bucket_histogram, SALE_DAY_KEY, "band")

    price_counts = count_by_keys(
        bucketed_purchases, "medicine_id", "band", "purchase_date", "purchase_price"
    )
    price_histogram = (
        median_buckets.join(price_counts, ["medicine_id", "band"])
        .filter(in_lookback)
        .groupBy(*SALE_DAY_KEY, "band", "middle", "purchase_price")
        .agg(F.sum("copies").alias("copies"))
    )
    medians = (
        _find_median_buckets(price_histogram, [*SALE_DAY_KEY, "band"], "purchase_price")
        .groupBy(*SALE_DAY_KEY)
        .agg(F.avg("purchase_price").alias("fallback_price"))
    )
    return days.join(medians, SALE_DAY_KEY, "left")


def _find_median_buckets(
    histogram: DataFrame, group_cols: list[str], bucket_col: str
) -> DataFrame:
    """Return the buckets containing the ranks in `middle`, with ranks made bucket-relative."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_in_bucket = F.filter(
        F.transform("middle", lambda rank: rank - F.col("below")),
        lambda rank: rank.between(1, F.col("copies")),
    )
    return (
        histogram.withColumn("below", or_zero(F.sum("copies").over(preceding_window)))
        .select(*group_cols, bucket_col, ranks_in_bucket.alias("middle"))
        .filter(F.size("middle") > 0)
    )


def get_fallback(name: str | None) -> CostFallback | None:
    """Return the `latest` or `median` fallback strategy, or None if `name` is None."""
    strategies = {None: None, "latest": latest_price, "median": median_price}
    if name not in strategies:
        raise ValueError(f"the cost fallback is latest or median, not {name}")
    return strategies[name]


def with_fallback_costs(
    sales: DataFrame, tables: Tables, fallback: CostFallback | None
) -> DataFrame:
    """Fill null `unit_cost` values. `sales` must contain `SALE_DAY_KEY` and is read twice."""
    if fallback is None:
        return sales
    uncosted_keys = (
        sales.filter(F.col("unit_cost").isNull())
        .select(*SALE_DAY_KEY)
        .dropna()
        .distinct()
    )
    return (
        lookup_join(
            sales, fallback(uncosted_keys, _get_priced_purchases(tables)), SALE_DAY_KEY
        )
        .withColumn("unit_cost", F.coalesce("unit_cost", "fallback_price"))
        .drop("fallback_price")
    )


def compute_profit_with_fallback(
    tables: Tables, fallback: CostFallback | None
) -> DataFrame:
    """Apply `fallback` to `compute_medicine_profit`, adding fallback and uncosted unit counts."""
    if fallback is None:
        return compute_medicine_profit(tables)
    is_priced = F.col("fallback_price").isNotNull()
    cost_adjustments = (
        fallback(_get_uncosted_sales(tables), _get_priced_purchases(tables))
        .groupBy("medicine_id")
        .agg(
            F.sum(F.col("fallback_price") * F.col("priced_units")).alias(
                "fallback_cost"
            ),
            F.sum(F.when(is_priced, F.col("units"))).alias("fallback_units"),
            F.sum(F.when(~is_priced, F.col("units"))).alias("uncosted_units"),
        )
    )
    return (
        compute_medicine_profit(tables)
        .join(cost_adjustments, "medicine_id", "left")
        .withColumn("profit", F.col("profit") - or_zero("fallback_cost"))
        .withColumn("margin_pct", percentage("profit", "gross"))
    )


def compute_margins_with_fallback(
    tables: Tables, fallback: CostFallback = latest_price
) -> DataFrame:
    """Compute margins per catalogued medicine, with fallback and uncosted unit counts."""
    listing_count = F.col("listings")
    return cast_decimals_to_double(
        compute_profit_with_fallback(tables, fallback)
        .join(
            count_by_keys(tables.medicines, "medicine_id", "name", name="listings"),
            "medicine_id",
        )
        .select(
            "medicine_id",
            "name",
            (or_zero("profit") * listing_count).alias("total_gross_profit"),
            (or_zero("units") * listing_count).alias("total_units_sold"),
            F.col("margin_pct").alias("avg_margin_pct"),
            (or_zero("fallback_units") * listing_count).alias("fallback_units"),
            (or_zero("uncosted_units") * listing_count).alias("uncosted_units"),
        )
    )


def _get_priced_purchases(tables: Tables) -> DataFrame:
    return tables.purchases.dropna(
        subset=["medicine_id", "purchase_date", "purchase_price"]
    )


def _get_uncosted_sales(tables: Tables) -> DataFrame:
    """Sum `units` and `priced_units` per `SALE_DAY_KEY` for lines whose cost defaults to 0."""
    batches = get_purchased_batches(tables.purchases).select(
        *BATCH_KEY,
        (F.col("bookings") - F.col("priced_bookings")).alias("unpriced_bookings"),
    )
    multiplicity = left_join_multiplicity("unpriced_bookings")
    lines = lookup_join(tables.lines.dropna(subset=["medicine_id"]), batches, BATCH_KEY)
    units = F.col("sold_quantity") * multiplicity
    return (
        with_sale_date(lines.filter(multiplicity > 0), tables.sales)
        .groupBy(*SALE_DAY_KEY)
        .agg(
            F.sum(units).alias("units"),
            F.sum(F.when(F.col("selling_price").isNotNull(), units)).alias(
                "priced_units"
            ),
        )
    )
