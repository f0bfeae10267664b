"""Supplier pricing and sourcing risk per medicine."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import in_days_before
from rxledger.functions.joins import lookup_join
from rxledger.functions.money import cast_decimals_to_double, purchase_value, ratio
from rxledger.sources.tables import Tables

LOOKBACK_DAYS = 365

# The approximate median has a relative rank error of at most 1/MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def get_recent_purchases(
    tables: Tables, today: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return purchases in the `days` days before `today` with a non-null medicine and price."""
    recent_purchases = tables.purchases.filter(
        in_days_before("purchase_date", today, days)
    )
    return recent_purchases.dropna(subset=["medicine_id", "purchase_price"])


def compute_supplier_price_gaps(
    tables: Tables, today: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare each supplier's average price with the lowest for the same medicine.

    Only medicines with multiple recent suppliers are included.
    """
    prices = _aggregate_supplier_purchases(
        get_recent_purchases(tables, today, days)
    ).select(
        "medicine_id",
        "supplier_id",
        "units",
        ratio("value", "units").alias("avg_price"),
    )
    best_prices = (
        prices.groupBy("medicine_id")
        .agg(
            F.min(F.struct("avg_price", "supplier_id")).alias("best"),
            F.count("*").alias("bids"),
        )
        .filter(F.col("bids") > 1)
    )
    price_gap = F.col("avg_price") - F.col("best.avg_price")
    return lookup_join(prices, best_prices, ["medicine_id"], "inner").select(
        *prices.columns,
        F.col("best.supplier_id").alias("best_supplier_id"),
        F.col("best.avg_price").alias("best_price"),
        (price_gap * F.col("units")).alias("possible_saving"),
    )


def compute_medicine_sourcing_risk(tables: Tables) -> DataFrame:
    """Measure supplier concentration per medicine; `concentration` is the Herfindahl index."""
    value = F.col("value")
    cents = (value * 100).cast("double")
    total_cents = (F.sum(value) * 100).cast("double")
    return cast_decimals_to_double(
        _aggregate_supplier_purchases(
            tables.purchases.filter(F.col("purchase_price") > 0)
        )
        .groupBy("medicine_id")
        .agg(
            F.sum(value).alias("purchase_value"),
            F.count("*").alias("supplier_count"),
            F.min_by("supplier_id", F.struct(-value, "supplier_id")).alias(
                "top_supplier_id"
            ),
            ratio(F.max(value), F.sum(value)).alias("top_share"),
            (F.sum(cents * cents) / (total_cents * total_cents)).alias("concentration"),
        )
    )


def estimate_recent_median_cost(
    tables: Tables, today: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate each medicine's recent median purchase price for use as a fallback cost.

    Uses a mergeable quantile sketch for speed.
    """
    return cast_decimals_to_double(
        get_recent_purchases(tables, today, days)
        .groupBy("medicine_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.min("purchase_price").alias("min_price"),
            F.percentile_approx("purchase_price", 0.5, MEDIAN_ACCURACY).alias(
                "median_price"
            ),
            F.max("purchase_price").alias("max_price"),
        )
    )


def _aggregate_supplier_purchases(purchases: DataFrame) -> DataFrame:
    """Sum `units` and exact `value` per medicine and supplier over positive-quantity purchases."""
    return (
        purchases.filter(F.col("purchase_quantity") > 0)
        .dropna(subset=["medicine_id", "supplier_id"])
        .groupBy("medicine_id", "supplier_id")
        .agg(
            F.sum("purchase_quantity").alias("units"),
            F.sum(purchase_value()).alias("value"),
        )
    )
