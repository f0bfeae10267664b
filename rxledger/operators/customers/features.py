"""Point-in-time customer features and repeat-purchase labels."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of, in_days_before
from rxledger.functions.joins import lookup_join, measured
from rxledger.operators.matching import aggregate_lines_by_sale
from rxledger.session import materialize
from rxledger.sources.tables import Tables

HORIZON_DAYS = 180


def customer_behaviour(
    tables: Tables, cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute one feature row per `cutoff` and customer with a prior sale, scanning lines once.

    Sales on or after the cutoff affect only the `buys_again` label. `engagement_score` is
    `sale_count / (recency_days + 1)`. `popularity_index` is the mean popularity of the medicines on
    the customer's lines, scaled so that the best-selling medicine scores 1.
    """
    sale_totals, max_popularity = _bill_totals(tables, cutoffs)
    sales = lookup_join(
        _customer_bills(tables.sales, cutoffs, horizon_days), sale_totals, ["sale_id"]
    )
    weighted_sums = {
        name: F.sum(F.col(name) * F.col("copies"))
        for name in ("lines", "returned", "identified", "popularity")
    }
    is_recent = F.datediff("cutoff", "last_day") <= horizon_days
    return (
        sales.select("*", F.inline("views"))
        .withColumn("popularity", F.col("popularities")[F.col("place")])
        .groupBy("place", "cutoff", "customer_id")
        .agg(
            F.count(F.when(F.col("copies") > 0, F.col("sale_id"))).alias("sale_count"),
            F.count(F.when(is_recent, F.col("sale_id"))).alias("recent_sale_count"),
            F.datediff("cutoff", F.max("last_day")).alias("recency_days"),
            F.datediff("cutoff", F.min("first_day")).alias("tenure_days"),
            F.try_divide(weighted_sums["returned"], weighted_sums["lines"]).alias(
                "return_rate"
            ),
            F.try_divide(
                weighted_sums["popularity"], weighted_sums["identified"]
            ).alias("popularity_index"),
            F.bool_or("is_later").alias("buys_again"),
        )
        .filter(F.col("recency_days").isNotNull())
        .withColumns(
            {
                "popularity_index": F.col("popularity_index")
                / max_popularity[F.col("place")],
                "engagement_score": F.col("sale_count") / (F.col("recency_days") + 1),
            }
        )
        .drop("place")
    )


def customer_features(
    tables: Tables, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute engagement, return rate, popularity and the repeat-purchase label per customer."""
    return customer_behaviour(tables, [cutoff], horizon_days).select(
        "customer_id",
        "sale_count",
        "recency_days",
        "engagement_score",
        "return_rate",
        "popularity_index",
        "buys_again",
    )


def _customer_bills(
    sales: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate by non-null customer and `sale_id`, which avoids skew from high-volume customers.

    `views` holds one snapshot per cutoff: `copies`, `first_day` and `last_day` describe the sale
    headers before the cutoff, and `is_later` flags a header within the horizon that starts at it.
    """
    horizon = timedelta(horizon_days)

    def build_snapshot(index: int, cutoff: date) -> Column:
        prior_sale_day = F.when(
            F.col("sale_datetime") < F.lit(cutoff), day_of("sale_datetime")
        )
        is_in_horizon = in_days_before("sale_datetime", cutoff + horizon, horizon_days)
        return F.struct(
            F.lit(index).alias("place"),
            F.lit(cutoff).alias("cutoff"),
            F.count(prior_sale_day).alias("copies"),
            F.min(prior_sale_day).alias("first_day"),
            F.max(prior_sale_day).alias("last_day"),
            F.bool_or(is_in_horizon).alias("is_later"),
        )

    return (
        sales.filter(F.col("sale_datetime") < F.lit(max(cutoffs) + horizon))
        .dropna(subset=["customer_id"])
        .groupBy("customer_id", "sale_id")
        .agg(F.array(*starmap(build_snapshot, enumerate(cutoffs))).alias("views"))
    )


def _popularity(
    sale_items: DataFrame, sales: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Count each medicine's sale lines before each cutoff, with one column per cutoff."""
    sale_time = F.col("sale_datetime")
    count_cols = [f"before_{index}" for index in range(len(cutoffs))]
    header_counts = (
        sales.filter(sale_time < F.lit(max(cutoffs)))
        .groupBy("sale_id")
        .agg(
            *(
                F.count_if(sale_time < F.lit(cutoff)).alias(name)
                for name, cutoff in zip(count_cols, cutoffs)
            )
        )
    )
    return (
        lookup_join(
            sale_items.dropna(subset=["medicine_id"]),
            header_counts,
            ["sale_id"],
            "inner",
        )
        .groupBy("medicine_id")
        .agg(*(F.sum(F.col("lines") * F.col(name)).alias(name) for name in count_cols))
    )


def _bill_totals(tables: Tables, cutoffs: Sequence[date]) -> tuple[DataFrame, Column]:
    """Return per-sale line totals with `popularities` by cutoff, and each cutoff's max popularity."""
    returned = F.col("is_returned").eqNullSafe(True).cast("int")
    sale_items = materialize(
        aggregate_lines_by_sale(
            tables.lines, ["medicine_id"], {"lines": F.lit(1), "returned": returned}
        )
    )
    popularity = measured(_popularity(sale_items, tables.sales, cutoffs))
    count_cols = popularity.columns[1:]
    line_count = F.col("lines")
    popularity_sums = (
        F.sum(F.col(name).cast("double") * line_count) for name in count_cols
    )
    sale_totals = (
        lookup_join(sale_items, popularity, ["medicine_id"])
        .groupBy("sale_id")
        .agg(
            F.sum(line_count).alias("lines"),
            F.sum("returned").alias("returned"),
            F.sum(F.when(F.col("medicine_id").isNotNull(), line_count)).alias(
                "identified"
            ),
            F.array(*popularity_sums).alias("popularities"),
        )
    )
    return sale_totals, popularity.agg(F.array(*map(F.max, count_cols))).scalar()
