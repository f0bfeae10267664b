"""Stock per medicine over time. Balances may be negative, and expired units are not written off."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import Period, day_of
from rxledger.functions.joins import lookup_join, union_by_name
from rxledger.functions.money import or_zero, total
from rxledger.operators.matching import aggregate_lines_by_sale, count_header_duplicates
from rxledger.sources.tables import Tables

# Builds an expression from the name of a movement's date or timestamp column.
TimeExpression = Callable[[str], Column]


def build_movements(
    tables: Tables,
    time_filter: TimeExpression,
    time_bucket: TimeExpression,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Union purchases and sales into `medicine_id`, `bucket`, `purchased` and `sold` rows to aggregate.

    Purchases use the delivery date, and sale lines use the timestamp of each matching header.
    `sold` is null only for purchases. Pass `sales` to reuse precomputed sale movements.
    """
    purchases = tables.purchases.filter(time_filter("purchase_date")).select(
        "medicine_id",
        time_bucket("purchase_date").alias("bucket"),
        F.col("purchase_quantity").alias("purchased"),
    )
    headers = tables.sales.filter(time_filter("sale_datetime")).select(
        "sale_id", time_bucket("sale_datetime").alias("bucket")
    )
    sales = sales or (
        aggregate_lines_by_sale(
            tables.lines, ["medicine_id"], {"units": or_zero("sold_quantity")}
        )
        .join(count_header_duplicates(headers), "sale_id")
        .select(
            "medicine_id", "bucket", (F.col("units") * F.col("copies")).alias("sold")
        )
    )
    return union_by_name([purchases, sales]).filter(F.col("medicine_id").isNotNull())


def stock_movement(
    tables: Tables, period: Period, sales: DataFrame | None = None
) -> DataFrame:
    """Compute opening stock, purchases, sales and closing stock per catalogue row, sorted by name.

    `sales` is forwarded to `build_movements`; its boolean `bucket` column marks sales on or after
    the start of the period.
    """
    in_period = F.col("bucket")
    net_change = or_zero("purchased") - or_zero("sold")
    measures = {
        "opening_stock": F.when(~in_period, net_change),
        "purchases_during_period": F.when(in_period, F.col("purchased")),
        "sales_during_period": F.when(in_period, F.col("sold")),
        "closing_stock": net_change,
    }
    balances = (
        build_movements(tables, period.has_not_ended_at, period.has_begun_at, sales)
        .groupBy("medicine_id")
        .agg(*(F.sum(units).alias(name) for name, units in measures.items()))
    )
    return (
        lookup_join(tables.medicines, balances, ["medicine_id"])
        .select(
            "medicine_id", "name", *(or_zero(name).alias(name) for name in measures)
        )
        .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("medicine_id"))
    )


def stock_levels(tables: Tables, today: date) -> DataFrame:
    """Compute each medicine's end-of-day `stock`, valid from `first_day` through `last_day`.

    The intervals cover every day from the medicine's first movement through yesterday. There is one
    row per day with a movement, so the number of days bounds the window partition size even for
    high-volume medicines.
    """
    medicine_window = Window.partitionBy("medicine_id").orderBy("first_day")
    next_movement_date = F.coalesce(
        F.lead("first_day").over(medicine_window), F.lit(today)
    )
    return (
        build_movements(tables, lambda column: F.col(column) < F.lit(today), day_of)
        .groupBy("medicine_id", F.col("bucket").alias("first_day"))
        .agg((total("purchased") - total("sold")).alias("change"))
        .select(
            "medicine_id",
            "first_day",
            F.date_sub(next_movement_date, 1).alias("last_day"),
            F.sum("change").over(medicine_window).alias("stock"),
        )
    )


def stockout_spells(tables: Tables, today: date) -> DataFrame:
    """Find each medicine's runs of consecutive days before `today` with closing stock of 0 or less."""
    medicine_window = Window.partitionBy("medicine_id").orderBy("first_day")
    first_day = F.min("first_day")
    last_day = F.max("last_day")
    return (
        stock_levels(tables, today)
        .withColumn("spell", F.count_if(F.col("stock") > 0).over(medicine_window))
        .filter(F.col("stock") <= 0)
        .groupBy("medicine_id", "spell")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (F.datediff(last_day, first_day) + 1).alias("days_out"),
            F.min("stock").alias("lowest_stock"),
            (last_day == F.lit(today - timedelta(1))).alias("is_open"),
        )
        .drop("spell")
    )
