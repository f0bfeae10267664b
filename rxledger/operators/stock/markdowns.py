"""Markdown pricing to clear batches before expiry, based on the sales uplift from past offers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of, in_days_before, within_days_from
from rxledger.functions.joins import lookup_join
from rxledger.functions.money import or_zero
from rxledger.operators.matching import (
    get_purchased_batches,
    aggregate_lines_by_header,
    filter_by_sale_id_range,
)
from rxledger.operators.stock.expiry import (
    SALES_VELOCITY_DAYS,
    EXPIRY_WARNING_DAYS,
    with_projected_sales,
)
from rxledger.session import run_in_parallel, materialize
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables

# A 50% markdown is equivalent to "buy one, get one free".
MAX_MARKDOWN_PCT = 50


def batch_markdown_prices(
    tables: Tables,
    today: date,
    days: int = EXPIRY_WARNING_DAYS,
    max_markdown_pct: int = MAX_MARKDOWN_PCT,
) -> DataFrame:
    """Find the smallest markdown that maximises units sold for each batch expiring within `days`.

    `base_sold` is the baseline projection at the past year's sales velocity. Each percentage point
    of markdown adds `response * base_sold` units, and `units_left` is the stock that remains unsold.
    `list_price` is the batch's highest selling price, falling back to the medicine's highest.
    """
    daily_units, batches = run_in_parallel(
        tables.lines.sparkSession,
        lambda: materialize(_aggregate_daily_units(tables, today)),
        lambda: _get_priced_batches(tables, today, days),
    )
    yearly_units = F.greatest(F.sum("units"), F.lit(0))
    velocity = daily_units.groupBy("medicine_id").agg(
        yearly_units.alias("yearly_units")
    )
    # Scale by SALES_VELOCITY_DAYS so that demand over any number of days is an exact integer.
    scaled_projection = with_projected_sales(
        batches.withColumn("remaining_qty", F.col("units") * SALES_VELOCITY_DAYS),
        velocity.withColumn(
            "yearly_units", F.col("yearly_units") * SALES_VELOCITY_DAYS
        ),
        today,
    )
    response = _estimate_discount_response(
        tables["medicine_offer"], daily_units, velocity, today
    )
    base_sold = F.col("projected_sold") / SALES_VELOCITY_DAYS

    def project_units_sold(percent: Column) -> Column:
        return F.least(base_sold * (1 + response * percent), "units")

    max_units_sold = project_units_sold(F.lit(max_markdown_pct))
    candidate_pcts = F.sequence(F.lit(0), F.lit(max_markdown_pct))
    markdown = F.col("markdown_pct")
    return scaled_projection.withColumn(
        "markdown_pct",
        F.filter(
            candidate_pcts,
            lambda percent: project_units_sold(percent) == max_units_sold,
        )[0],
    ).select(
        *BATCH_KEY,
        "expiry_date",
        F.col("units").alias("remaining_qty"),
        base_sold.alias("base_sold"),
        F.lit(response).alias("response"),
        markdown,
        "list_price",
        (F.col("list_price") * (100 - markdown) / 100)
        .cast("double")
        .alias("markdown_price"),
        (F.col("units") - project_units_sold(markdown)).alias("units_left"),
    )


def _get_priced_batches(tables: Tables, today: date, days: int) -> DataFrame:
    """Return expiring batches that are still in stock, with remaining `units` and `list_price`."""
    valid_price = F.when(F.col("selling_price") > 0, F.col("selling_price"))
    batch_sales = materialize(
        tables.lines.groupBy(*BATCH_KEY).agg(
            F.sum("sold_quantity").alias("sold_qty"),
            F.max(valid_price).alias("batch_price"),
        )
    )
    medicine_prices = batch_sales.groupBy("medicine_id").agg(
        F.max("batch_price").alias("medicine_price")
    )
    expiring = get_purchased_batches(tables.purchases).filter(
        within_days_from("expiry_date", today, days)
    )
    return (
        lookup_join(
            expiring.join(batch_sales, BATCH_KEY, "left"),
            medicine_prices,
            ["medicine_id"],
        )
        .select(
            *BATCH_KEY,
            "expiry_date",
            (F.col("purchased_qty") - or_zero("sold_qty")).alias("units"),
            F.coalesce("batch_price", "medicine_price").alias("list_price"),
        )
        .filter(F.col("units") > 0)
    )


def _aggregate_daily_units(tables: Tables, today: date) -> DataFrame:
    recent_sales = tables.sales.filter(
        in_days_before("sale_datetime", today, SALES_VELOCITY_DAYS)
    )
    headers = recent_sales.select("sale_id", day_of("sale_datetime").alias("day"))
    lines = filter_by_sale_id_range(tables.lines, headers)
    return aggregate_lines_by_header(
        lines, headers, ["medicine_id"], {"units": F.col("sold_quantity")}
    )


def _estimate_discount_response(
    offers: DataFrame, daily_units: DataFrame, velocity: DataFrame, today: date
) -> float:
    """Estimate relative sales uplift per 1% of discount from the past year's offers, floored at 0."""
    past_offers = offers.filter(
        in_days_before("start_date", today, SALES_VELOCITY_DAYS)
        & in_days_before("end_date", today, SALES_VELOCITY_DAYS)
        & (F.col("start_date") <= F.col("end_date"))
        & (F.col("discount_pct") > 0)
    )
    offer_days = (
        past_offers.withColumn("day", F.explode(F.sequence("start_date", "end_date")))
        .groupBy("medicine_id", "day")
        .agg(F.count("*").alias("offers"), F.sum("discount_pct").alias("percents"))
        .join(daily_units, ["medicine_id", "day"], "left")
        .join(velocity, "medicine_id")
    )
    baseline_units = F.col("yearly_units").cast("decimal(19,0)")
    uplift = F.sum(
        (or_zero("units") * SALES_VELOCITY_DAYS - baseline_units) * F.col("offers")
    )
    uplift, weighted_discount = offer_days.agg(
        uplift, F.sum(baseline_units * F.col("percents"))
    ).first()
    return max(int(uplift) / int(weighted_discount), 0.0) if weighted_discount else 0.0
