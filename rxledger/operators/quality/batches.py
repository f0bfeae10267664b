"""Reconciliation of sale lines against purchase records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join, union_by_name
from rxledger.functions.money import cast_decimals_to_double, total
from rxledger.operators.matching import (
    get_purchased_batches,
    sale_line_aggregates,
    sold_batches,
    with_sale_date,
)
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables


def unmatched_sale_items(tables: Tables) -> DataFrame:
    """Return sale lines whose batch has no matching purchase.

    A purchase with a null `purchase_id` is not a valid match, so a line is also returned once for
    each such purchase it joins to.
    """
    has_id = F.col("purchase_id").isNotNull()
    keys_with_id = tables.purchases.filter(has_id).select(*BATCH_KEY).distinct()
    keys_without_id = tables.purchases.filter(~has_id).select(*BATCH_KEY)
    purchases = union_by_name(
        [keys_with_id.withColumn("is_proven", F.lit(True)), keys_without_id]
    )
    return (
        lookup_join(tables.lines, purchases, BATCH_KEY)
        .filter(F.col("is_proven").isNull())
        .select("sale_item_id", "sale_id", *BATCH_KEY, "sold_quantity", "selling_price")
    )


def normalise_batch_no() -> Column:
    """Reduce `batch_no` to uppercase ASCII letters and digits to tolerate formatting typos."""
    alphanumeric = F.regexp_replace("batch_no", "[^A-Za-z0-9]", "")
    return F.translate(alphanumeric, ascii_lowercase, ascii_uppercase)


def classify_unmatched_lines(tables: Tables) -> DataFrame:
    """Sum lines, units and gross value with no purchased batch, by medicine and likely cause."""
    normalised_batch_no = normalise_batch_no()
    purchases = tables.purchases.dropna(subset=["medicine_id"]).withColumn(
        "spelling", normalised_batch_no
    )
    unmatched = (
        sold_batches(tables.lines)
        .join(get_purchased_batches(tables.purchases), BATCH_KEY, "left")
        .filter(F.col("bookings").isNull())
        .withColumn("spelling", normalised_batch_no)
    )
    join_keys_by_flag = {
        "medicine_was_bought": ["medicine_id"],
        "spelling_was_bought": ["medicine_id", "spelling"],
        "number_was_bought": ["batch_no"],
    }
    for flag_col, join_keys in join_keys_by_flag.items():
        purchased_keys = (
            purchases.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
        )
        unmatched = lookup_join(unmatched, purchased_keys, join_keys)
    cause = (
        F.when(F.col("medicine_id").isNull(), "no_medicine_id")
        .when(F.col("medicine_was_bought").isNull(), "never_purchased")
        .when(F.col("spelling").isNull() | (F.col("spelling") == ""), "no_batch_no")
        .when(F.col("spelling_was_bought"), "mistyped_batch")
        .when(F.col("number_was_bought"), "other_medicine")
        .otherwise("unknown_batch")
    )
    return cast_decimals_to_double(
        unmatched.groupBy("medicine_id", cause.alias("cause")).agg(
            F.sum("line_count").alias("line_count"),
            total("units").alias("units"),
            total("gross").alias("gross_value"),
        )
    )


def find_batch_ledger_exceptions(tables: Tables) -> DataFrame:
    """Return batches that were oversold, sold before their first delivery or sold after expiry."""
    daily_sales = (
        with_sale_date(tables.lines.dropna(subset=BATCH_KEY), tables.sales)
        .groupBy(*BATCH_KEY, "sale_date")
        .agg(*sale_line_aggregates())
    )
    sale_date = F.col("sale_date")
    line_count = F.col("line_count")
    return (
        get_purchased_batches(tables.purchases)
        .join(daily_sales, BATCH_KEY, "left")
        .groupBy(*BATCH_KEY, "purchased_qty")
        .agg(
            total("units").alias("sold_qty"),
            F.greatest(total("units") - F.col("purchased_qty"), F.lit(0)).alias(
                "oversold_qty"
            ),
            total(F.when(sale_date < F.col("purchase_date"), line_count)).alias(
                "lines_before_purchase"
            ),
            total(F.when(sale_date > F.col("expiry_date"), line_count)).alias(
                "lines_after_expiry"
            ),
        )
        .filter(
            F.greatest("oversold_qty", "lines_before_purchase", "lines_after_expiry")
            > 0
        )
    )
