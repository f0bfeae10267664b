"""Joins between sale lines and their headers, batches and catalogue rows.

The source enforces no key constraints, and the reports count a line once per matching row.
Joining the raw rows would produce quadratic output for a hot key duplicated on both sides, so each
side is pre-aggregated by join key and the sums are then multiplied by the match count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.functions.money import line_gross, ratio, times, total
from rxledger.functions.text import UNKNOWN, or_unknown, trim_to_null
from rxledger.sources.schemas import BATCH_KEY


def normalise_category() -> Column:
    """Return the lowercased, trimmed `category`, or null if it is empty."""
    return trim_to_null(F.lower("category"))


def deduplicate_catalogue(medicines: DataFrame) -> DataFrame:
    """Return one row per `medicine_id` with its minimum `name` and `category`.

    Values are compared by code point and default to unknown when missing.
    """
    category = (
        normalise_category() if "category" in medicines.columns else F.lit(UNKNOWN)
    )
    return (
        medicines.dropna(subset=["medicine_id"])
        .groupBy("medicine_id")
        .agg(
            or_unknown(F.min("name")).alias("name"),
            or_unknown(F.min(category)).alias("category"),
        )
    )


def filter_to_catalogue(df: DataFrame, medicines: DataFrame) -> DataFrame:
    """Filter `df` to catalogued medicines, without fan-out from duplicate catalogue rows."""
    return df.join(medicines.select("medicine_id").distinct(), "medicine_id")


def filter_by_sale_id_range(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Filter `lines` to the `sale_id` range of a period's `headers`.

    Lines have no date column. When ids increase over time, this effectively pushes the date filter
    down to their scan.
    """
    min_id, max_id = headers.agg(F.min("sale_id"), F.max("sale_id")).first()
    return lines.filter(F.col("sale_id").between(F.lit(min_id), F.lit(max_id)))


def aggregate_lines_by_sale(
    lines: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum `measures` by non-null `sale_id` and the line columns in `keys`."""
    return (
        lines.filter(F.col("sale_id").isNotNull())
        .groupBy("sale_id", *keys)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )


def count_header_duplicates(headers: DataFrame) -> DataFrame:
    """Return the distinct `headers` with a non-null `sale_id`, with row counts in `copies`."""
    return count_by_keys(headers.filter(F.col("sale_id").isNotNull()), *headers.columns)


def compute_weighted_sums(joined: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` weighted by `copies`, grouping by all remaining columns except `sale_id`.

    `joined` is the output of `aggregate_lines_by_sale` joined to that of `count_header_duplicates`.
    """
    group_cols = [
        name for name in joined.columns if name not in {"sale_id", "copies", *measures}
    ]
    return joined.groupBy(*group_cols).agg(
        *(F.sum(times(name, "copies")).alias(name) for name in measures)
    )


def aggregate_lines_by_header(
    lines: DataFrame,
    headers: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum line `measures` by the line columns in `keys` and all header columns except `sale_id`.

    A line counts once per header with its `sale_id`. A sum is null if all its inputs are null.
    """
    joined = lookup_join(
        aggregate_lines_by_sale(lines, keys, measures),
        count_header_duplicates(headers),
        ["sale_id"],
        "inner",
    )
    return compute_weighted_sums(joined, list(measures))


def with_sale_date(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `sale_date`, the date of each line's earliest header, preserving the row count."""
    sale_dates = sales.groupBy("sale_id").agg(
        F.min("sale_datetime").cast("date").alias("sale_date")
    )
    return lookup_join(lines, sale_dates, ["sale_id"])


def sale_line_aggregates() -> list[Column]:
    """Return aggregate expressions for sale lines.

    The `priced_*` columns cover only the lines that contribute to `gross`.
    """
    priced_units = F.when(F.col("selling_price").isNotNull(), F.col("sold_quantity"))
    return [
        F.count("*").alias("line_count"),
        F.sum("sold_quantity").alias("units"),
        F.sum(priced_units).alias("priced_units"),
        F.sum(line_gross()).alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum(F.when(priced_units.isNotNull(), F.col("discount_amount"))).alias(
            "priced_discount"
        ),
    ]


def sold_batches(lines: DataFrame) -> DataFrame:
    """Compute `sale_line_aggregates` per raw batch key, including null keys."""
    return lines.groupBy(*BATCH_KEY).agg(*sale_line_aggregates())


def get_purchased_batches(purchases: DataFrame) -> DataFrame:
    """Aggregate `purchases` to one row per non-null batch key."""
    return (
        purchases.dropna(subset=BATCH_KEY)
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("bookings"),
            F.count("purchase_price").alias("priced_bookings"),
            F.sum("purchase_price").alias("price_sum"),
            total("purchase_quantity").alias("purchased_qty"),
            F.min("purchase_date").alias("purchase_date"),
            F.min("expiry_date").alias("expiry_date"),
        )
        .withColumn("unit_cost", ratio("price_sum", "priced_bookings"))
    )


def left_join_multiplicity(match_count_col: str) -> Column:
    """Return the rows a line produces in a left join: its match count, or 1 if unmatched."""
    return F.coalesce(match_count_col, F.lit(1))
