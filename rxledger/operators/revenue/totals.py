"""Gross revenue, discount, tax and net revenue by sale header attributes.

Tax is charged on the gross amount, before discount. Lines with no matching header or catalogue row
are excluded. Gross, discount and tax are summed independently, so a line with a null price still
contributes its discount. With `tax_inclusive`, prices already include tax, so it is reported but
not added.

The catalogue is joined last, after lines are aggregated by medicine and group. Reports that accept
`sums` can share a single finer-grained result from `aggregate_medicine_amounts`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import Period, month_of
from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.functions.money import (
    added_tax,
    cast_decimals_to_double,
    contained_tax,
    line_gross,
    net,
    or_zero,
    times,
    total,
)
from rxledger.operators.matching import (
    aggregate_lines_by_header,
    with_sale_date,
    filter_by_sale_id_range,
)
from rxledger.sources.tables import Tables

AMOUNT_COLUMNS = ("gross_revenue", "total_discount", "total_gst")


def line_amounts() -> dict[str, Column]:
    """Return line-level expressions for the `AMOUNT_COLUMNS` that do not depend on a tax rate."""
    return {"gross_revenue": line_gross(), "total_discount": F.col("discount_amount")}


def aggregate_medicine_amounts(
    lines: DataFrame, headers: DataFrame, **extra_measures: Column
) -> DataFrame:
    """Sum `line_amounts` by medicine and every `headers` column except `sale_id`."""
    return aggregate_lines_by_header(
        lines, headers, ["medicine_id"], {**line_amounts(), **extra_measures}
    )


def with_gst(sums: DataFrame, medicines: DataFrame, *extra_measures: str) -> DataFrame:
    """Add `total_gst` to the output of `aggregate_medicine_amounts`.

    Amounts count once per matching catalogue row, and uncatalogued medicines are dropped.
    """
    rates = medicines.groupBy("medicine_id").agg(
        F.count("*").alias("listings"), F.sum("gst_percentage").alias("rate_sum")
    )
    scaled_amounts = {
        name: times(name, "listings") for name in (*line_amounts(), *extra_measures)
    }
    return (
        lookup_join(sums, rates, ["medicine_id"], "inner")
        .withColumns(
            {**scaled_amounts, "total_gst": added_tax("gross_revenue", "rate_sum")}
        )
        .drop("listings", "rate_sum")
    )


def aggregate_amounts_by(
    group_cols: Sequence[str], sums: DataFrame, medicines: DataFrame
) -> DataFrame:
    """Roll up `aggregate_medicine_amounts` output to exact `AMOUNT_COLUMNS` by `group_cols`."""
    sum_exprs = (F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
    return with_gst(sums, medicines).groupBy(*group_cols).agg(*sum_exprs)


def get_sale_months(sales: DataFrame) -> DataFrame:
    """Return the `sale_id` and `month_start` of each sale header."""
    return sales.select("sale_id", month_of("sale_datetime").alias("month_start"))


def with_net_revenue(amounts: DataFrame) -> DataFrame:
    """Derive `net_revenue` from `AMOUNT_COLUMNS` and cast all decimal columns to double."""
    return cast_decimals_to_double(
        amounts.withColumn("net_revenue", net(*AMOUNT_COLUMNS))
    )


def monthly_revenue(
    tables: Tables, tax_inclusive: bool = False, sums: DataFrame | None = None
) -> DataFrame:
    """Compute revenue per calendar month in date order, with undated sales last in a null month."""
    sums = sums or aggregate_medicine_amounts(
        tables.lines, get_sale_months(tables.sales)
    )
    revenue = _aggregate_revenue_by(
        ["month_start"], sums, tables.medicines, tax_inclusive
    )
    return revenue.orderBy(F.asc_nulls_last("month_start"))


def revenue_by_customer_payment(
    tables: Tables,
    period: Period,
    tax_inclusive: bool = False,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Compute revenue by customer type and payment mode in `period`, highest first.

    Unlike the monthly report, this treats a null tax rate as 0%, so tax is null only when gross
    revenue is null.
    """
    group_cols = ["customer_type", "payment_mode"]
    headers = tables.sales.filter(period.contains("sale_datetime")).select(
        "sale_id", *group_cols
    )
    sums = sums or aggregate_medicine_amounts(
        filter_by_sale_id_range(tables.lines, headers), headers
    )
    return (
        _aggregate_revenue_by(group_cols, sums, tables.medicines, tax_inclusive)
        .withColumn(
            "total_gst",
            F.when(F.col("gross_revenue").isNotNull(), or_zero("total_gst")),
        )
        .orderBy(F.desc_nulls_first("net_revenue"), *group_cols)
    )


def gst_by_rate(tables: Tables) -> DataFrame:
    """Compute taxable value and GST by month and rate for tax filing.

    Unlike the revenue reports, this counts each line exactly once, using the month of its earliest
    header and its medicine's highest catalogue rate. An unknown month or rate is reported as null.
    """
    monthly_sales = (
        with_sale_date(tables.lines, tables.sales)
        .groupBy(month_of("sale_date").alias("month_start"), "medicine_id")
        .agg(F.sum(line_gross()).alias("gross"))
    )
    group_cols = ["month_start", "gst_percentage"]
    gst_by_rate = (
        lookup_join(monthly_sales, get_max_gst_rates(tables.medicines), ["medicine_id"])
        .groupBy(*group_cols)
        .agg(total("gross").alias("taxable_value"))
        .withColumn("total_gst", or_zero(added_tax("taxable_value", "gst_percentage")))
    )
    return cast_decimals_to_double(gst_by_rate).orderBy(
        *map(F.asc_nulls_last, group_cols)
    )


def get_max_gst_rates(medicines: DataFrame) -> DataFrame:
    """Return the highest `gst_percentage` per medicine, deduplicating the catalogue."""
    return medicines.groupBy("medicine_id").agg(
        F.max("gst_percentage").alias("gst_percentage")
    )


def revenue_cube(tables: Tables) -> DataFrame:
    """Build a revenue cube over month, customer type and payment mode, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask that distinguishes subtotals from real nulls: 4 for
    month, 2 for customer type and 1 for payment mode. Rows are pre-aggregated by all three
    dimensions before the cube expands them.
    """
    dimensions = ["month_start", "customer_type", "payment_mode"]
    headers = tables.sales.withColumn("month_start", month_of("sale_datetime"))
    sums = aggregate_medicine_amounts(
        tables.lines, headers.select("sale_id", *dimensions)
    )
    cube = (
        aggregate_amounts_by(dimensions, sums, tables.medicines)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(total(name).alias(name) for name in AMOUNT_COLUMNS),
        )
    )
    return with_net_revenue(cube.select("rolled_up", *dimensions, *AMOUNT_COLUMNS))


def _aggregate_revenue_by(
    group_cols: Sequence[str],
    sums: DataFrame,
    medicines: DataFrame,
    tax_inclusive: bool,
) -> DataFrame:
    if not tax_inclusive:
        return with_net_revenue(aggregate_amounts_by(group_cols, sums, medicines))
    rates = count_by_keys(medicines, "medicine_id", "gst_percentage", name="listings")
    # Included tax can be a repeating decimal; use each rate's exact total to limit rounding error.
    return cast_decimals_to_double(
        lookup_join(sums, rates, ["medicine_id"], "inner")
        .groupBy(*group_cols, "gst_percentage")
        .agg(*(F.sum(times(name, "listings")).alias(name) for name in line_amounts()))
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in line_amounts()),
            F.sum(contained_tax("gross_revenue", "gst_percentage")).alias("total_gst"),
        )
        .withColumn("net_revenue", F.col("gross_revenue") - or_zero("total_discount"))
    )
