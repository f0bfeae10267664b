"""Best-selling medicines. Sale headers are ignored and uncatalogued medicines are excluded.

Pass the output of `sold_batches` as `sold` to reuse its aggregates instead of scanning sale lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.money import added_tax, cast_decimals_to_double, net, percentage
from rxledger.operators.matching import sale_line_aggregates
from rxledger.sources.tables import Tables


def aggregate_medicine_sales(
    tables: Tables, tax_inclusive: bool = False, sold: DataFrame | None = None
) -> DataFrame:
    """Aggregate `total_qty_sold` and exact `total_net_revenue` by medicine ID and name.

    Net revenue is defined per line, so discounts on lines with a null price or quantity are excluded.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("units", "gross", "priced_discount")
    ]
    sold = (
        (sold or tables.lines)
        .groupBy("medicine_id")
        .agg(*(sum_exprs if sold else sale_line_aggregates()))
    )
    catalogue = tables.medicines.groupBy("medicine_id", "name").agg(
        F.count("*").alias("listings"), F.sum("gst_percentage").alias("rate_sum")
    )
    catalogue_matches = F.col("listings")
    tax = F.lit(0) if tax_inclusive else added_tax("gross", "rate_sum")
    revenue = net(
        F.col("gross") * catalogue_matches,
        F.col("priced_discount") * catalogue_matches,
        tax,
    )
    return sold.join(catalogue, "medicine_id").select(
        "medicine_id",
        "name",
        (F.col("units") * catalogue_matches).alias("total_qty_sold"),
        revenue.alias("total_net_revenue"),
    )


def top_medicines_by_quantity(
    tables: Tables, count: int = 10, sold: DataFrame | None = None
) -> DataFrame:
    """Return the top `count` medicines by units sold."""
    return _get_top_n(
        aggregate_medicine_sales(tables, sold=sold), "total_qty_sold", count
    )


def top_medicines_by_revenue(
    tables: Tables,
    count: int = 10,
    tax_inclusive: bool = False,
    sold: DataFrame | None = None,
) -> DataFrame:
    """Return the top `count` medicines by net revenue, adding tax unless `tax_inclusive` is set."""
    sales = aggregate_medicine_sales(tables, tax_inclusive, sold)
    return cast_decimals_to_double(_get_top_n(sales, "total_net_revenue", count))


def revenue_concentration(
    tables: Tables, count: int = 3, sold: DataFrame | None = None
) -> DataFrame:
    """Compute the share of total net revenue contributed by the top `count` medicines."""
    revenue_col = "total_net_revenue"
    sales_with_revenue = aggregate_medicine_sales(tables, sold=sold).filter(
        F.col(revenue_col).isNotNull()
    )
    top_medicines = _get_top_n(sales_with_revenue, revenue_col, count).withColumn(
        "overall", sales_with_revenue.agg(F.sum(revenue_col)).scalar()
    )
    # This unpartitioned window only processes the top `count` rows.
    rank_window = Window.orderBy(*_ranking_order(revenue_col))
    return cast_decimals_to_double(
        top_medicines.select(
            F.row_number().over(rank_window).alias("revenue_rank"),
            "medicine_id",
            "name",
            revenue_col,
            percentage(revenue_col, "overall").alias("share_pct"),
            percentage(F.sum(revenue_col).over(rank_window), "overall").alias(
                "cumulative_share_pct"
            ),
        )
    )


def _ranking_order(measure: str) -> list[Column]:
    """Sort descending with nulls first, as PostgreSQL does, so null totals remain visible."""
    return [F.desc_nulls_first(measure), F.asc("medicine_id"), F.asc_nulls_last("name")]


def _get_top_n(sales: DataFrame, measure: str, count: int) -> DataFrame:
    ranking = sales.select("medicine_id", "name", measure).orderBy(
        *_ranking_order(measure)
    )
    return ranking.limit(count)
