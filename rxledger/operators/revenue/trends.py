"""Net revenue trends. The unpartitioned windows only process one row per calendar month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.money import cast_decimals_to_double, net, or_zero, percentage
from rxledger.operators.revenue.totals import (
    aggregate_amounts_by,
    aggregate_medicine_amounts,
    get_sale_months,
)
from rxledger.sources.tables import Tables


def compute_monthly_net_revenue(tables: Tables) -> DataFrame:
    """Compute exact `net_revenue` for each month with dated sales, treating null amounts as 0."""
    headers = get_sale_months(tables.sales.filter(F.col("sale_datetime").isNotNull()))
    medicine_amounts = aggregate_medicine_amounts(tables.lines, headers)
    return aggregate_amounts_by(
        ["month_start"], medicine_amounts, tables.medicines
    ).select(
        "month_start",
        net(or_zero("gross_revenue"), "total_discount", "total_gst").alias(
            "net_revenue"
        ),
    )


def compute_monthly_revenue_trend(tables: Tables) -> DataFrame:
    """Compute gap-filled monthly net revenue with MoM and YoY changes and a trailing 12-month sum."""
    month_window = Window.orderBy("month_start")
    month = F.col("month_start")
    revenue = F.col("net_revenue")
    span_end = F.coalesce(F.add_months(F.lead(month).over(month_window), -1), month)
    gap_filled_months = (
        compute_monthly_net_revenue(tables)
        .withColumn("span", F.sequence(month, span_end, F.expr("INTERVAL 1 MONTH")))
        .select("net_revenue", F.posexplode("span").alias("months_idle", "month_start"))
        .withColumn(
            "net_revenue", F.when(F.col("months_idle") == 0, revenue).otherwise(0)
        )
    )

    def change_pct(lag_months: int) -> Column:
        prior_revenue = F.lag(revenue, lag_months).over(month_window)
        return percentage(revenue - prior_revenue, F.abs(prior_revenue))

    trailing_window = month_window.rowsBetween(-11, Window.currentRow)
    trailing_revenue = F.when(
        F.count("*").over(trailing_window) == 12, F.sum(revenue).over(trailing_window)
    )
    return cast_decimals_to_double(
        gap_filled_months.select(
            month,
            revenue,
            change_pct(1).alias("month_change_pct"),
            change_pct(12).alias("year_change_pct"),
            trailing_revenue.alias("trailing_year_revenue"),
        )
    )


def revenue_seasonality(tables: Tables) -> DataFrame:
    """Compute mean net revenue per month of the year, indexed against the overall monthly mean.

    The first and last months are excluded because partial months would appear as revenue dips.
    """
    global_window = Window.partitionBy()
    month = F.col("month_start")
    is_complete_month = (month > F.min(month).over(global_window)) & (
        month < F.max(month).over(global_window)
    )
    seasonal_totals = (
        compute_monthly_net_revenue(tables)
        .withColumn("is_whole", is_complete_month)
        .filter("is_whole")
        .groupBy(F.month(month).alias("month_of_year"))
        .agg(
            F.count("*").alias("months_observed"), F.sum("net_revenue").alias("revenue")
        )
    )
    mean = _decimal_mean(F.col("revenue"), F.col("months_observed"))
    overall_mean = _decimal_mean(
        F.sum("revenue").over(global_window),
        F.sum("months_observed").over(global_window),
    )
    return seasonal_totals.select(
        "month_of_year",
        "months_observed",
        mean.alias("avg_net_revenue"),
        F.try_divide(mean, overall_mean).alias("seasonal_index"),
        F.rank().over(Window.orderBy(mean.desc())).alias("peak_rank"),
    ).orderBy("month_of_year")


def _decimal_mean(revenue: Column, month_count: Column) -> Column:
    """Compute the mean using decimal division to 16 places so that equal means rank as ties."""
    return (revenue.cast("decimal(28,6)") / month_count).cast("double")
