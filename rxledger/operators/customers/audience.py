"""Distinct customer counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import month_of
from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.operators.quality.profiles import SKETCH_BITS
from rxledger.sources.tables import Tables


def repeat_purchase_cohorts(tables: Tables) -> DataFrame:
    """Compute monthly repeat-purchase rates for cohorts defined by month of first purchase."""
    # One row per customer and month keeps window partitions small even for high-volume customers.
    active_months = (
        _customer_months(tables).select("customer_id", "month_start").distinct()
    )
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = (F.year("month_start") - F.year("cohort_month")) * 12 + (
        F.month("month_start") - F.month("cohort_month")
    )
    cohorts = count_by_keys(
        active_months.withColumn("cohort_month", cohort_month),
        "cohort_month",
        months_since.alias("months_since"),
        name="active_customers",
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("repeat_rate"),
    )


def approx_monthly_buyers(tables: Tables) -> DataFrame:
    """Estimate distinct customers per category and month; a null month holds the all-time count.

    The all-time count merges the monthly HyperLogLog sketches, so sales are scanned once.
    """
    categories = tables.medicines.select("medicine_id", "category").distinct()
    sale_categories = lookup_join(tables.lines, categories, ["medicine_id"], "inner")
    return (
        sale_categories.select("sale_id", "category")
        .distinct()
        .join(_customer_months(tables).distinct(), "sale_id")
        .groupBy("category", "month_start")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
        .groupingSets(
            [["category", "month_start"], ["category"]], "category", "month_start"
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))
    )


def _customer_months(tables: Tables) -> DataFrame:
    valid_sales = tables.sales.dropna(subset=["customer_id", "sale_datetime"])
    return valid_sales.select(
        "sale_id", "customer_id", month_of("sale_datetime").alias("month_start")
    )
