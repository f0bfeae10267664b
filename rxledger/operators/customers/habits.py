"""Customer purchase history and refill due dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of
from rxledger.functions.joins import join_in_blocks, repartition_by_row_count
from rxledger.sources.tables import Tables

# Minimum number of distinct purchase dates for a purchase to count as recurring.
MIN_PURCHASE_DAYS = 4


def customer_purchases(tables: Tables, end_date: date) -> DataFrame:
    """Return `customer_id`, `medicine_id` and `sale_date` for purchases before `end_date`.

    Anonymous sales are excluded. Each medicine in a sale counts once per distinct customer and
    date in that sale's headers. The result is partitioned for grouping by customer and medicine.
    """
    is_eligible = F.col("customer_id").isNotNull() & (
        F.col("sale_datetime") < F.lit(end_date)
    )
    sale_date = day_of("sale_datetime").alias("sale_date")
    headers = (
        tables.sales.filter(is_eligible)
        .select("sale_id", "customer_id", sale_date)
        .dropna()
    )
    lines = tables.lines.select("sale_id", "medicine_id").dropna()
    line_count = tables.lines.count()
    purchases = join_in_blocks(
        repartition_by_row_count(lines, lines.columns, line_count).distinct(),
        repartition_by_row_count(
            headers, headers.columns, tables.sales.count()
        ).distinct(),
        "sale_id",
    )
    return repartition_by_row_count(
        purchases.drop("sale_id"), ["customer_id", "medicine_id"], line_count
    )


def refills_due(tables: Tables, today: date, notice_days: int = 14) -> DataFrame:
    """Return recurring purchases that are overdue or due within `notice_days`.

    Refills overdue by more than their average purchase interval are excluded as lapsed.
    """
    span_days = F.datediff(F.max("sale_date"), F.min("sale_date"))
    days_until_due = F.datediff("due_date", F.lit(today))
    return (
        customer_purchases(tables, today)
        .distinct()
        .groupBy("customer_id", "medicine_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.floor(F.try_divide(span_days, F.count("*") - 1))
            .cast("int")
            .alias("usual_gap_days"),
            F.max("sale_date").alias("last_purchase"),
        )
        .filter(F.col("purchase_days") >= MIN_PURCHASE_DAYS)
        .withColumn("due_date", F.date_add("last_purchase", F.col("usual_gap_days")))
        .filter(days_until_due.between(-F.col("usual_gap_days"), notice_days))
    )
