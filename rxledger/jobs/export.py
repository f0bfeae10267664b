"""Export the standard reports as CSV or Parquet."""

import logging
import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import Period, month_of
from rxledger.functions.joins import union_by_name
from rxledger.functions.money import or_zero, total
from rxledger.operators.margins.profit import (
    high_discount_impact,
    medicine_margins,
    compute_medicine_profit,
)
from rxledger.operators.matching import sold_batches
from rxledger.operators.quality.batches import unmatched_sale_items
from rxledger.operators.revenue.sellers import (
    top_medicines_by_quantity,
    top_medicines_by_revenue,
)
from rxledger.operators.revenue.totals import (
    aggregate_medicine_amounts,
    monthly_revenue,
    revenue_by_customer_payment,
)
from rxledger.operators.stock.expiry import near_expiry_batches
from rxledger.operators.stock.movement import stock_movement
from rxledger.operators.suppliers.performance import supplier_performance
from rxledger.session import run_in_parallel, materialize
from rxledger.sources.csv_files import read_csv, write_csv
from rxledger.sources.files import Folder
from rxledger.sources.schemas import SOURCE_TABLES
from rxledger.sources.tables import Tables

logger = logging.getLogger(__name__)


def standard_reports(
    tables: Tables, period: Period, today: date
) -> dict[str, DataFrame]:
    """Return the ten standard reports by name, each with an independent query plan."""
    return {
        "monthly_revenue": monthly_revenue(tables),
        "top_medicines_by_quantity": top_medicines_by_quantity(tables),
        "top_medicines_by_revenue": top_medicines_by_revenue(tables),
        "near_expiry_batches": near_expiry_batches(tables, today),
        "supplier_performance": supplier_performance(tables),
        "medicine_margins": medicine_margins(tables),
        "revenue_by_customer_payment": revenue_by_customer_payment(tables, period),
        "stock_movement": stock_movement(tables, period),
        "high_discount_impact": high_discount_impact(tables),
        "unmatched_sale_items": unmatched_sale_items(tables),
    }


def reports_from_shared_sums(
    tables: Tables, period: Period, today: date
) -> dict[str, DataFrame]:
    """Build the same reports as `standard_reports` with three scans of the sale lines.

    Five reports share the per-batch aggregates and three share the aggregates by medicine and
    month. Only the unmatched sale items report needs the individual lines.
    """
    period_bucket = F.when(
        period.has_not_ended_at("sale_datetime"), period.has_begun_at("sale_datetime")
    )
    headers = tables.sales.select(
        "sale_id",
        month_of("sale_datetime").alias("month_start"),
        period_bucket.alias("bucket"),
        *(
            F.when(period_bucket, F.col(name)).alias(name)
            for name in ("customer_type", "payment_mode")
        ),
    )

    def materialize_batch_aggregates() -> tuple[DataFrame, DataFrame]:
        batch_sales = materialize(sold_batches(tables.lines))
        return batch_sales, materialize(compute_medicine_profit(tables, batch_sales))

    (batch_sales, profit), monthly_sums = run_in_parallel(
        headers.sparkSession,
        materialize_batch_aggregates,
        lambda: materialize(
            aggregate_medicine_amounts(
                tables.lines, headers, sold=or_zero("sold_quantity")
            )
        ),
    )
    return {
        "monthly_revenue": monthly_revenue(tables, sums=monthly_sums),
        "top_medicines_by_quantity": top_medicines_by_quantity(
            tables, sold=batch_sales
        ),
        "top_medicines_by_revenue": top_medicines_by_revenue(tables, sold=batch_sales),
        "near_expiry_batches": near_expiry_batches(tables, today, sold=batch_sales),
        "supplier_performance": supplier_performance(tables),
        "medicine_margins": medicine_margins(tables, profit),
        "revenue_by_customer_payment": revenue_by_customer_payment(
            tables, period, sums=monthly_sums.filter("bucket")
        ),
        "stock_movement": stock_movement(
            tables, period, monthly_sums.dropna(subset=["bucket"])
        ),
        "high_discount_impact": high_discount_impact(tables, profit=profit),
        "unmatched_sale_items": unmatched_sale_items(tables),
    }


def export_reports(
    tables: Tables,
    folder: Folder,
    period: Period,
    today: date,
    file_format: str = "csv",
) -> DataFrame:
    """Write each of the ten reports to a dedicated subfolder named after it.

    All ten are written under `_staged` before being renamed into place, so a failure while writing
    leaves the previous export intact. Replaced reports move to `_replaced`; nothing is deleted.
    Returns each report's `row_count`, `header` and `last_column_total`, read back from the files.
    """
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"reports are saved as csv or parquet, not {file_format}")
    spark = tables.checked(*SOURCE_TABLES)["medicine"].sparkSession
    reports = reports_from_shared_sums(tables, period, today)
    run_id = f"{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"

    def stage_report(name: str, report: DataFrame) -> None:
        write = (
            partial(write_csv, report) if file_format == "csv" else report.write.parquet
        )
        write(folder.path(f"_staged/{run_id}/{name}"))

    run_in_parallel(
        spark, *(partial(stage_report, *report) for report in reports.items())
    )
    for name in reports:
        if folder.has(name):
            folder.move(name, f"_replaced/{run_id}/{name}")
        folder.move(f"_staged/{run_id}/{name}", name)
        logger.info("%s: %s", name, folder.path(name))

    def summarize_report(name: str, report: DataFrame) -> DataFrame:
        if file_format == "csv":
            exported = read_csv(spark, folder.path(name), report.schema)
        else:
            exported = spark.read.parquet(folder.path(name))
        return exported.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.lit(",".join(exported.columns)).alias("header"),
            total(exported.columns[-1]).cast("double").alias("last_column_total"),
        )

    return union_by_name(summarize_report(*report) for report in reports.items())
