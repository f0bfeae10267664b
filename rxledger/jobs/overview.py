"""Management reports: an executive summary of five KPIs and a monitoring dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import combine_single_rows
from rxledger.functions.money import or_zero
from rxledger.functions.ranking import rank_by_value
from rxledger.operators.margins.profit import (
    discount_margin_flags,
    compute_medicine_profit,
)
from rxledger.operators.matching import deduplicate_catalogue, sold_batches
from rxledger.operators.planning.reorder import low_stock_alerts
from rxledger.operators.revenue.sellers import revenue_concentration
from rxledger.operators.revenue.trends import revenue_seasonality
from rxledger.operators.stock.expiry import near_expiry_batches
from rxledger.operators.suppliers.performance import compute_supplier_totals
from rxledger.session import materialize
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables


def executive_summary(tables: Tables, today: date) -> DataFrame:
    """Return a single row of KPIs.

    Covers revenue concentration, near-expiry batches, the top supplier, high-discount low-margin
    medicines and the peak month.
    """
    top_supplier = (
        compute_supplier_totals(tables.purchases)
        .dropna(subset=["supplier_id", "total_purchase_value"])
        .orderBy(F.desc("total_purchase_value"), "supplier_id")
        .limit(1)
    )
    batch_sales = materialize(sold_batches(tables.lines))
    expiring_batches = near_expiry_batches(tables, today, sold=batch_sales)
    flagged_medicines = discount_margin_flags(
        tables, profit=compute_medicine_profit(tables, batch_sales)
    )
    return combine_single_rows(
        [
            revenue_concentration(tables, sold=batch_sales).agg(
                F.max_by("cumulative_share_pct", "revenue_rank").alias("top3_share_pct")
            ),
            expiring_batches.agg(F.count("*").alias("near_expiry_batch_count")),
            top_supplier.select(
                F.col("supplier_id").alias("top_supplier_id"),
                F.col("distinct_medicines_supplied").alias("top_supplier_medicines"),
            ),
            flagged_medicines.agg(F.count("*").alias("flagged_medicine_count")),
            revenue_seasonality(tables)
            .filter(F.col("peak_rank") == 1)
            .agg(F.min("month_of_year").alias("peak_month")),
        ]
    )


def dashboard(tables: Tables, today: date) -> DataFrame:
    """Return the sales rank, near-expiry stock and low-stock alert of each catalogued medicine."""
    units_sold = tables.lines.groupBy("medicine_id").agg(
        F.sum("sold_quantity").alias("units")
    )
    medicine_sales = materialize(
        deduplicate_catalogue(tables.medicines)
        .join(units_sold, "medicine_id", "left")
        .select("medicine_id", "name", or_zero("units").alias("units_sold"))
    )
    expiring_stock = (
        near_expiry_batches(tables, today)
        .groupBy("medicine_id")
        .agg(
            F.sum("remaining_qty").alias("expiring"),
            F.min("expiry_date").alias("next_expiry"),
        )
    )
    return (
        rank_by_value(medicine_sales, "units_sold")
        .join(expiring_stock, "medicine_id", "left")
        .join(low_stock_alerts(tables, today), "medicine_id", "left")
        .select(
            *medicine_sales.columns,
            F.col("rank").alias("sales_rank"),
            or_zero("expiring").alias("near_expiry_units"),
            "next_expiry",
            F.col("shortfall").isNotNull().alias("low_stock"),
            "shortfall",
        )
    )


def snapshot_name(snapshot_date: date) -> str:
    """Return the name of the dashboard snapshot table for `snapshot_date`."""
    return f"dashboard/{snapshot_date.isoformat()}"


def dashboard_snapshot(tables: Tables, store: Store, today: date) -> DataFrame:
    """Publish today's `dashboard` snapshot, overwriting only a previous one for the same date."""
    return store.publish(snapshot_name(today), dashboard(tables, today))
