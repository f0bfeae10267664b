"""Supplier purchase volume, spend share and delivery performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.functions.money import (
    cast_decimals_to_double,
    or_zero,
    percentage,
    purchase_value,
    ratio,
    total,
)
from rxledger.functions.ranking import rank_by_value
from rxledger.functions.text import or_unknown
from rxledger.session import materialize
from rxledger.sources.tables import Tables


def compute_supplier_totals(purchases: DataFrame) -> DataFrame:
    """Compute exact totals and the top medicine by quantity per `supplier_id` in a single scan.

    The average price is unweighted. A medicine with a null total quantity ranks first, matching
    PostgreSQL's null ordering. Purchases with a null supplier form one group with no top medicine.
    """
    per_medicine = purchases.groupBy("supplier_id", "medicine_id").agg(
        F.sum("purchase_quantity").alias("units"),
        F.sum(purchase_value()).alias("value"),
        F.sum("purchase_price").alias("price_sum"),
        F.count("purchase_price").alias("price_count"),
    )
    units = F.col("units")
    medicine_id = F.col("medicine_id")
    sort_key = F.struct(units.isNotNull(), -units, medicine_id.isNull(), medicine_id)
    top_medicine = F.when(
        F.col("supplier_id").isNotNull(),
        F.min_by(F.struct(medicine_id, units), sort_key),
    )
    return per_medicine.groupBy("supplier_id").agg(
        F.sum(units).alias("total_qty_supplied"),
        F.sum("value").alias("total_purchase_value"),
        F.count(medicine_id).alias("distinct_medicines_supplied"),
        ratio(F.sum("price_sum"), F.sum("price_count")).alias("avg_purchase_price"),
        top_medicine["medicine_id"].alias("top_medicine_id"),
        top_medicine["units"].alias("top_medicine_qty"),
    )


def supplier_performance(tables: Tables) -> DataFrame:
    """Join supplier and medicine names to the supplier totals, sorted by value descending.

    Duplicate keys in either lookup table produce one output row per match.
    """
    medicine_names = tables.medicines.select(
        F.col("medicine_id").alias("top_medicine_id"), "name"
    )
    report = (
        compute_supplier_totals(tables.purchases)
        .join(tables.suppliers, "supplier_id", "left")
        .join(medicine_names, "top_medicine_id", "left")
        .select(
            "supplier_id",
            or_unknown("supplier_name").alias("supplier_name"),
            "total_qty_supplied",
            "total_purchase_value",
            "distinct_medicines_supplied",
            "avg_purchase_price",
            "top_medicine_id",
            or_unknown("name").alias("top_medicine_name"),
            "top_medicine_qty",
        )
    )
    return cast_decimals_to_double(report).orderBy(
        F.desc_nulls_first("total_purchase_value"), "supplier_id"
    )


def supplier_concentration(tables: Tables) -> DataFrame:
    """Rank suppliers by purchase value, with share and cumulative share. Ties share a rank."""
    value_col = "total_purchase_value"
    supplier_totals = materialize(
        compute_supplier_totals(tables.purchases).select(
            "supplier_id",
            or_zero(value_col).alias(value_col),
            "distinct_medicines_supplied",
        )
    )
    grand_total = supplier_totals.agg(F.sum(value_col)).scalar()
    return cast_decimals_to_double(
        rank_by_value(supplier_totals, value_col).select(
            *supplier_totals.columns,
            F.col("rank").cast("int").alias("value_rank"),
            percentage(value_col, grand_total).alias("share_pct"),
            percentage("value_so_far", grand_total).alias("cumulative_share_pct"),
        )
    )


def get_order_deliveries(tables: Tables) -> DataFrame:
    """Return one row per order with `delivery_date` and `lead_days` (null if negative)."""
    deliveries = tables.purchases.groupBy("purchase_id").agg(
        F.min("purchase_date").alias("delivery_date")
    )
    lead_days = F.datediff("delivery_date", "order_date")
    orders = lookup_join(tables.orders, deliveries, ["purchase_id"])
    return orders.withColumn("lead_days", F.when(lead_days >= 0, lead_days))


def delivery_aggregates() -> list[Column]:
    """Return aggregate expressions for the output of `get_order_deliveries`.

    Only delivered orders count towards the percentages.
    """
    is_delivered = F.col("delivery_date").isNotNull()
    is_on_time = F.col("delivery_date") <= F.col("promised_date")
    returned_qty = total(F.when(is_delivered, F.col("returned_quantity")))
    ordered_qty = total(F.when(is_delivered, F.col("ordered_quantity")))
    return [
        F.count("*").alias("order_count"),
        F.count_if(is_delivered).alias("delivered_count"),
        percentage(F.count_if(is_on_time), F.count(is_on_time)).alias("on_time_pct"),
        F.avg("lead_days").alias("avg_lead_days"),
        percentage(returned_qty, ordered_qty).alias("return_pct"),
    ]


def build_supplier_delivery_scorecard(tables: Tables) -> DataFrame:
    """Compute on-time rate, lead time, return rate and purchase value per supplier with orders."""
    orders = get_order_deliveries(tables).filter(F.col("supplier_id").isNotNull())
    delivery_metrics = orders.groupBy("supplier_id").agg(*delivery_aggregates())
    spend = tables.purchases.groupBy("supplier_id").agg(
        F.sum(purchase_value()).alias("value")
    )
    return delivery_metrics.join(spend, "supplier_id", "left").select(
        *delivery_metrics.columns,
        or_zero("value").cast("double").alias("total_purchase_value"),
    )
