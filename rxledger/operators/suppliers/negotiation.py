"""Shortlist suppliers for renegotiation, with supporting metrics."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys
from rxledger.functions.money import (
    cast_decimals_to_double,
    or_zero,
    percentage,
    purchase_value,
    total,
)
from rxledger.functions.ranking import with_row_number, rank_by_value
from rxledger.functions.text import or_unknown
from rxledger.operators.suppliers.performance import (
    delivery_aggregates,
    get_order_deliveries,
)
from rxledger.operators.suppliers.sourcing import (
    compute_medicine_sourcing_risk,
    compute_supplier_price_gaps,
)
from rxledger.session import materialize
from rxledger.sources.tables import Tables

PURCHASE_VALUE_COLUMN = "total_purchase_value"


def supplier_negotiation_shortlist(
    tables: Tables, today: date, large_share_pct: float = 80.0
) -> DataFrame:
    """Shortlist large suppliers whose on-time or return rate is worse than the chain-wide rate.

    Large suppliers are the top suppliers by spend needed to reach `large_share_pct` of total
    purchase value. `possible_saving` is the saving from matching the past year's cheapest
    competitors, and `sole_source_medicines` counts the medicines with no other supplier.
    """
    shortlist = _find_unreliable_suppliers(tables).join(
        _find_large_suppliers(tables, large_share_pct), "supplier_id"
    )
    supplier_names = tables.suppliers.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("name")
    )
    price_gaps = compute_supplier_price_gaps(tables, today)
    savings = price_gaps.groupBy("supplier_id").agg(
        F.sum("possible_saving").alias("saving")
    )
    sole_sourced = compute_medicine_sourcing_risk(tables).filter(
        F.col("supplier_count") == 1
    )
    sole_source_counts = count_by_keys(
        sole_sourced, F.col("top_supplier_id").alias("supplier_id"), name="medicines"
    )
    return cast_decimals_to_double(
        with_row_number(
            shortlist, [F.desc(PURCHASE_VALUE_COLUMN), "supplier_id"], "priority"
        )
        .join(supplier_names, "supplier_id", "left")
        .join(savings, "supplier_id", "left")
        .join(sole_source_counts, "supplier_id", "left")
        .select(
            "supplier_id",
            or_unknown("name").alias("supplier_name"),
            F.col("priority").cast("int"),
            PURCHASE_VALUE_COLUMN,
            "share_pct",
            "on_time_pct",
            "return_pct",
            "often_late",
            "high_returns",
            or_zero("saving").alias("possible_saving"),
            or_zero("medicines").alias("sole_source_medicines"),
        )
    ).orderBy("priority")


def _find_unreliable_suppliers(tables: Tables) -> DataFrame:
    orders = get_order_deliveries(tables).filter(F.col("supplier_id").isNotNull())
    overall_metrics = orders.agg(*delivery_aggregates()).first()
    flags = {
        "often_late": F.col("on_time_pct") < F.lit(overall_metrics.on_time_pct),
        "high_returns": F.col("return_pct") > F.lit(overall_metrics.return_pct),
    }
    return (
        orders.groupBy("supplier_id")
        .agg(*delivery_aggregates())
        .withColumns(flags)
        .fillna(False, list(flags))
        .filter("often_late OR high_returns")
    )


def _find_large_suppliers(tables: Tables, share_pct: float) -> DataFrame:
    supplier_spend = tables.purchases.groupBy("supplier_id").agg(
        total(purchase_value()).alias(PURCHASE_VALUE_COLUMN)
    )
    supplier_spend = materialize(supplier_spend)
    total_spend = supplier_spend.agg(F.sum(PURCHASE_VALUE_COLUMN)).scalar()
    is_within_cutoff = F.col("value_ahead") * 100 < total_spend * Decimal(
        str(share_pct)
    )
    return (
        rank_by_value(supplier_spend, PURCHASE_VALUE_COLUMN)
        .filter((F.col(PURCHASE_VALUE_COLUMN) > 0) & is_within_cutoff)
        .select(
            "supplier_id",
            PURCHASE_VALUE_COLUMN,
            percentage(PURCHASE_VALUE_COLUMN, total_spend).alias("share_pct"),
        )
    )
