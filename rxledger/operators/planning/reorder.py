"""Reorder points and order quantities per medicine."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import in_days_before
from rxledger.functions.joins import broadcast_if_small
from rxledger.functions.money import or_zero
from rxledger.operators.matching import filter_to_catalogue
from rxledger.operators.planning.demand import (
    HISTORY_WEEKS,
    demand_and_stock,
    compute_demand_statistics,
)
from rxledger.operators.suppliers.performance import get_order_deliveries
from rxledger.operators.suppliers.sourcing import get_recent_purchases
from rxledger.session import materialize
from rxledger.sources.tables import Tables


@dataclass(frozen=True)
class ReorderPolicy:
    """Policy that reorders when stock is at or below lead-time demand plus safety stock.

    Safety stock is `service_factor` standard deviations of lead-time demand; 1.65 gives a 95%
    service level. An order covers an additional `cover_days` of demand. Orders still undelivered
    after `open_order_days` are ignored. A supplier's price is stale once its last delivery is more
    than `price_valid_days` older than another supplier's.
    """

    lead_days: float = 14
    service_factor: float = 1.65
    history_weeks: int = HISTORY_WEEKS
    cover_days: float = 28
    open_order_days: int = 60
    price_valid_days: int = 365

    def safety_stock(self, lead_days: Column | None = None) -> Column:
        """Return safety stock from demand `sd`; `lead_days` overrides the lead time per row."""
        return self.service_factor * F.sqrt(self._lead_weeks(lead_days)) * F.col("sd")

    def unrounded_point(self, lead_days: Column | None = None) -> Column:
        """Return mean lead-time demand plus safety stock."""
        return self._lead_weeks(lead_days) * F.col("mean") + self.safety_stock(
            lead_days
        )

    def reorder_point(self) -> Column:
        """Return the stock level at or below which to reorder, rounded up to whole units."""
        return F.ceil(self.unrounded_point())

    def target_stock(self) -> Column:
        """Return the order-up-to level, rounded up to whole units."""
        return F.ceil(
            (self.lead_days + self.cover_days) / 7 * F.col("mean") + self.safety_stock()
        )

    def _lead_weeks(self, lead_days: Column | None) -> Column:
        return (F.lit(self.lead_days) if lead_days is None else lead_days) / 7


DEFAULT_REORDER_POLICY = ReorderPolicy()


def compute_reorder_points(
    tables: Tables,
    today: date,
    policy: ReorderPolicy = DEFAULT_REORDER_POLICY,
    count: int | None = 10,
) -> DataFrame:
    """Compute safety stock and reorder points for the top `count` medicines by all-time units sold.

    If `count` is `None`, no limit is applied.
    """
    units_sold = tables.lines.groupBy("medicine_id").agg(
        F.sum("sold_quantity").alias("units")
    )
    top_sellers = filter_to_catalogue(
        units_sold.filter(F.col("units").isNotNull()), tables.medicines
    )
    if count is not None:
        top_sellers = materialize(
            top_sellers.orderBy(F.desc("units"), "medicine_id").limit(count)
        )
        lines = tables.lines.join(
            broadcast_if_small(top_sellers, count), "medicine_id", "left_semi"
        )
        tables = tables.replacing(pharmacy_sale_item=lines)
    return (
        top_sellers.join(
            compute_demand_statistics(tables, today, policy.history_weeks),
            "medicine_id",
            "left",
        )
        .fillna(0.0, ["mean", "sd"])
        .select(
            "medicine_id",
            F.col("mean").alias("avg_weekly_demand"),
            F.col("sd").alias("sd_weekly_demand"),
            policy.safety_stock().alias("safety_stock"),
            policy.reorder_point().alias("reorder_point"),
        )
    )


def compute_reorder_points_measured_lead(
    tables: Tables, today: date, policy: ReorderPolicy = DEFAULT_REORDER_POLICY
) -> DataFrame:
    """Compute reorder points for all recently sold medicines using their measured lead times."""
    lead_times = (
        get_order_deliveries(tables)
        .filter(F.col("delivery_date") < F.lit(today))
        .groupBy("medicine_id")
        .agg(
            F.count("lead_days").alias("orders_measured"),
            F.avg("lead_days").alias("measured"),
        )
    )
    lead_days = F.coalesce("measured", F.lit(policy.lead_days))
    return (
        compute_demand_statistics(tables, today, policy.history_weeks)
        .join(lead_times, "medicine_id", "left")
        .select(
            "medicine_id",
            or_zero("orders_measured").alias("orders_measured"),
            lead_days.alias("lead_days"),
            policy.safety_stock(lead_days).alias("safety_stock"),
            policy.unrounded_point(lead_days).alias("reorder_point"),
        )
    )


def low_stock_alerts(
    tables: Tables, today: date, policy: ReorderPolicy = DEFAULT_REORDER_POLICY
) -> DataFrame:
    """Return recently sold medicines at or below their reorder point, with the `shortfall`."""
    return (
        demand_and_stock(tables, today, policy.history_weeks)
        .select("medicine_id", "stock", policy.reorder_point().alias("reorder_point"))
        .withColumn("shortfall", F.col("reorder_point") - F.col("stock"))
        .filter(F.col("shortfall") >= 0)
    )


def compute_units_on_order(
    tables: Tables, today: date, policy: ReorderPolicy
) -> DataFrame:
    """Sum the units in recent undelivered orders per medicine as `on_order`."""
    is_recent = in_days_before("order_date", today, policy.open_order_days)
    return (
        tables.orders.filter(F.col("purchase_id").isNull() & is_recent)
        .groupBy("medicine_id")
        .agg(F.sum("ordered_quantity").alias("on_order"))
    )


def plan_purchase_orders(
    tables: Tables, today: date, policy: ReorderPolicy = DEFAULT_REORDER_POLICY
) -> DataFrame:
    """Plan orders that replenish each medicine to its target stock at its lowest recent price."""
    cheapest_suppliers = (
        get_recent_purchases(tables, today)
        .filter(F.col("supplier_id").isNotNull())
        .groupBy("medicine_id")
        .agg(F.min(F.struct("purchase_price", "supplier_id")).alias("cheapest"))
    )
    return (
        demand_and_stock(tables, today, policy.history_weeks)
        .join(compute_units_on_order(tables, today, policy), "medicine_id", "left")
        .join(cheapest_suppliers, "medicine_id", "left")
        .withColumns(
            {"target_stock": policy.target_stock(), "on_order": or_zero("on_order")}
        )
        .select(
            "medicine_id",
            "target_stock",
            "stock",
            "on_order",
            (F.col("target_stock") - F.col("stock") - F.col("on_order")).alias(
                "order_qty"
            ),
            "cheapest.supplier_id",
            F.col("cheapest.purchase_price").alias("unit_price"),
        )
        .filter(F.col("order_qty") > 0)
    )
