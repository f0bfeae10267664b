"""Purchase order scheduling that minimises each medicine's expected yearly cost.

1. For each supplier of a medicine, grid search order quantity and safety stock for the lowest
   yearly sum of purchase, ordering, holding, stockout and expiry costs.
2. Allocate volume across suppliers to minimise that cost plus a supplier concentration penalty.
3. Interleave orders according to those shares, and schedule each for the day on which stock is
   projected to reach its supplier's reorder point.

Medicines are optimised independently, with windows partitioned by medicine.
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join, union_by_name
from rxledger.functions.money import or_zero, ratio, total
from rxledger.operators.planning.demand import demand_and_stock
from rxledger.operators.planning.reorder import (
    DEFAULT_REORDER_POLICY,
    ReorderPolicy,
    compute_units_on_order,
)
from rxledger.operators.stock.expiry import batch_balances, project_sales_until_expiry
from rxledger.operators.suppliers.performance import get_order_deliveries
from rxledger.session import materialize
from rxledger.sources.tables import Tables

WEEKS_PER_YEAR = 52
COVER_WEEKS = [1, 2, 4, 8, 13, 26, 52]
SERVICE_FACTORS = [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0]
ORDER_RULES = list(product(COVER_WEEKS, SERVICE_FACTORS))

# Fallback shelf life when no purchase from the supplier has an expiry date after its delivery.
DEFAULT_SHELF_DAYS = 365


@dataclass(frozen=True)
class OrderCosts:
    """Cost parameters for order scheduling.

    `per_order` is the default for suppliers with no quoted order cost. The other fields are
    multiples of the unit price.
    """

    per_order: float = 100.0
    holding_per_year: float = 0.2
    per_missed_unit: float = 1.0
    # Concentration penalty, scaled by the sum of squared supplier shares (1 for a single supplier).
    dependence: float = 0.05


DEFAULT_ORDER_COSTS = OrderCosts()


def purchase_order_optimization(
    tables: Tables,
    today: date,
    horizon_days: int = 91,
    costs: OrderCosts = DEFAULT_ORDER_COSTS,
    policy: ReorderPolicy = DEFAULT_REORDER_POLICY,
) -> DataFrame:
    """Return the orders to place within `horizon_days` of `today`, numbered per medicine.

    Only stock projected to sell before expiry counts as available. A medicine with demand but no
    purchase from a known supplier at a known price gets one row with a null supplier and an
    `unplaced_reason`. If an order for it is due, `policy` determines the date and quantity.
    """
    demand = materialize(_compute_demand_and_position(tables, today, policy))
    suppliers = materialize(build_supplier_options(tables, today, costs, policy))
    rules = select_best_order_rules(
        lookup_join(suppliers, demand, ["medicine_id"], "inner"), costs
    )
    unsourced = demand.join(
        suppliers.select("medicine_id").distinct(), "medicine_id", "left_anti"
    )
    return union_by_name(
        [
            _build_order_schedule(
                allocate_supplier_shares(rules, costs), today, horizon_days
            ),
            _build_unassigned_orders(unsourced, today, horizon_days, policy),
        ]
    )


def build_supplier_options(
    tables: Tables, today: date, costs: OrderCosts, policy: ReorderPolicy
) -> DataFrame:
    """Return latest price, shelf life, lead time, return rate and terms per medicine and supplier.

    Measured lead times take precedence over quoted ones. The `supplier_terms` table is optional.
    """
    latest_delivery = F.max("last_delivery").over(Window.partitionBy("medicine_id"))
    shelf_days = F.datediff("expiry_date", "purchase_date")
    mean_shelf_days = F.avg(F.when(shelf_days > 0, shelf_days))
    latest_purchase = F.max(F.struct("purchase_date", "purchase_price"))
    supplier_prices = (
        tables.purchases.dropna(subset=["medicine_id", "supplier_id"])
        .filter((F.col("purchase_date") < F.lit(today)) & (F.col("purchase_price") > 0))
        .groupBy("medicine_id", "supplier_id")
        .agg(
            latest_purchase["purchase_price"].cast("double").alias("unit_price"),
            (F.coalesce(mean_shelf_days, F.lit(DEFAULT_SHELF_DAYS)) / 7).alias(
                "shelf_weeks"
            ),
            latest_purchase["purchase_date"].alias("last_delivery"),
        )
        .withColumn("days_behind", F.datediff(latest_delivery, "last_delivery"))
        .filter(F.col("days_behind") <= policy.price_valid_days)
        .drop("last_delivery", "days_behind")
    )
    delivery_stats = (
        get_order_deliveries(tables)
        .filter(F.col("delivery_date") < F.lit(today))
        .groupBy("supplier_id")
        .agg(
            (F.avg("lead_days") / 7).alias("lead_weeks"),
            (F.var_pop("lead_days") / 49).alias("lead_variance"),
            ratio(total("returned_quantity"), total("ordered_quantity")).alias(
                "return_rate"
            ),
        )
    )
    options = lookup_join(supplier_prices, delivery_stats, ["supplier_id"])
    default_terms = {"order_cost": costs.per_order, "min_order_qty": 1, "pack_size": 1}
    if "supplier_terms" in tables:
        quoted_terms = tables["supplier_terms"].select(
            "supplier_id",
            F.col("order_cost").cast("double"),
            "min_order_qty",
            F.greatest("pack_size", F.lit(1)).alias("pack_size"),
            F.when(F.col("lead_weeks") >= 0, F.col("lead_weeks")).alias("quoted_weeks"),
        )
        options = lookup_join(options, quoted_terms, ["supplier_id"]).fillna(
            default_terms
        )
        options = options.withColumn(
            "lead_weeks", F.coalesce("lead_weeks", "quoted_weeks")
        )
    else:
        options = options.withColumns(
            {name: F.lit(value) for name, value in default_terms.items()}
        )
    default_stats = {
        "lead_weeks": policy.lead_days / 7,
        "lead_variance": 0.0,
        "return_rate": 0.0,
    }
    return options.drop("quoted_weeks").fillna(default_stats)


def _compute_demand_and_position(
    tables: Tables, today: date, policy: ReorderPolicy
) -> DataFrame:
    """Compute weekly `mean` and `sd`, and inventory `position` (sellable plus on-order units)."""
    demand = demand_and_stock(tables, today, policy.history_weeks).filter(
        F.col("mean") > 0
    )
    demand = materialize(demand)
    yearly_units = (
        F.round(F.col("mean") * WEEKS_PER_YEAR).cast("long").alias("yearly_units")
    )
    on_hand = batch_balances(tables).dropna(subset=["expiry_date"])
    on_hand = on_hand.filter(
        (F.col("purchase_date") < F.lit(today)) & (F.col("remaining_qty") > 0)
    )
    # Clamp past expiry dates to yesterday so that expired batches have zero selling days left.
    on_hand = on_hand.withColumn(
        "expiry_date", F.greatest("expiry_date", F.date_sub(F.lit(today), 1))
    )
    waste = (
        project_sales_until_expiry(
            on_hand, demand.select("medicine_id", yearly_units), today
        )
        .groupBy("medicine_id")
        .agg(F.sum(F.col("expiring") - F.col("sellable")).alias("waste"))
    )
    sellable_stock = F.greatest(F.col("stock") - or_zero("waste"), F.lit(0))
    return (
        demand.join(waste, "medicine_id", "left")
        .join(compute_units_on_order(tables, today, policy), "medicine_id", "left")
        .select(
            "medicine_id",
            "mean",
            "sd",
            (sellable_stock + or_zero("on_order")).alias("position"),
        )
    )


def _build_unassigned_orders(
    demand: DataFrame, today: date, horizon_days: int, policy: ReorderPolicy
) -> DataFrame:
    position = F.col("position")
    reorder_point = policy.reorder_point()
    days_ahead = F.greatest(
        F.floor((position - reorder_point) * 7 / F.col("mean")), F.lit(0)
    )
    is_due = days_ahead < horizon_days
    order_qty = F.greatest(
        policy.target_stock() - F.least(position, reorder_point), F.lit(1)
    )
    return demand.select(
        "medicine_id",
        F.lit(1).alias("order_no"),
        F.when(is_due, F.date_add(F.lit(today), days_ahead.cast("int"))).alias(
            "order_date"
        ),
        F.when(is_due, order_qty).alias("order_qty"),
        reorder_point.alias("reorder_point"),
        F.lit("no supplier with a known price").alias("unplaced_reason"),
    )


def select_best_order_rules(options: DataFrame, costs: OrderCosts) -> DataFrame:
    """Add the `order_qty` and `reorder_point` that minimise `yearly_cost` per supplier option."""
    candidates = options.withColumn(
        "rule", F.explode(F.sequence(F.lit(0), F.lit(len(ORDER_RULES) - 1)))
    )
    best_rules = (
        with_rule_outcome(candidates, costs)
        .groupBy(*options.columns)
        .agg(F.min_by("rule", "yearly_cost").alias("rule"))
    )
    return with_rule_outcome(best_rules, costs).drop("rule")


def with_rule_outcome(options: DataFrame, costs: OrderCosts) -> DataFrame:
    """Evaluate `ORDER_RULES[rule]` for each supplier option.

    Adds the order quantity, reorder point, and expected yearly shortage, waste and cost.
    """
    cover_weeks, service_factor = (
        F.lit(list(values))[F.col("rule")] for values in zip(*ORDER_RULES)
    )
    mean, sd = F.col("mean"), F.col("sd")
    lead_weeks = F.col("lead_weeks")
    shelf_weeks = F.col("shelf_weeks")
    order_qty = F.col("order_qty")
    lead_sd = F.col("lead_sd")
    safety_stock = service_factor * lead_sd
    yearly_orders = mean * WEEKS_PER_YEAR / order_qty
    unsold_at_expiry = _expected_excess(
        order_qty + safety_stock - mean * shelf_weeks, sd * F.sqrt(shelf_weeks)
    )
    cost_in_units = (
        mean * WEEKS_PER_YEAR * (1 + F.greatest("return_rate", F.lit(0.0)))
        + (order_qty / 2 + safety_stock) * costs.holding_per_year
        + F.col("yearly_missed_units") * costs.per_missed_unit
        + F.col("yearly_wasted_units")
    )
    pack_count = F.ceil(
        F.greatest(mean * cover_weeks, "min_order_qty") / F.col("pack_size")
    )
    return (
        options.withColumn("order_qty", pack_count * F.col("pack_size"))
        .withColumn(
            "lead_sd",
            F.sqrt(lead_weeks * sd * sd + F.col("lead_variance") * mean * mean),
        )
        .withColumn("reorder_point", F.ceil(mean * lead_weeks + safety_stock))
        .withColumn(
            "yearly_missed_units",
            yearly_orders * _expected_excess(-safety_stock, lead_sd),
        )
        .withColumn("yearly_wasted_units", yearly_orders * unsold_at_expiry)
        .withColumn(
            "yearly_cost",
            cost_in_units * F.col("unit_price") + yearly_orders * F.col("order_cost"),
        )
        .drop("lead_sd")
    )


def _expected_excess(mean: Column, sd: Column) -> Column:
    """Return E[max(X, 0)], using a logistic approximation to a normally distributed X."""
    scale = sd * (math.sqrt(3) / math.pi)
    tail = scale * F.log1p(F.exp(-F.try_divide(F.abs(mean), scale)))
    return F.greatest(mean, F.lit(0.0)) + or_zero(tail)


def allocate_supplier_shares(rules: DataFrame, costs: OrderCosts) -> DataFrame:
    """Allocate each medicine's volume as `supplier_share`, keeping only positive shares.

    The shares minimise sum(share * yearly_cost) + penalty * sum(share^2). At the optimum, all
    selected suppliers have the same marginal cost: the minimum over k of the marginal cost of
    using the k cheapest suppliers.
    """
    medicine_window = Window.partitionBy("medicine_id")
    cost_window = medicine_window.orderBy("yearly_cost", "supplier_id")
    cost_rank = F.row_number().over(cost_window)
    if costs.dependence > 0:
        slope = F.first("yearly_cost").over(cost_window) * (2 * costs.dependence)
        marginal_cost = (slope + F.sum("yearly_cost").over(cost_window)) / cost_rank
        candidates = rules.withColumns({"slope": slope, "level": marginal_cost})
        share = (F.min("level").over(medicine_window) - F.col("yearly_cost")) / F.col(
            "slope"
        )
    else:
        candidates = rules
        share = (cost_rank == 1).cast("double")
    allocations = candidates.select(*rules.columns, share.alias("supplier_share"))
    return allocations.filter(F.col("supplier_share") > 0)


def _build_order_schedule(
    allocations: DataFrame, today: date, horizon_days: int
) -> DataFrame:
    medicine_window = Window.partitionBy("medicine_id")
    order_qty = F.col("order_qty")
    daily_units = F.col("mean") / 7
    # Generate enough orders for each supplier to cover the horizon alone; the date filter drops
    # the surplus.
    max_required_qty = (
        daily_units * horizon_days + F.col("reorder_point") - F.col("position")
    )
    order_indices = F.sequence(F.lit(0), F.floor(max_required_qty / order_qty))
    due_at_volume = (F.col("turn") + 0.5) * order_qty / F.col("supplier_share")
    sequence_window = medicine_window.orderBy(due_at_volume, "supplier_id")
    prior_supply = (
        F.col("position") + F.sum(order_qty).over(sequence_window) - order_qty
    )
    days_ahead = F.greatest(
        F.floor((prior_supply - F.col("reorder_point")) / daily_units), F.lit(0)
    )
    order_date = F.date_add(F.lit(today), F.col("days_ahead").cast("int"))
    lead_days = F.round(F.col("lead_weeks") * 7).cast("int")
    return (
        allocations.filter(max_required_qty >= 0)
        .withColumn("turn", F.explode(order_indices))
        .withColumn("days_ahead", days_ahead)
        .filter(F.col("days_ahead") < horizon_days)
        .select(
            "medicine_id",
            F.row_number()
            .over(medicine_window.orderBy("days_ahead", "turn", "supplier_id"))
            .alias("order_no"),
            "supplier_id",
            order_date.alias("order_date"),
            F.date_add(order_date, lead_days).alias("expected_delivery"),
            "order_qty",
            "unit_price",
            "supplier_share",
            "reorder_point",
            "yearly_cost",
            "yearly_missed_units",
            "yearly_wasted_units",
        )
    )
