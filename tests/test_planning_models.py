"""Tests for the learned demand forecast, discount offer plan and purchase order schedule."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger import Tables
from rxledger.definitions import load_definition
from rxledger.operators.margins.offers import discount_offer_plan
from rxledger.operators.planning.learned_forecast import (
    demand_forecast_learned,
    compute_forecast_errors,
)
from rxledger.operators.planning.order_optimization import (
    ORDER_RULES,
    DEFAULT_ORDER_COSTS,
    OrderCosts,
    select_best_order_rules,
    purchase_order_optimization,
    allocate_supplier_shares,
)
from rxledger.operators.planning.reorder import ReorderPolicy, compute_reorder_points
from tests.dates import TODAY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sample_folder,
    without_sales_from,
)

WEEKLY_SALES = [(week, TODAY - timedelta(weeks=week)) for week in range(1, 53)]


def test_learned_forecast_beats_yearly_mean_without_leakage(spark):
    folder = get_sample_folder("sf0.01")
    tables = Tables.from_folder(spark, folder)
    forecast = demand_forecast_learned(tables, TODAY)
    reference_query = f"""
        SELECT medicine_id, week_start, mean AS baseline_qty,
               (SELECT coalesce(sum(sold), 0) FROM ({load_definition("movements")})
                WHERE medicine_id = selling.medicine_id
                  AND moved_at::DATE - week_start BETWEEN 0 AND 6)::BIGINT AS actual_qty
        FROM (SELECT *, DATE '{TODAY}' + unnest([0, 7, 14, 21]) AS week_start
              FROM ({load_definition("demand_and_stock")})) AS selling"""
    assert_matches_sql(forecast.drop("forecast_qty"), folder, reference_query)

    errors = compute_forecast_errors(forecast).first()
    assert errors.forecast_error < errors.baseline_error
    assert errors.forecast_units == pytest.approx(errors.actual_units, rel=0.25)
    history_only = demand_forecast_learned(without_sales_from(tables, TODAY), TODAY)
    assert_same_rows(
        collect_rows(history_only.drop("actual_qty")),
        collect_rows(forecast.drop("actual_qty")),
    )


def test_learned_forecast_is_robust_to_single_day_outlier(spark):
    tables = Tables.from_folder(spark, get_sample_folder("sf0.01"))
    skewed_datetime = F.expr(
        "if(sale_id % 3 = 0, TIMESTAMP_NTZ '2025-05-05', sale_datetime)"
    )
    tables = tables.replacing(
        pharmacy_sale=tables.sales.withColumn("sale_datetime", skewed_datetime)
    )
    errors = compute_forecast_errors(demand_forecast_learned(tables, TODAY)).first()
    assert errors.forecast_error < errors.baseline_error


def test_learned_forecast_falls_back_to_mean_with_short_history(make_tables):
    tables = make_tables(
        medicine=[(1, "A"), (2, "B")],
        pharmacy_sale=WEEKLY_SALES[:1],
        pharmacy_sale_item=[(1, 1, 1, "B", 104), (2, 1, 2, "B", -52)],
    )
    forecast = demand_forecast_learned(tables, TODAY).drop("week_start").distinct()
    assert sorted(collect_rows(forecast)) == [(1, 2, 2, 0), (2, 0, -1, 0)]


def test_learned_forecast_fits_trend_for_single_medicine(make_tables):
    tables = make_tables(
        medicine=[(1, "A")],
        pharmacy_sale=[(week, TODAY - timedelta(weeks=week)) for week in range(1, 111)],
        pharmacy_sale_item=[(1, week, 1, "B", 200 - week) for week in range(1, 111)],
    )
    forecast = demand_forecast_learned(tables, TODAY).orderBy("week_start").collect()
    assert [row.forecast_qty for row in forecast] == pytest.approx(
        [200, 201, 202, 203], abs=1
    )


def test_constant_demand_needs_no_safety_stock_with_custom_policy(make_tables):
    tables = make_tables(
        medicine=[(1, "A")],
        pharmacy_sale=WEEKLY_SALES,
        pharmacy_sale_item=[(1, week, 1, "B", 2**31 - 1) for week in range(1, 14)],
    )
    reorder_points = compute_reorder_points(
        tables, TODAY, ReorderPolicy(lead_days=21, history_weeks=13), None
    )
    assert collect_rows(reorder_points) == [(1, 2**31 - 1, 0, 0, 3 * (2**31 - 1))]


def test_offer_plan_recovers_synthetic_discount_responses_and_selects_actions(
    make_tables,
):
    # Per medicine: discount response, unit cost at a price of 100, days to expiry, discount rate.
    cases = {
        "volume_offer": (5.0, 60, 9000, 0.2),
        "end_discount": (0.5, 60, 9000, 0.2),
        "clearance_offer": (2.0, 80, 40, 0.2),
        "no_change": (0.0, 95, 9000, 0.0),
        "cost_unknown": (5.0, None, 9000, 0.2),
    }
    lines, purchases = [], []
    for medicine, (response, cost, expiry_days, offer_discount) in enumerate(
        cases.values()
    ):
        purchases.append(
            (1, medicine, 1, "B", None, TODAY + timedelta(expiry_days), 2_000_000, cost)
        )
        for week, day in WEEKLY_SALES:
            discount = offer_discount * (week % 4 == 0)
            seasonal_demand = 10_000 + 1000 * day.month
            units = round(seasonal_demand * math.exp(response * discount))
            lines.append((1, week, medicine, "B", units, 100, 100 * units * discount))
    tables = make_tables(
        medicine=list(enumerate(cases)),
        purchase_stock=purchases,
        pharmacy_sale=WEEKLY_SALES,
        pharmacy_sale_item=lines,
    )

    plan = {row.name: row for row in discount_offer_plan(tables, TODAY).collect()}
    assert {name: row.action for name, row in plan.items()} == {
        name: name for name in cases
    }
    for name in ("volume_offer", "end_discount", "clearance_offer"):
        assert plan[name].discount_response == pytest.approx(cases[name][0], abs=0.01)
    # Profit, exp(5 * discount) * (0.4 - discount), peaks at a discount of 0.2.
    offer = plan["volume_offer"]
    assert (offer.offer_discount_pct, offer.offer_start) == (20, TODAY)
    assert offer.offer_end == TODAY + timedelta(27) and offer.offer_gain > 0
    assert (
        plan["end_discount"].blanket_loss > 0 and plan["end_discount"].offer_end is None
    )


def test_clearance_offer_ends_when_stock_expires(make_tables):
    # 70 units a week at full price, and twice as many at 20% off.
    lines = [(1, n, 1, "B", 70, 100, 0) for n in range(1, 53) if n % 4]
    lines += [(1, n, 1, "B", 140, 100, 2800) for n in range(4, 53, 4)]
    tables = make_tables(
        medicine=[(1, "A")],
        purchase_stock=[(1, 1, 1, "B", None, TODAY + timedelta(1), 9000, 80)],
        pharmacy_sale=WEEKLY_SALES,
        pharmacy_sale_item=lines,
    )
    [offer] = discount_offer_plan(tables, TODAY).collect()
    assert (offer.action, offer.offer_end) == ("clearance_offer", TODAY + timedelta(1))
    # Two days at 25% off sell 20 * 2 ** 1.25 units for 75 each, instead of 20 for 100.
    assert offer.extra_units == pytest.approx(27.6, rel=0.1)
    assert offer.offer_gain == pytest.approx(1568, rel=0.1)


def expected_excess(mean: float, sd: float) -> float:
    """Approximate E[max(X, 0)] for a logistic X by numerical integration over its quantiles."""
    probs = (np.arange(200_000) + 0.5) / 200_000
    return np.maximum(
        mean + sd * math.sqrt(3) / math.pi * np.log(probs / (1 - probs)), 0
    ).mean()


@pytest.mark.parametrize(
    ("price", "shelf_weeks"), [(5.0, 80.0), (5.0, 6.0), (900.0, 80.0)]
)
def test_selected_order_rule_minimizes_yearly_cost(spark, price, shelf_weeks):
    mean = 10.0
    sd = 6.0
    lead_sd = math.sqrt(2 * 36 + 0.25 * 100)
    terms = {"mean": mean, "sd": sd, "unit_price": price, "shelf_weeks": shelf_weeks}
    terms |= {"lead_weeks": 2.0, "lead_variance": 0.25, "return_rate": 0.01}
    terms |= {"order_cost": 100.0, "min_order_qty": 1, "pack_size": 1}
    option_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in terms.items()}
    )

    def compute_yearly_cost(qty: float, safety_stock: float) -> float:
        lost_units = expected_excess(-safety_stock, lead_sd)
        lost_units += expected_excess(
            qty + safety_stock - mean * shelf_weeks, sd * math.sqrt(shelf_weeks)
        )
        return price * (520 * 1.01 + 0.2 * (qty / 2 + safety_stock)) + 520 / qty * (
            100 + price * lost_units
        )

    cost, qty = min(
        (compute_yearly_cost(mean * cover, z * lead_sd), mean * cover)
        for cover, z in ORDER_RULES
    )
    best_rule = select_best_order_rules(option_df, DEFAULT_ORDER_COSTS).first()
    assert (best_rule.yearly_cost, best_rule.order_qty) == (
        pytest.approx(cost, rel=1e-4),
        qty,
    )


@pytest.mark.parametrize("dependence", [0.0, 0.05, 1.0])
def test_supplier_allocation_minimizes_cost(spark, dependence):
    costs = np.array([100.0, 104.0, 120.0])
    rules = spark.range(1).select(
        F.lit(1).alias("medicine_id"),
        F.posexplode(F.lit(costs.tolist())).alias("supplier_id", "yearly_cost"),
    )
    shares = np.zeros(3)
    for row in allocate_supplier_shares(
        rules, OrderCosts(dependence=dependence)
    ).collect():
        shares[row.supplier_id] = row.supplier_share

    def objective(split: np.ndarray) -> float:
        return split @ costs + dependence * costs.min() * (split @ split)

    grid = [
        np.array([a, b, 100 - a - b]) / 100 for a, b in product(range(101), repeat=2)
    ]
    assert shares.sum() == pytest.approx(1)
    assert (
        objective(shares)
        <= min(objective(split) for split in grid if split.min() >= 0) + 1e-9
    )


def test_schedule_covers_constant_demand_from_two_cheapest_suppliers(make_tables):
    delivery_date = TODAY - timedelta(400)
    expiry_date = TODAY + timedelta(300)
    units_and_prices = {1: (52 * 70, 100), 2: (100, 102), 3: (100, 150)}
    expired_batch = (4, 1, None, "old", delivery_date, TODAY - timedelta(1), 5000, 100)
    tables = make_tables(
        medicine=[(1, "A")],
        purchase_stock=[
            *(
                (n, 1, n, "B", delivery_date, expiry_date, *terms)
                for n, terms in units_and_prices.items()
            ),
            expired_batch,
        ],
        purchase_order=[(1, 1, 1, delivery_date - timedelta(7), None, 1, 1)],
        pharmacy_sale=WEEKLY_SALES,
        pharmacy_sale_item=[(1, week, 1, "B", 70) for week, _ in WEEKLY_SALES],
    )
    orders = purchase_order_optimization(tables, TODAY).orderBy("order_no").collect()
    lead_days = {
        row.supplier_id: (row.expected_delivery - row.order_date).days for row in orders
    }
    assert lead_days == {1: 7, 2: 14}
    assert [row.order_date for row in orders] == sorted(
        row.order_date for row in orders
    )
    cheapest_supplier_qty = sum(row.order_qty for row in orders if row.supplier_id == 1)
    assert 0.5 < cheapest_supplier_qty / sum(row.order_qty for row in orders) < 0.7
    for day in range(91):
        received_qtys = [
            row.order_qty
            for row in orders
            if (row.expected_delivery - TODAY).days <= day
        ]
        assert 0 <= 200 + sum(received_qtys) - 10 * (day + 1) <= 200


def build_constant_demand_tables(*purchases: tuple, **other_tables: list) -> dict:
    return {
        "medicine": [(1, "A")],
        "purchase_stock": purchases,
        "pharmacy_sale": WEEKLY_SALES,
        "pharmacy_sale_item": [(1, week, 1, "B", 70) for week, _ in WEEKLY_SALES],
        **other_tables,
    }


@pytest.mark.parametrize(("expires_in", "ordered_in"), [(1, 0), (29, 9)])
def test_stock_covers_demand_only_until_it_expires(make_tables, expires_in, ordered_in):
    batch = (
        1,
        1,
        1,
        "B",
        "2024-01-01",
        TODAY + timedelta(expires_in),
        52 * 70 + 5000,
        100,
    )
    tables = make_tables(
        **build_constant_demand_tables(batch, supplier_terms=[(1, 0, 500, 48, 3)])
    )
    first_order = purchase_order_optimization(tables, TODAY).orderBy("order_no").first()
    assert first_order.order_date == TODAY + timedelta(ordered_in)
    assert (first_order.expected_delivery, first_order.order_qty) == (
        first_order.order_date + timedelta(21),
        528,
    )


def test_medicine_without_supplier_has_unplaced_reason(make_tables):
    [row] = purchase_order_optimization(
        make_tables(**build_constant_demand_tables()), TODAY
    ).collect()
    assert (row.supplier_id, row.order_date, row.order_qty) == (None, TODAY, 420)
    assert "no supplier" in row.unplaced_reason


@pytest.mark.parametrize(
    "model", [demand_forecast_learned, discount_offer_plan, purchase_order_optimization]
)
def test_models_return_finite_values_on_dirty_input_and_no_rows_on_empty_input(
    messy, make_tables, model
):
    values = [
        x
        for row in collect_rows(model(messy, TODAY))
        for x in row
        if isinstance(x, float)
    ]
    assert values and all(map(math.isfinite, values))
    assert model(make_tables(), TODAY).isEmpty()
