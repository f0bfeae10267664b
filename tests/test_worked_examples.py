"""Test the derived reports against hand-calculated results on small datasets."""

import math
from datetime import date, timedelta

import pytest

from tests.builders import write_tables
from tests.dates import TODAY
from tests.support import assert_same_rows, collect_rows, run_plan


def days_from_today(offset: int) -> date:
    return TODAY + timedelta(offset)


# Medicine A sold 91 units in the past year (0.25 per day), including 9 during a four-day offer.
SHOP_TABLES = {
    "medicine": [(1, "A", 10), (2, "B", 0), (3, "C", 0)],
    "drug_supplier": [(1, "Zed"), (1, "Abe")],
    "purchase_stock": [
        (1, 1, 1, "A1", days_from_today(-200), days_from_today(39), 111, 6),
        (2, 2, 2, "B1", days_from_today(-200), days_from_today(9), 10, 15),
        (3, 1, 2, "A2", days_from_today(-50), days_from_today(300), 10, 5),
        (4, 3, 1, "C1", days_from_today(-200), days_from_today(-1), 67, 2),
    ],
    "purchase_order": [
        (1, 1, 1, None, days_from_today(-201), 111, 1, 0),
        (2, 2, 2, None, days_from_today(-200), 10, 2, 5),
    ],
    "medicine_offer": [(1, 1, days_from_today(-11), days_from_today(-8), 200)],
    "pharmacy_sale": [(1, days_from_today(-100)), (2, days_from_today(-10))],
    "pharmacy_sale_item": [
        (1, 1, 1, "A1", 82, 10, 0),
        (2, 2, 1, "A1", 9, 10, 41),
        (3, 2, 2, "B1", 4, 20, 40),
    ],
}

EXPECTED_SHOP_REPORTS = {
    # Net revenue: A = 910 - 41 + 91, B = 80 - 40.
    "revenue_concentration": [
        (1, 1, "A", 960.0, 96.0, 96.0),
        (2, 2, "B", 40.0, 4.0, 100.0),
    ],
    "expiry_risk_summary": [(2, 26, 20 * 6 + 6 * 15.0)],
    "supplier_concentration": [
        (1, 800.0, 2, 1, 80.0, 80.0),
        (2, 200.0, 2, 2, 20.0, 100.0),
    ],
    "markdown_candidates": [
        (1, "A1", days_from_today(39), 39, 20, 40.0, 1),
        (2, "B1", days_from_today(9), 9, 6, 25.0, 2),
    ],
    "sales_below_cost": [(1, 1, 1, 9, 54 - 49.0), (2, 1, 1, 4, 60 - 40.0)],
    # Projected sales before expiry: 10 of 20 units in 40 days for A1, under 1 in 10 days for B1.
    "supplier_returns": [
        (1, 1, "A1", days_from_today(39), 10, 60.0),
        (2, 2, "B1", days_from_today(9), 6, 90.0),
    ],
    "stock_valuation": [
        (1, "short", 1, 20, 120.0),
        (1, "long", 1, 10, 50.0),
        (2, "short", 1, 6, 90.0),
        (3, "expired", 1, 67, 134.0),
    ],
    "slow_moving_stock": [(2, 6, 90.0, 4, 546.0, 4)],
    # The "200%" offer sold 8 units above the baseline of 1: 4% uplift per discount point.
    "batch_markdown_prices": [
        (1, "A1", days_from_today(39), 20, 10.0, 0.04, 25, 10, 7.5, 0.0),
        (2, "B1", days_from_today(9), 6, 40 / 364, 0.04, 50, 20, 10.0, 6 - 120 / 364),
    ],
    # Supplier 2 has returns, but supplier 1 alone accounts for 80% of the value.
    "supplier_negotiation_shortlist": [
        (1, "Abe", 1, 800.0, 80.0, 0.0, 0.0, True, False, 111.0, 1)
    ],
}

# Over 70 weeks, "steady" sold 3 units per week, while "rising" grew linearly from 1 to 70.
WEEKLY_SALES_TABLES = {
    "medicine": [(1, "steady"), (2, "rising")],
    "purchase_stock": [
        (1, 1, 1, "B", days_from_today(-500), None, 207),
        (2, 1, 1, "B", days_from_today(-3), None, 9),
        (3, 2, 1, "B", days_from_today(-500), None, 2485 + 150),
    ],
    "pharmacy_sale": [(n, days_from_today(-7 * n)) for n in range(1, 71)],
    "pharmacy_sale_item": [
        (1, n, medicine_id, "B", units, 1)
        for n in range(1, 71)
        for medicine_id, units in [(1, 3), (2, 71 - n)]
    ],
}
RISING_DEMAND_STDDEV = math.sqrt(52 * 53 / 12)

EXPECTED_WEEKLY_REPORTS = {
    # No alert for "rising", as its stock exceeds its reorder point:
    # ceil(2 * 44.5 + 1.65 * sqrt(2) * RISING_DEMAND_STDDEV) = 125.
    "low_stock_alerts": [(1, 6, 6, 0)],
    "stockout_spells": [(1, days_from_today(-14), days_from_today(-4), 11, -3, False)],
    "abc_xyz_classes": [
        (1, 156.0, 0.0, "B", "X"),
        (2, 2314.0, RISING_DEMAND_STDDEV / 44.5, "A", "X"),
    ],
    "demand_forecast": [
        *(
            (1, days_from_today(7 * n), 3.0, shortfall)
            for n, shortfall in enumerate([0.0, 0.0, 3.0, 6.0])
        ),
        *(
            (2, days_from_today(7 * n), 71.0 + n, shortfall)
            for n, shortfall in enumerate([0.0, 0.0, 66.0, 140.0])
        ),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    def run_report(plan: str, tables: dict, **options: object):
        data_dir = write_tables(tmp_path_factory.mktemp("shop"), **tables)
        return run_plan(plan, spark, data_dir, **options)

    return run_report


@pytest.mark.parametrize("plan", EXPECTED_SHOP_REPORTS)
def test_shop_report_matches_expected_rows(report, plan):
    assert_same_rows(
        collect_rows(report(plan, SHOP_TABLES)), EXPECTED_SHOP_REPORTS[plan]
    )


@pytest.mark.parametrize("plan", EXPECTED_WEEKLY_REPORTS)
def test_weekly_report_matches_expected_rows(report, plan):
    assert_same_rows(
        collect_rows(report(plan, WEEKLY_SALES_TABLES)), EXPECTED_WEEKLY_REPORTS[plan]
    )


def test_smoothed_forecast_selects_max_alpha_for_rising_demand(report):
    steady, rising = sorted(
        collect_rows(report("demand_forecast_smoothed", WEEKLY_SALES_TABLES))
    )
    assert steady == pytest.approx((1, 0.1, 3, 0), abs=1e-6)
    assert rising[:3] == pytest.approx((2, 0.9, 70 - 0.1 / 0.9))


def test_backtest_reports_absolute_error_per_method_for_rising_demand(report):
    errors = {
        (row.method, row.abs_error)
        for row in report("forecast_backtest", WEEKLY_SALES_TABLES).collect()
    }
    assert errors == {("trend", 0), ("last", 1 + 2 + 3 + 4), ("mean", 4 * 25.5 + 10)}


def test_revenue_seasonality_excludes_first_and_last_month(report):
    monthly_revenue = {
        "2023-12": 999,
        "2024-01": 10,
        "2024-02": 50,
        "2025-01": 30,
        "2025-02": 999,
    }
    tables = {
        "medicine": [(1, "A", 0)],
        "pharmacy_sale": [
            (n, f"{month}-15") for n, month in enumerate(monthly_revenue)
        ],
        "pharmacy_sale_item": [
            (1, n, 1, "B", 1, revenue)
            for n, revenue in enumerate(monthly_revenue.values())
        ],
    }
    expected = [(1, 2, 20.0, 2 / 3, 2), (2, 1, 50.0, 5 / 3, 1)]
    assert_same_rows(collect_rows(report("revenue_seasonality", tables)), expected)


def test_association_rules_report_support_confidence_and_lift(report):
    baskets = [[1, 2]] * 5 + [[1]] * 5 + [[3]] * 10
    sale_items = [
        (1, sale_id, medicine_id)
        for sale_id, basket in enumerate(baskets)
        for medicine_id in basket
    ]
    assert_same_rows(
        collect_rows(report("association_rules", {"pharmacy_sale_item": sale_items})),
        [("1", 2, 5, 0.25, 0.5, 2.0), ("2", 1, 5, 0.25, 1.0, 2.0)],
    )


def test_refill_is_due_one_typical_interval_after_last_purchase(report):
    # Customer 8 has too few purchases to establish a refill interval, and customer 9 has lapsed.
    offsets_by_customer = {
        7: [-110, -85, -50, -20],
        8: [-80, -50, -20],
        9: [-60, -50, -40, -30],
    }
    sales = [
        (customer_id, days_from_today(offset))
        for customer_id, offsets in offsets_by_customer.items()
        for offset in offsets
    ]
    tables = {
        "pharmacy_sale": [
            (n, sale_date, None, None, customer_id)
            for n, (customer_id, sale_date) in enumerate(sales)
        ],
        "pharmacy_sale_item": [(n, n, 1) for n in range(len(sales))],
    }
    assert collect_rows(report("refills_due", tables)) == [
        (7, 1, 4, 30, days_from_today(-20), days_from_today(10))
    ]


def test_gst_by_rate_counts_each_sale_item_once(report):
    tables = {
        "medicine": [(1, "A", 5), (1, "A", 12)],
        "pharmacy_sale": [(1, "2025-01-31"), (1, "2025-02-01")],
        "pharmacy_sale_item": [
            (1, 1, 1, "B", 1, 100),
            (2, 1, 9, "B", 1, 50),
            (3, 7, 1, "B", 2, 5),
        ],
    }
    assert collect_rows(report("gst_by_rate", tables)) == [
        (date(2025, 1, 1), 12, 100, 12),
        (date(2025, 1, 1), None, 50, 0),
        (None, 12, 10, 1.2),
    ]


@pytest.mark.parametrize(
    ("fallback", "cost"), [(None, 0), ("latest", 9), ("median", 8)]
)
def test_all_profit_reports_use_same_fallback_cost(report, fallback, cost):
    tables = {
        "medicine": [(1, "A", 0)],
        "purchase_stock": [
            (n, 1, 1, "X", days_from_today(n - 90), None, 5, n) for n in (7, 9)
        ],
        "pharmacy_sale": [(1, days_from_today(-20)), (2, days_from_today(-10))],
        "pharmacy_sale_item": [
            (1, 1, 1, "unknown", 1, 10, 0),
            (2, 2, 1, "unknown", 1, 10, 2),
        ],
    }

    def collect_report(plan: str) -> list:
        return report(plan, tables, cost_fallback=fallback).collect()

    assert collect_report("high_discount_impact")[0].total_profit == 2 * (10 - cost)
    assert len(collect_report("discount_margin_flags")) == (cost > 7)
    assert collect_report("discount_uplift")[0].plain_profit == 10 - cost
    assert [row.profit for row in collect_report("build_sales_fact")] == [10 - cost] * 2
