"""Test the standard reports against hand-calculated results for a small dataset."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rxledger import Tables
from rxledger.functions.dates import Period
from rxledger.jobs.export import standard_reports
from rxledger.operators.margins.fallback_costs import (
    latest_price,
    compute_margins_with_fallback,
    median_price,
)
from rxledger.operators.margins.profit import (
    discount_margin_flags,
    high_discount_impact,
    medicine_margins,
)
from rxledger.operators.quality.batches import (
    classify_unmatched_lines,
    unmatched_sale_items,
)
from rxledger.operators.quality.checks import (
    compute_control_totals,
    run_data_quality_checks,
)
from rxledger.operators.revenue.sellers import (
    top_medicines_by_quantity,
    top_medicines_by_revenue,
)
from rxledger.operators.revenue.totals import (
    monthly_revenue,
    revenue_by_customer_payment,
    revenue_cube,
)
from rxledger.operators.stock.expiry import (
    compute_expiry_sell_through,
    near_expiry_batches,
)
from rxledger.operators.stock.movement import stock_movement
from rxledger.operators.suppliers.performance import supplier_performance
from rxledger.sources.schemas import OPTIONAL_COLUMNS, SOURCE_TABLES
from tests.support import assert_same_rows, collect_rows

TODAY = date(2025, 3, 1)
FEBRUARY = Period(date(2025, 2, 1), date(2025, 2, 28))

SHOP = {
    "medicine": [(1, "A", 12), (2, "B", None), (3, "C", 5), (4, "D", 0)],
    "drug_supplier": [(1, "S1")],
    "purchase_stock": [
        (1, 1, 1, "X1", "2024-12-01", "2025-03-01", 10, 6),
        (2, 2, 1, "X2", "2025-01-10", "2025-04-30", 10, 15),
        (3, 1, 2, "X3", "2025-02-01", "2025-05-01", 5, 8),
    ],
    "pharmacy_sale": [
        (1, "2025-01-15 09:00", "Retail", "Cash"),
        (2, "2025-02-01 00:00", "Retail", "Card"),
        (3, "2025-02-28 10:00", "Corporate", "UPI"),
        (4, "2025-03-01 12:00", "Walk-in", "Cash"),
    ],
    "pharmacy_sale_item": [
        (1, 1, 1, "X1", 2, 10, 1),
        (2, 2, 2, "X2", 3, 20, None),
        (3, 3, 3, "X1", 4, 5, 2),
        (4, 3, 9, None, 1, 7, 0),
        (5, 4, 2, "X2", 1, 20, None),
    ],
}

EXPECTED_ORDERED_REPORTS = {
    "monthly_revenue": [
        (date(2025, 1, 1), 20, 1, 2.4, 21.4),
        (date(2025, 2, 1), 80, 2, 1, 79),
        (date(2025, 3, 1), 20, None, None, 20),
    ],
    "top_medicines_by_quantity": [(2, "B", 4), (3, "C", 4), (1, "A", 2)],
    "top_medicines_by_revenue": [(2, "B", 80), (1, "A", 21.4), (3, "C", 19)],
    "near_expiry_batches": [
        ("X1", 1, "A", date(2025, 3, 1), 10, 2, 8),
        ("X2", 2, "B", date(2025, 4, 30), 10, 4, 6),
    ],
    "supplier_performance": [
        (1, "S1", 20, 210, 2, 10.5, 1, "A", 10),
        (2, "UNKNOWN", 5, 40, 1, 8, 1, "A", 5),
    ],
    "medicine_margins": [(3, "C", 20, 4, 100), (1, "A", 8, 2, 40), (2, "B", 20, 4, 25)],
    "revenue_by_customer_payment": [("Retail", "Card", 60, None, 0, 60)],
    "stock_movement": [
        (1, "A", 8, 5, 0, 13),
        (2, "B", 10, 0, 3, 7),
        (3, "C", 0, 0, 0, 0),
        (4, "D", 0, 0, 0, 0),
    ],
    "high_discount_impact": [
        (3, "C", 20, 2, 10, 4, 20, 100),
        (1, "A", 20, 1, 5, 2, 8, 40),
        (2, "B", 80, 0, 0, 4, 20, 25),
        (9, "UNKNOWN", 7, 0, 0, 1, 7, 100),
    ],
}


@pytest.fixture(scope="module")
def shop_with(make_tables):
    """Return a factory that builds the SHOP tables with extra rows appended."""
    return lambda **extra: make_tables(
        **{name: SHOP[name] + extra.get(name, []) for name in SHOP}
    )


@pytest.fixture(scope="module")
def reports(shop_with):
    """Build the standard reports from tables with all optional columns dropped."""
    tables = shop_with().checked(*SOURCE_TABLES)
    required_only = {
        name: df.drop(*OPTIONAL_COLUMNS.get(name, ())) for name, df in tables.items()
    }
    return standard_reports(Tables.from_frames(**required_only), FEBRUARY, TODAY)


@pytest.mark.parametrize("name", EXPECTED_ORDERED_REPORTS)
def test_report_returns_expected_rows_in_order(reports, name):
    assert collect_rows(reports[name]) == EXPECTED_ORDERED_REPORTS[name]


def test_wrong_medicine_batch_and_null_batch_are_unmatched(reports):
    assert sorted(row[0] for row in collect_rows(reports["unmatched_sale_items"])) == [
        3,
        4,
    ]


def test_null_purchase_id_marks_sale_items_as_unmatched(shop_with):
    tables = shop_with(purchase_stock=[(None, 1, 1, "X1")] * 2)
    assert sorted(row[0] for row in collect_rows(unmatched_sale_items(tables))) == [
        1,
        1,
        3,
        4,
    ]


def test_discount_with_null_price_reduces_monthly_but_not_medicine_revenue(shop_with):
    tables = shop_with(pharmacy_sale_item=[(6, 1, 1, "X1", 1, None, 3)])
    assert monthly_revenue(tables).first().net_revenue == 18.4
    assert (1, "A", 21.4) in collect_rows(top_medicines_by_revenue(tables))


def test_inclusive_tax_is_reported_but_not_added_to_revenue(shop_with):
    tables = shop_with()
    january = Period(date(2025, 1, 1), date(2025, 1, 31))
    expected = pytest.approx((20, 1, 20 * 12 / 112, 19))
    assert monthly_revenue(tables, tax_inclusive=True).first()[1:] == expected
    assert (
        revenue_by_customer_payment(tables, january, tax_inclusive=True).first()[2:]
        == expected
    )
    assert (1, "A", 19) in collect_rows(
        top_medicines_by_revenue(tables, tax_inclusive=True)
    )


def test_duplicate_purchase_batch_doubles_matched_sales(shop_with):
    tables = shop_with(purchase_stock=[(4, *SHOP["purchase_stock"][0][1:])])
    assert near_expiry_batches(tables, TODAY).first()[4:] == (10, 4, 6)
    assert (1, "A", 16, 4, 40) in collect_rows(medicine_margins(tables))


def test_top_medicines_sorts_null_totals_first(shop_with):
    tables = shop_with(pharmacy_sale_item=[(6, 1, 4, "X1", None, 5, 0)])
    assert collect_rows(top_medicines_by_quantity(tables, count=2)) == [
        (4, "D", None),
        (2, "B", 4),
    ]


def test_mean_price_is_unweighted_and_null_supplier_has_no_top_medicine(shop_with):
    extra_purchases = [
        (4, 3, 2, "X4", None, None, 95, 2),
        (5, 1, None, "X5", None, None, 5, 8),
    ]
    rows = collect_rows(supplier_performance(shop_with(purchase_stock=extra_purchases)))
    assert rows[0] == (2, "UNKNOWN", 100, 230, 2, 5, 3, "C", 95)
    assert rows[2] == (None, "UNKNOWN", 5, 40, 1, 8, None, "UNKNOWN", None)


def test_period_accepts_end_of_day_timestamp(shop_with):
    full_month = Period(date(2025, 2, 1), datetime(2025, 2, 28, 23, 59, 59))
    assert (3, "C", 0, 0, 4, -4) in collect_rows(
        stock_movement(shop_with(), full_month)
    )


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="starts .* after it ends"):
        Period(datetime(2025, 2, 1, 9), date(2025, 2, 1))


def test_expiry_window_starts_on_current_date_by_default(make_tables):
    days_to_expiry = {"past": -5, "soon": 30, "late": 90}
    purchases = [
        (1, 1, 1, batch, None, date.today() + timedelta(days), 5)
        for batch, days in days_to_expiry.items()
    ]
    report = near_expiry_batches(make_tables(purchase_stock=purchases))
    assert [row.batch_no for row in report.collect()] == ["soon"]


def test_quality_checks_count_violations_per_rule(shop_with):
    assert {row.cnt for row in run_data_quality_checks(shop_with()).collect()} == {0}
    tables = shop_with(
        medicine=[(None, "E")],
        drug_supplier=[(None, "S2")],
        purchase_stock=[{"purchase_quantity": -1}],
        pharmacy_sale_item=[{"sold_quantity": -1}],
    )
    assert [row.cnt for row in run_data_quality_checks(tables).collect()] == [
        1,
        1,
        1,
        1,
    ]
    assert collect_rows(compute_control_totals(tables)) == [(10, 4)]


def test_unmatched_lines_are_classified_by_first_applicable_cause(make_tables):
    causes = {
        (None, "AB-1"): "no_medicine_id",
        (3, "AB-1"): "never_purchased",
        (1, "--"): "no_batch_no",
        (1, "ab 1"): "mistyped_batch",
        (1, "CD-2"): "other_medicine",
        (1, "EF-3"): "unknown_batch",
    }
    tables = make_tables(
        purchase_stock=[(1, 1, 1, "AB-1"), (2, 2, 1, "CD-2"), (3, None, 1, "EF-3")],
        pharmacy_sale_item=[(1, 1, *key, 2, 5) for key in [*causes, (1, "AB-1")]],
    )
    expected = [
        (medicine, cause, 1, 2, 10.0) for (medicine, _), cause in causes.items()
    ]
    assert_same_rows(collect_rows(classify_unmatched_lines(tables)), expected)


def test_equal_discount_rates_tie_and_thresholds_are_exact(make_tables):
    amounts = [(0.4, 0.1), (1.2, 0.3), (2.8, 0.7), (2, 0.11)]
    tables = make_tables(
        pharmacy_sale_item=[(1, 1, n, "X", 1, *pair) for n, pair in enumerate(amounts)],
        purchase_stock=[
            (n, n, 1, "X", None, None, 1, cost)
            for n, cost in enumerate([0.28, 0.85, 1.96, 2])
        ],
    )
    assert [row.medicine_id for row in high_discount_impact(tables).collect()] == [
        0,
        1,
        2,
        3,
    ]
    assert [row.medicine_id for row in discount_margin_flags(tables).collect()] == [1]


def test_maximum_amounts_do_not_overflow(make_tables):
    price, units = 9_999_999_999.99, 2**31 - 1
    tables = make_tables(
        medicine=[(1, "A", 999.99), (1, "A", -100)],
        pharmacy_sale=[(1, "2025-01-01")] * 2,
        pharmacy_sale_item=[(1, 1, 1, "X", units, price, price)] * 3,
    )
    assert monthly_revenue(tables).first().gross_revenue == pytest.approx(
        12 * price * units
    )
    included_gst = 6 * price * units * 999.99 / 1099.99
    assert monthly_revenue(
        tables, tax_inclusive=True
    ).first().total_gst == pytest.approx(included_gst)
    assert medicine_margins(tables).first().total_units_sold == 6 * units


@pytest.mark.parametrize(
    ("fallback", "cost"), [(latest_price, 4), (median_price, 4.505)]
)
def test_fallback_costs_use_purchases_as_of_sale_date(make_tables, fallback, cost):
    price_history = [
        (1, "2024-02-29", 900),
        (2, "2024-03-01", 1),
        (3, "2024-09-09", 70),
        (4, "2025-03-01", 5.01),
        (5, "2025-03-01", 4),
        (6, "2025-03-02", 900),
    ]
    tables = make_tables(
        medicine=[(1, "A")],
        purchase_stock=[
            (purchase_id, 1, 1, "X", day, None, 1, price)
            for purchase_id, day, price in price_history
        ],
        pharmacy_sale=[(1, "2025-03-01 18:00")],
        pharmacy_sale_item=[(1, 1, 1, "lost", 2, 10), (2, 404, 1, "lost", 1, 10)],
    )
    profit = 30 - 2.0 * cost
    expected = [(1, "A", profit, 3, 100 * profit / 30, 2, 1)]
    assert_same_rows(
        collect_rows(compute_margins_with_fallback(tables, fallback)), expected
    )


def test_sell_through_allocates_earliest_expiry_first_and_excludes_expired_units(
    make_tables,
):
    days_and_units = {
        "a": (9, 6),
        "b": (9, 6),
        "c": (9, 6),
        "d": (14, 3),
        "e": (19, 20),
    }
    tables = make_tables(
        purchase_stock=[
            (1, 1, 1, batch, None, TODAY + timedelta(days), units)
            for batch, (days, units) in days_and_units.items()
        ],
        pharmacy_sale=[(1, "2025-01-01")],
        pharmacy_sale_item=[(1, 1, 1, "gone", 364)],
    )
    projected_sold = dict(
        collect_rows(
            compute_expiry_sell_through(tables, TODAY).select(
                "batch_no", "projected_sold"
            )
        )
    )
    assert projected_sold == {"a": 6, "b": 4, "c": 0, "d": 3, "e": 7}


def test_revenue_totals_reconcile_across_reports(messy):
    def sum_net_revenue(df):
        return df.agg(F.sum("net_revenue")).first()[0]

    monthly_df = monthly_revenue(messy)
    rollup_totals = (
        revenue_cube(messy).groupBy("rolled_up").sum("net_revenue").collect()
    )
    assert [amount for _, amount in rollup_totals] == pytest.approx(
        [sum_net_revenue(monthly_df)] * 8
    )
    all_time_df = revenue_by_customer_payment(
        messy, Period(date(2000, 1, 1), date(2100, 1, 1))
    )
    assert sum_net_revenue(all_time_df) == pytest.approx(
        sum_net_revenue(monthly_df.dropna(subset=["month_start"]))
    )
