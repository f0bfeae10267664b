"""Tests that sketch-based estimates stay within their stated error bounds."""

from collections import defaultdict

import pytest

from rxledger.definitions import load_definition
from rxledger.plans.customers import approx_monthly_buyers
from rxledger.plans.quality import approx_column_profile
from rxledger.plans.suppliers import approx_recent_median_cost
from rxledger.sources.schemas import SCHEMAS, SOURCE_TABLES
from tests.dates import TODAY
from tests.support import connect_duckdb, collect_rows, get_sample_folder, query_rows


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, messy_folder, empty_folder) -> str:
    folders = {
        "sample": get_sample_folder("sf0.01"),
        "messy": messy_folder,
        "empty": empty_folder,
    }
    return folders[request.param]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_column_profile_covers_every_column(spark, folder):
    profile = {
        row[:2]: row[2:] for row in collect_rows(approx_column_profile(spark, folder))
    }
    columns = {
        (table, name) for table in SOURCE_TABLES for name in SCHEMAS[table].names
    }
    assert set(profile) == columns
    with connect_duckdb(folder) as connection:
        for (table, name), stats in profile.items():
            [(row_count, non_null_count, distinct_count)] = connection.sql(
                f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM {table}"
            ).fetchall()
            assert stats == (
                row_count,
                row_count - non_null_count,
                approx_count(distinct_count),
            )


def test_monthly_and_overall_distinct_buyer_counts_are_within_tolerance(spark, folder):
    expected = {
        row[:2]: approx_count(row[2])
        for row in query_rows(folder, load_definition("monthly_buyers"))
    }
    assert {
        row[:2]: row[2] for row in collect_rows(approx_monthly_buyers(spark, folder))
    } == expected


def test_approx_median_cost_is_within_rank_tolerance(spark, folder):
    query = """SELECT medicine_id, purchase_price::DOUBLE FROM purchase_stock
                WHERE DATE '2025-12-01' - purchase_date BETWEEN 1 AND 365
                  AND medicine_id IS NOT NULL AND purchase_price IS NOT NULL"""
    prices_by_medicine = defaultdict(list)
    for medicine, price in query_rows(folder, query):
        prices_by_medicine[medicine].append(price)
    estimates = collect_rows(approx_recent_median_cost(spark, folder, TODAY))
    for medicine, count, min_price, median, max_price in estimates:
        prices = prices_by_medicine.pop(medicine)
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        assert sum(price <= median for price in prices) >= 0.49 * count
        assert sum(price >= median for price in prices) >= 0.49 * count
    assert not prices_by_medicine
