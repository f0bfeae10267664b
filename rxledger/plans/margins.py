"""Margin and discount reports.

Sale lines without a batch price have zero cost unless `cost_fallback` is `latest` or `median`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.margins import offers, profit, uplift
from rxledger.operators.margins.fallback_costs import (
    get_fallback,
    latest_price,
    compute_margins_with_fallback,
    median_price,
    compute_profit_with_fallback,
)
from rxledger.plans.defaults import resolve_date
from rxledger.sources.tables import Tables


def medicine_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, units sold and margin per medicine using batch costs."""
    return profit.medicine_margins(Tables.from_source(spark, data_dir))


def margins_latest_cost_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, filling missing batch prices with the last price paid before the sale."""
    return compute_margins_with_fallback(
        Tables.from_source(spark, data_dir), latest_price
    )


def margins_median_cost_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, filling missing batch prices with the preceding year's median price."""
    return compute_margins_with_fallback(
        Tables.from_source(spark, data_dir), median_price
    )


def high_discount_impact(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    cost_fallback: str | None = None,
) -> DataFrame:
    """Return the most heavily discounted medicines, with their profit and margin."""
    tables = Tables.from_source(spark, data_dir)
    profit_df = compute_profit_with_fallback(tables, get_fallback(cost_fallback))
    return profit.high_discount_impact(tables, count, profit_df)


def discount_margin_flags(
    spark: SparkSession,
    data_dir: str,
    min_discount_pct: float = 5.5,
    max_margin_pct: float = 30.0,
    cost_fallback: str | None = None,
) -> DataFrame:
    """Flag medicines with a high discount and a low margin."""
    tables = Tables.from_source(spark, data_dir)
    profit_df = compute_profit_with_fallback(tables, get_fallback(cost_fallback))
    return profit.discount_margin_flags(
        tables, min_discount_pct, max_margin_pct, profit_df
    )


def sales_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per medicine on lines sold below cost."""
    return profit.sales_below_cost(Tables.from_source(spark, data_dir))


def discount_uplift(
    spark: SparkSession,
    data_dir: str,
    offer_discount_pct: float = 5.0,
    cost_fallback: str | None = None,
) -> DataFrame:
    """Compare each medicine's units sold and profit in weeks with and without an offer."""
    tables = Tables.from_source(spark, data_dir)
    return uplift.discount_uplift(
        tables, offer_discount_pct, get_fallback(cost_fallback)
    )


def discount_offer_plan(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Recommend an offer for each medicine whose modelled discount response justifies one."""
    return offers.discount_offer_plan(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )
