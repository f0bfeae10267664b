"""Fact table of sale lines with their date, tax, cost and profit, for downstream aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import month_of
from rxledger.functions.joins import lookup_join
from rxledger.functions.money import (
    added_tax,
    cast_decimals_to_double,
    line_gross,
    net,
    or_zero,
)
from rxledger.operators.margins.fallback_costs import CostFallback, with_fallback_costs
from rxledger.operators.matching import get_purchased_batches, with_sale_date
from rxledger.operators.revenue.totals import get_max_gst_rates
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.store import Store, require_row_count
from rxledger.sources.tables import Tables

SALES_FACT = "sales_fact"


def sales_fact(tables: Tables, fallback: CostFallback | None = None) -> DataFrame:
    """Return the sales fact table, with exactly one row per sale line.

    Duplicate join keys resolve to the earliest date, the highest tax rate and the mean cost.
    Lines without a batch cost use `fallback`, if provided.
    """
    batch_costs = get_purchased_batches(tables.purchases).select(
        *BATCH_KEY, "unit_cost"
    )
    lines = lookup_join(
        with_sale_date(tables.lines, tables.sales), batch_costs, BATCH_KEY
    )
    lines = with_fallback_costs(lines, tables, fallback)
    tax = added_tax(line_gross(), or_zero("gst_percentage"))
    unit_profit = F.col("selling_price") - or_zero("unit_cost")
    return cast_decimals_to_double(
        lookup_join(lines, get_max_gst_rates(tables.medicines), ["medicine_id"]).select(
            "sale_item_id",
            "sale_id",
            "medicine_id",
            "sale_date",
            "sold_quantity",
            line_gross().alias("gross"),
            tax.alias("gst"),
            net(line_gross(), "discount_amount", tax).alias("net"),
            "unit_cost",
            (unit_profit * F.col("sold_quantity")).alias("profit"),
        )
    )


def build_sales_fact(
    tables: Tables, store: Store, fallback: CostFallback | None = None
) -> DataFrame:
    """Overwrite the stored fact table, partitioned by `sale_month`.

    The write is committed only if its row count matches the number of sale lines.
    """
    tables.checked("pharmacy_sale_item", "pharmacy_sale", "medicine", "purchase_stock")
    # Rebalancing keeps the file count per month low while splitting months too large for one task.
    rebalanced = (
        sales_fact(tables, fallback)
        .withColumn("sale_month", month_of("sale_date"))
        .hint("rebalance", "sale_month")
    )
    with store.commit() as commit:
        written = commit.replace(SALES_FACT, rebalanced, partition_by=["sale_month"])
        require_row_count(SALES_FACT, written, tables.lines.count())
    return written.drop("sale_month")
