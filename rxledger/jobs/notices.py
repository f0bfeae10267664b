"""Write supplier reorder messages to an outbox table for a separate mailer to send.

One supplier may cover much of the catalogue, so the message body does not list the medicines. They
go in an attachment: the rows of `NOTICE_LINES` with the same date and supplier.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import null_safe_join
from rxledger.operators.planning.reorder import (
    DEFAULT_REORDER_POLICY,
    ReorderPolicy,
    low_stock_alerts,
)
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables

OUTBOX = "outbox"
NOTICE_LINES = "notice_lines"

# Digest items are first concatenated in blocks of 2^12 consecutive medicine ids.
BLOCK_BITS = 12


def reorder_notices(
    tables: Tables,
    store: Store,
    today: date,
    policy: ReorderPolicy = DEFAULT_REORDER_POLICY,
) -> DataFrame:
    """Queue reorder messages for suppliers with none for `today`, and return today's `digest`."""
    lines = _find_low_stock(tables, today, policy).withColumn(
        "notice_date", F.lit(today)
    )
    is_today = F.col("notice_date") == F.lit(today)
    if OUTBOX in store:
        notified_suppliers = store.read(OUTBOX).filter(is_today).select("supplier_id")
        lines = null_safe_join(lines, notified_suppliers, ["supplier_id"], "left_anti")
    with store.commit() as commit:
        commit.append(OUTBOX, _build_messages(commit.append(NOTICE_LINES, lines)))
    return digest(store.read(NOTICE_LINES).filter(is_today))


def digest(lines: DataFrame) -> DataFrame:
    """Return one row per supplier, with `items` listing `medicine_id:shortfall` by ascending id."""
    item = F.concat_ws(":", "medicine_id", "shortfall")
    blocks = lines.groupBy(
        "supplier_id", F.shiftright("medicine_id", BLOCK_BITS).alias("block")
    )
    return (
        blocks.agg(
            F.count("*").alias("medicines"),
            F.sum("shortfall").alias("shortfall"),
            _concat_in_order(item, "medicine_id").alias("items"),
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("medicines").alias("medicine_count"),
            F.sum("shortfall").alias("total_shortfall"),
            _concat_in_order(F.col("items"), "block").alias("items"),
        )
    )


def _concat_in_order(text: Column, sort_key: str) -> Column:
    parts = F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))
    return F.array_join(parts["text"], ",")


def _find_low_stock(tables: Tables, today: date, policy: ReorderPolicy) -> DataFrame:
    """Return each low-stock medicine with its most recent supplier (null if unknown)."""
    days_ago = F.datediff(F.lit(today), "purchase_date")
    latest_suppliers = (
        tables.purchases.filter(F.col("purchase_date") < F.lit(today))
        .dropna(subset=["supplier_id"])
        .groupBy("medicine_id")
        .agg(
            F.min_by("supplier_id", F.struct(days_ago, "supplier_id")).alias(
                "supplier_id"
            )
        )
    )
    return (
        low_stock_alerts(tables, today, policy)
        .join(latest_suppliers, "medicine_id", "left")
        .select("supplier_id", "medicine_id", "shortfall")
    )


def _build_messages(lines: DataFrame) -> DataFrame:
    body_template = "We are low on %d of your medicines, by %d units in all. Please see the attached list."
    return lines.groupBy("notice_date", "supplier_id").agg(
        F.concat(F.lit("Reorder request of "), F.col("notice_date")).alias("subject"),
        F.format_string(body_template, F.count("*"), F.sum("shortfall")).alias("body"),
    )
