"""Clean the five source tables and quarantine the rejected rows.

Each row gets the first `outcome` that applies:

- `no_id`: its id is null.
- `superseded`: a duplicate id. Deduplication keeps the most recently loaded row, breaking ties by
  the highest values in column order.
- `negative_quantity`: its purchased or sold quantity is negative.
- `orphan`: a sale line whose bill or medicine is unknown.
- `repaired`: a sale line whose batch number, once normalised, matches exactly one valid batch.
- `unmatched`: a sale line with no matching valid purchase.
- `kept`: any other row.

Rows with the last three outcomes are published.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import (
    count_by_keys,
    null_safe_join,
    lookup_join,
    measured,
    union_by_name,
)
from rxledger.functions.ranking import top_per_group
from rxledger.operators.quality.batches import normalise_batch_no
from rxledger.session import run_in_parallel, materialize
from rxledger.sources.schemas import BATCH_KEY, SCHEMAS, SOURCE_TABLES
from rxledger.sources.store import Commit, Store, require_row_count
from rxledger.sources.tables import Tables

PUBLISHED_OUTCOMES = ("kept", "repaired", "unmatched")

_SALE_ITEM_TABLE = "pharmacy_sale_item"
_QUANTITY_COLUMNS = {
    "purchase_stock": "purchase_quantity",
    _SALE_ITEM_TABLE: "sold_quantity",
}


def quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table for rows rejected from `table_name`."""
    return f"quarantine/{table_name}"


def clean_source_tables(tables: Tables, store: Store) -> DataFrame:
    """Atomically replace the clean and quarantine tables in `store`.

    `Tables.from_store` reads the result like any other source. Both kinds of table include the
    `outcome`, and repaired lines keep their `original_batch_no`. Nothing is published unless the
    input and output row counts reconcile. Returns the stored id, outcome, quantity and batch number
    of every row.
    """
    tables.checked(*SOURCE_TABLES)
    validation_tasks = (
        partial(_validate_table, tables, name) for name in SOURCE_TABLES
    )
    validated = dict(
        zip(SOURCE_TABLES, run_in_parallel(store.spark, *validation_tasks))
    )
    validated[_SALE_ITEM_TABLE] = _validate_line_references(
        validated[_SALE_ITEM_TABLE], validated["purchase_stock"], tables
    )
    with store.commit() as commit:
        write_tasks = (
            partial(_write, commit, name, validated[name], tables[name])
            for name in validated
        )
        written = run_in_parallel(store.spark, *write_tasks)
    return union_by_name(written).select(
        "table_name", "row_id", "outcome", "quantity", "batch_no"
    )


def _validate_table(tables: Tables, name: str) -> DataFrame:
    """Add an `outcome` to each row based on the single-table checks."""
    key = SCHEMAS[name].names[0]
    declared_cols = tables[name].columns
    # A unique row id breaks ties between exact duplicates, so that only one is kept.
    df = materialize(
        tables.as_stored(name).withColumn("_row", F.monotonically_increasing_id())
    )
    duplicate_keys = measured(count_by_keys(df, key).filter("copies > 1").select(key))
    sort_cols = [
        column
        for column in ("loaded_at", *SCHEMAS[name].names)
        if column in declared_cols
    ]
    order_by = [*map(F.desc_nulls_last, sort_cols), "_row"]
    duplicates = lookup_join(df, duplicate_keys, [key], "left_semi")
    latest_rows = top_per_group(duplicates, [key], order_by, 1, "_place").select(
        key, "_row"
    )
    outcome = (
        F.when(F.col(key).isNull(), "no_id")
        .when(F.col("_row") != F.col("_winner"), "superseded")
        .when(_quantity(name) < 0, "negative_quantity")
        .otherwise("kept")
    )
    joined = lookup_join(df, measured(latest_rows.toDF(key, "_winner")), [key])
    return joined.withColumn("outcome", outcome).drop("_row", "_winner")


def _validate_line_references(
    lines: DataFrame, purchases: DataFrame, tables: Tables
) -> DataFrame:
    """Update the outcome of `kept` lines by checking their bill, medicine and batch references.

    Lines that match no purchased batch of a catalogued medicine are found using only key columns.
    Full rows are then shuffled once on `sale_id`, and again only if the bill has an unmatched line.
    """
    listed = tables.medicines.select(
        "medicine_id", F.lit(True).alias("is_listed")
    ).distinct()
    purchased_keys = purchases.filter("outcome = 'kept'").select(*BATCH_KEY)
    purchased_keys = materialize(
        lookup_join(purchased_keys, listed, ["medicine_id"], "left_semi").distinct()
    )
    sold_keys = tables.lines.select("sale_id", *BATCH_KEY).dropna(subset=["sale_id"])
    unmatched_lines = materialize(
        lookup_join(sold_keys, purchased_keys, BATCH_KEY, "left_anti")
    )

    flagged_lines = materialize(
        lookup_join(
            lines,
            _flag_bills_with_unmatched_lines(tables.sales, unmatched_lines),
            ["sale_id"],
        )
    )
    has_unmatched = F.col("_has_stray").eqNullSafe(True)
    resolved_keys = _resolve_batch_keys(unmatched_lines, purchased_keys, listed)
    resolved_lines = materialize(
        null_safe_join(
            flagged_lines.filter(has_unmatched), resolved_keys, BATCH_KEY, "left"
        )
    )
    outcome = (
        F.when(F.col("outcome") != "kept", F.col("outcome"))
        .when(F.col("_has_stray").isNull(), "orphan")
        .otherwise(F.coalesce("_finding", "outcome"))
    )
    is_repaired = F.col("outcome") == "repaired"
    return (
        union_by_name([flagged_lines.filter(~has_unmatched), resolved_lines])
        .withColumn("outcome", outcome)
        .withColumn("original_batch_no", F.when(is_repaired, F.col("batch_no")))
        .withColumn(
            "batch_no",
            F.when(is_repaired, F.col("_meant")).otherwise(F.col("batch_no")),
        )
        .drop("_has_stray", "_finding", "_meant")
    )


def _flag_bills_with_unmatched_lines(
    headers: DataFrame, unmatched_lines: DataFrame
) -> DataFrame:
    """Return each `sale_id` in `headers`, with `_has_stray` set if it has unmatched lines."""
    is_unmatched = F.col("is_stray")
    headers = headers.select("sale_id", F.lit(False).alias("is_stray"))
    return (
        headers.union(unmatched_lines.select("sale_id", F.lit(True)))
        .groupBy("sale_id")
        .agg(
            F.bool_or(~is_unmatched).alias("has_header"),
            F.bool_or(is_unmatched).alias("_has_stray"),
        )
        .filter("has_header")
        .drop("has_header")
    )


def _resolve_batch_keys(
    unmatched_lines: DataFrame, bought: DataFrame, listed: DataFrame
) -> DataFrame:
    """Return the outcome and any corrected batch number per unmatched batch key, including nulls."""
    unambiguous_batches = (
        bought.groupBy("medicine_id", normalise_batch_no().alias("spelling"))
        .agg(F.min("batch_no").alias("_meant"), F.count("*").alias("numbers"))
        .filter("numbers = 1 AND spelling != ''")
    )
    keys = (
        unmatched_lines.select(*BATCH_KEY)
        .distinct()
        .withColumn("spelling", normalise_batch_no())
    )
    keys = lookup_join(
        lookup_join(keys, listed, ["medicine_id"]),
        unambiguous_batches,
        ["medicine_id", "spelling"],
    )
    outcome = (
        F.when(F.col("is_listed").isNull(), "orphan")
        .when(F.col("_meant").isNotNull(), "repaired")
        .otherwise("unmatched")
    )
    return keys.select(*BATCH_KEY, outcome.alias("_finding"), "_meant")


def _write(
    commit: Commit, name: str, judged: DataFrame, source: DataFrame
) -> DataFrame:
    is_published = F.col("outcome").isin(*PUBLISHED_OUTCOMES)
    written = commit.replace(name, judged.filter(is_published)).union(
        commit.replace(quarantine_name(name), judged.filter(~is_published))
    )
    require_row_count(f"{name} and its quarantine", written, source.count())
    return written.select(
        F.lit(name).alias("table_name"),
        F.col(SCHEMAS[name].names[0]).alias("row_id"),
        "outcome",
        _quantity(name).alias("quantity"),
        *({"batch_no"} & set(SCHEMAS[name].names)),
    )


def _quantity(table_name: str) -> Column:
    return (
        F.col(_QUANTITY_COLUMNS[table_name])
        if table_name in _QUANTITY_COLUMNS
        else F.lit(None).cast("int")
    )
