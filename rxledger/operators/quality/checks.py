"""Data quality checks for validating the source tables behind the reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, combine_single_rows, union_by_name
from rxledger.functions.money import total
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables


def run_data_quality_checks(tables: Tables) -> DataFrame:
    """Count the rows that fail each null primary key or negative quantity check."""
    checks = {
        "medicine_id_null": (tables.medicines, F.col("medicine_id").isNull()),
        "supplier_id_null": (tables.suppliers, F.col("supplier_id").isNull()),
        "negative_purchase_qty": (tables.purchases, F.col("purchase_quantity") < 0),
        "negative_sell_qty": (tables.lines, F.col("sold_quantity") < 0),
    }
    return _unpivot_checks(
        df.filter(is_invalid).agg(F.count("*").alias(name))
        for name, (df, is_invalid) in checks.items()
    )


def get_sales_date_range(tables: Tables) -> DataFrame:
    """Return the earliest and latest sale timestamps."""
    return tables.sales.agg(
        F.min("sale_datetime").alias("first_sale"),
        F.max("sale_datetime").alias("last_sale"),
    )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Return the total units sold and the sale header count, including duplicates."""
    return combine_single_rows(
        [
            tables.lines.agg(F.sum("sold_quantity").alias("total_units_sold")),
            tables.sales.agg(F.count("*").alias("total_sales_txn")),
        ]
    )


def audit_key_integrity(tables: Tables) -> DataFrame:
    """Count duplicate keys, which inflate reports, and orphan rows, which reports drop.

    All checks on a key reuse the same per-table row counts, so no joins are needed.
    """
    medicine_counts = _count_rows_per_key(
        "medicine_id",
        listed=tables.medicines,
        sold=tables.lines,
        bought=tables.purchases,
    )
    supplier_counts = _count_rows_per_key(
        "supplier_id", listed=tables.suppliers, bought=tables.purchases
    )
    sale_counts = _count_rows_per_key(
        "sale_id", headers=tables.sales, lines=tables.lines
    )
    return _unpivot_checks(
        [
            medicine_counts.agg(
                _duplicate_count("listed").alias("repeated_medicine_id"),
                _orphan_count("sold", "listed").alias("line_without_medicine"),
                _orphan_count("bought", "listed").alias("purchase_without_medicine"),
            ),
            supplier_counts.agg(
                _duplicate_count("listed").alias("repeated_supplier_id"),
                _orphan_count("bought", "listed").alias("purchase_without_supplier"),
            ),
            sale_counts.agg(
                _duplicate_count("headers").alias("repeated_sale_id"),
                _orphan_count("lines", "headers").alias("line_without_sale"),
                _orphan_count("headers", "lines").alias("sale_without_lines"),
            ),
            _count_duplicate_rows(
                tables.purchases, ["purchase_id"], "repeated_purchase_id"
            ),
            _count_duplicate_rows(tables.purchases, BATCH_KEY, "repeated_batch_key"),
            _count_duplicate_rows(
                tables.lines, ["sale_item_id"], "repeated_sale_item_id"
            ),
        ]
    )


def _unpivot_checks(check_results: Iterable[DataFrame]) -> DataFrame:
    return union_by_name(
        df.unpivot([], df.columns, "check_name", "cnt") for df in check_results
    )


def _count_rows_per_key(key: str, **sources: DataFrame) -> DataFrame:
    tagged_keys = union_by_name(
        df.select(F.col(key).alias("key"), F.lit(True).alias(source))
        for source, df in sources.items()
    )
    return tagged_keys.groupBy("key").agg(
        *(F.count(source).alias(source) for source in sources)
    )


def _duplicate_count(source: str) -> Column:
    return total(
        F.when(F.col("key").isNotNull() & (F.col(source) > 1), F.col(source) - 1)
    )


def _orphan_count(source: str, reference: str) -> Column:
    return total(F.when(F.col("key").isNull() | (F.col(reference) == 0), F.col(source)))


def _count_duplicate_rows(df: DataFrame, keys: list[str], check_name: str) -> DataFrame:
    return count_by_keys(df.dropna(subset=keys), *keys).agg(
        total(F.col("copies") - 1).alias(check_name)
    )
