"""Reconcile report totals against the raw sale lines and against each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.functions.money import or_zero, total
from rxledger.operators.matching import sale_line_aggregates, left_join_multiplicity
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.tables import Tables


def reconcile_reports(tables: Tables) -> DataFrame:
    """Count the sale lines dropped or duplicated by each report's joins.

    Match counts for every line are computed in one pass, without running any report's full join.
    """
    lookups = {
        "listings": (tables.medicines, ["medicine_id"]),
        "bookings": (tables.purchases, BATCH_KEY),
        "headers": (tables.sales, ["sale_id"]),
    }
    lines = tables.lines
    for name, (table, join_keys) in lookups.items():
        lines = lookup_join(
            lines, count_by_keys(table, *join_keys, name=name), join_keys
        )
    totals_by_cardinality = lines.groupBy(*lookups).agg(*sale_line_aggregates())

    catalogue_matches = or_zero("listings")
    purchase_multiplicity = left_join_multiplicity("bookings")
    rows_per_line = {
        "raw": F.lit(1),
        "top_sellers": catalogue_matches,
        "monthly": catalogue_matches * or_zero("headers"),
        "margins": catalogue_matches * purchase_multiplicity,
        "discounts": left_join_multiplicity("listings") * purchase_multiplicity,
    }
    summaries = F.array(
        *(
            _summarise_join_cardinality(basis, rows)
            for basis, rows in rows_per_line.items()
        )
    )
    return totals_by_cardinality.agg(summaries.alias("bases")).select(F.inline("bases"))


def _summarise_join_cardinality(basis: str, rows_per_line: Column) -> Column:
    line_count = F.col("line_count")
    return F.struct(
        F.lit(basis).alias("basis"),
        total(line_count * rows_per_line).alias("row_count"),
        total(F.when(rows_per_line == 0, line_count)).alias("dropped_lines"),
        total(F.when(rows_per_line > 1, line_count * (rows_per_line - 1))).alias(
            "surplus_rows"
        ),
        total(F.col("units") * rows_per_line).alias("units"),
        total(F.col("gross") * rows_per_line).cast("double").alias("gross_value"),
    )
