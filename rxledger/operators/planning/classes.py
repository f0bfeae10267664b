"""ABC-XYZ classification, used to prioritise planning effort and assess forecast reliability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.money import cast_decimals_to_double, line_gross, percentage
from rxledger.functions.ranking import rank_by_value
from rxledger.operators.matching import filter_to_catalogue
from rxledger.operators.planning.demand import (
    HISTORY_WEEKS,
    demand_history_aggregates,
    aggregate_weekly_demand,
)
from rxledger.session import materialize
from rxledger.sources.tables import Tables

# Exclusive upper bound per class on the percentage of gross revenue from higher-ranked medicines.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# Maximum coefficient of variation of weekly demand per class.
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1.0}


def abc_xyz_classes(
    tables: Tables, today: date, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Classify catalogued medicines with positive recent sales by revenue and variability."""
    sales_stats = (
        aggregate_weekly_demand(tables, today, weeks, gross=line_gross())
        .groupBy("medicine_id")
        .agg(*demand_history_aggregates(weeks), F.sum("gross").alias("gross_revenue"))
        .filter((F.col("gross_revenue") > 0) & (F.col("mean") > 0))
        .select(
            "medicine_id",
            "gross_revenue",
            (F.col("sd") / F.col("mean")).alias("variation"),
        )
    )
    medicines = materialize(filter_to_catalogue(sales_stats, tables.medicines))
    preceding_pct = percentage(
        "value_ahead", medicines.agg(F.sum("gross_revenue")).scalar()
    )
    abc_cases = [
        F.when(F.col("ahead_pct") < limit, name)
        for name, limit in ABC_THRESHOLDS.items()
    ]
    xyz_cases = [
        F.when(F.col("variation") <= limit, name)
        for name, limit in XYZ_THRESHOLDS.items()
    ]
    return cast_decimals_to_double(
        rank_by_value(medicines, "gross_revenue")
        .withColumn("ahead_pct", preceding_pct)
        .select(
            *medicines.columns,
            F.coalesce(*abc_cases, F.lit("C")).alias("value_class"),
            F.coalesce(*xyz_cases, F.lit("Z")).alias("variation_class"),
        )
    )
