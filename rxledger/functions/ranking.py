"""Rankings and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, null_safe_join, lookup_join
from rxledger.functions.money import or_zero
from rxledger.session import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows per group, numbered from 1 in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def running_totals(
    df: DataFrame,
    order_by: Order,
    values: Mapping[str, Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total of each of `values`, including the current row.

    `order_by` must be unique within a group. Rows are range-partitioned and each partition is summed
    independently. A group that spans partitions is offset by its total from the preceding ones.
    """
    # Range boundaries are sampled, so materialize to keep them the same for both uses below.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_cols = {name: f"_carried_{name}" for name in values}
    preceding_partitions = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each boundary, so there are fewer offsets than partitions.
    offsets = (
        partitioned.groupBy(*group_keys, "_range")
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in values.items()))
        .withColumns(
            {
                name: F.sum(name).over(preceding_partitions)
                for name in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    running_window = (
        Window.partitionBy(*group_keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(value).over(running_window) + or_zero(offset_cols[name])
        for name, value in values.items()
    }
    return (
        null_safe_join(
            partitioned, F.broadcast(offsets), [*group_keys, "_range"], "left"
        )
        .withColumns(totals)
        .drop("_range", *offset_cols.values())
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return running_totals(df, order_by, {output_col: F.lit(1)}, group_keys)


def rank_by_value(df: DataFrame, value_col: str) -> DataFrame:
    """Rank rows by non-null `value_col` in descending order. Reads `df` twice.

    Adds `rank`, which ties share; `value_ahead`, the sum of all higher values; and `value_so_far`,
    which also includes the current row and its ties.
    """
    tied_total = F.col(value_col) * F.col("tied")
    cumulative = running_totals(
        count_by_keys(df, value_col, name="tied"),
        [F.desc(value_col)],
        {"rows_so_far": F.col("tied"), "value_so_far": tied_total},
    )
    ranks = cumulative.select(
        value_col,
        (F.col("rows_so_far") - F.col("tied") + 1).alias("rank"),
        (F.col("value_so_far") - tied_total).alias("value_ahead"),
        "value_so_far",
    )
    return lookup_join(df, ranks, [value_col])
