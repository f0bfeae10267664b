"""Join and union helpers that handle data skew."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.session import SHUFFLE_PARTITIONS, materialize

# Row limit for explicit broadcasts, assuming narrow rows of a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

# Target rows per aggregation or sort task after `repartition_by_row_count`.
TASK_ROWS = 500_000

# Up to this ratio of history rows to incoming rows, keeping them is cheaper than a shuffle to filter.
_MAX_LINEAGE_SIZE = 4

_BUCKETED_METADATA_KEY = "rxledger.bucketed"


def count_by_keys(
    df: DataFrame, *keys: Column | str, name: str = "copies"
) -> DataFrame:
    """Count the rows for each combination of `keys`."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to an aggregated `lookup_df`. Null keys never match.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no later
    step relies on their partitioning; an aggregate on the join key prevents it. Joining on an
    expression equivalent to the key meets both conditions. Spark then broadcasts `lookup_df` if it
    is small at runtime, and otherwise splits each hot key across several tasks. If either side is
    bucketed on the key, the join uses the plain column to take advantage of the bucketing.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        (
            F.col(key) == F.col(aliases[key])
            if any(
                _BUCKETED_METADATA_KEY in side.schema[key].metadata
                for side in (df, lookup_df)
            )
            else F.greatest(key, key) == F.greatest(aliases[key], aliases[key])
        )
        for key in keys
    ]
    lookup_df = lookup_df.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    return df.join(lookup_df, conditions, how).drop(*aliases.values())


def mark_as_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Record in column metadata that `df` is bucketed by `keys`, for use by `lookup_join`."""
    return reduce(
        lambda acc, key: acc.withMetadata(key, {_BUCKETED_METADATA_KEY: True}), keys, df
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition on high-cardinality `keys` to aggregate or rank about `TASK_ROWS` rows per task.

    Spark sizes tasks by compressed bytes, which for narrow rows puts many millions of groups in one
    hash table, both before and after the shuffle. This scales the partition count with the estimated
    `row_count` instead. Returns `df` unchanged if it fits in one task or is bucketed on a key.
    """
    num_partitions = math.ceil(row_count / TASK_ROWS)
    if num_partitions <= 1 or any(
        _BUCKETED_METADATA_KEY in df.schema[key].metadata for key in keys
    ):
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, block_size: int = 16
) -> DataFrame:
    """Perform a salted many-to-many inner join on `key`.

    A hot key produces far more output rows than input rows, which Spark cannot detect from the
    partition size. Its rows in `right` are therefore salted into blocks, and its rows in `left` are
    replicated to each block. Reads `right` twice.
    """
    blocks_per_key = F.ceil(F.col("copies") / block_size).alias("_blocks")
    hot_keys = measured(
        count_by_keys(right, key).select(key, blocks_per_key).filter("_blocks > 1")
    )
    if hot_keys.isEmpty():
        return lookup_join(left, right, [key], "inner")
    num_blocks = F.coalesce("_blocks", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    row_salt = F.pmod(F.xxhash64(*right.columns), num_blocks)
    left, right = (
        lookup_join(side, hot_keys, [key]).withColumn("_block", salt).drop("_blocks")
        for side, salt in ((left, all_salts), (right, row_salt))
    )
    # An explicit partition count stops AQE from coalescing partitions based on their small input.
    num_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        left.repartition(num_partitions, key, "_block")
        .join(right, [key, "_block"])
        .drop("_block")
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if `row_count` is at most `MAX_BROADCAST_ROWS`."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def measured(df: DataFrame) -> DataFrame:
    """Materialize a narrow `df` and broadcast it if small, to avoid shuffling the other join side."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def with_hash_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a narrow `df` with unique keys as the hash join build side, so the other needs no sort.

    Uses a broadcast join if `df` is small, and otherwise a shuffled hash join, in which each task
    holds only its own partition.
    """
    return (
        F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("shuffle_hash")
    )


def narrowed_to(
    history: DataFrame, arrivals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `history` to a superset of the rows that match `arrivals` on `keys`.

    A range filter on the first key enables Parquet data skipping, and a semi join on key hashes
    filters the rest. Downstream joins and aggregations then scale with the incoming batch rather
    than the full history. A small batch is broadcast. For a large one, the in-range history is
    counted, and shuffled for the semi join only if it is much larger. Reads `arrivals` twice.
    """
    first_key = F.col(keys[0])
    min_key, max_key, incoming_count = arrivals.agg(
        F.min(first_key), F.max(first_key), F.count("*")
    ).first()
    in_range = history.filter(
        first_key.between(F.lit(min_key), F.lit(max_key)) | first_key.isNull()
    )
    if incoming_count > MAX_BROADCAST_ROWS:
        if in_range.count() <= _MAX_LINEAGE_SIZE * incoming_count:
            return in_range
        arrivals = arrivals.select(*keys).distinct()
    key_hashes = with_hash_join_hint(
        arrivals.select(F.xxhash64(*keys).alias("_hash")), incoming_count
    )
    return in_range.join(key_hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of `dfs`, each with at most one row, into exactly one row."""
    combined = union_by_name(dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
