"""DataFrame helpers for annotating, sampling and checkpointing to shared scratch storage."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.llm.batches import arrow_schema
from rxledger.session import new_scratch_path

Save = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    df: DataFrame, join_key: Column, annotations: DataFrame
) -> DataFrame:
    """Left-join `annotations` to `df`, matching `join_key` to the first annotation column.

    The remaining annotation columns replace columns of the same name. Hot keys are spread over tasks.
    """
    key_col = unique_column_name(df, "_key")
    value_cols = annotations.columns[1:]
    keyed_df = df.withColumn(key_col, join_key).drop(*value_cols)
    return lookup_join(
        keyed_df, annotations.toDF(key_col, *value_cols), [key_col]
    ).drop(key_col)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of `struct_col` into top-level columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from `rows` via Arrow, without starting Python workers."""
    records = pa.array(list(rows), pa.struct(arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `seeds`."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest hash of the unique `key`. Scans `df` twice.

    Rows are pre-filtered by hash so that a single task does not have to merge `limit` rows from
    each of arbitrarily many partitions.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key))
        .limit(limit)
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Save]:
    """Yield a function that checkpoints a DataFrame to Parquet so it survives executor loss.

    Checkpoints are written to a new scratch directory that is deleted on exit, so results used
    outside the context must no longer depend on them.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    counter = itertools.count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(counter)}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        # The upstream shuffle files are no longer needed once the table is written.
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield save
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
