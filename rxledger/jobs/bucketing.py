"""Bucketed copies of the tables that co-locate each bill's lines with its header.

Joining lines to headers for the sale date is the largest shuffle in most reports. With both tables
bucketed by `sale_id`, Spark aggregates and joins them per bucket, so the shuffle happens only once,
at write time. Buckets cannot be split, so tables skewed on `sale_id` are better left unbucketed.
"""

from functools import partial

from pyspark.sql import DataFrame

from rxledger.session import run_in_parallel
from rxledger.sources.schemas import SCHEMAS, SOURCE_TABLES
from rxledger.sources.tables import Tables


def bucket_by_bill(
    tables: Tables, database: str, base_dir: str, num_buckets: int
) -> Tables:
    """Copy the tables to `database` under `base_dir` and return the copies.

    Tables with a `sale_id` column are bucketed by it.
    """
    sources = tables.checked(
        *(name for name in SCHEMAS if name in SOURCE_TABLES or name in tables)
    )
    spark = tables.lines.sparkSession
    location = f"{base_dir}/{database}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, location]
    )

    def save_table(name: str, df: DataFrame) -> None:
        writer = df.write
        if "sale_id" in df.columns:
            file_per_bucket_writer = df.repartition(num_buckets, "sale_id").write
            writer = file_per_bucket_writer.bucketBy(num_buckets, "sale_id").sortBy(
                "sale_id"
            )
        writer.format("parquet").saveAsTable(
            f"{database}.{name}", path=f"{location}/{name}"
        )

    run_in_parallel(
        spark, *(partial(save_table, *source) for source in sources.items())
    )
    return Tables.from_catalog(spark, database)
