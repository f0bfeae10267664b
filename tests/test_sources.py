"""Test loading tables from Parquet, the catalog, CSV and a database."""

import csv
import uuid
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from rxledger import Tables
from rxledger.jobs.sales_fact import sales_fact
from rxledger.sources.csv_files import read_csv_tables, read_csv, write_csv
from rxledger.sources.schemas import (
    SCHEMAS,
    SOURCE_TABLES,
    SchemaError,
    conform_to_schema,
)
from tests.support import assert_same_rows, collect_rows


def test_schema_error_identifies_missing_table_missing_column_or_wrong_type(
    spark, tmp_path
):
    (tmp_path / "Medicines.parquet").touch()
    with pytest.raises(
        SchemaError, match="table medicine is missing .* found Medicines.parquet"
    ):
        Tables.from_folder(spark, str(tmp_path)).checked("medicine")
    with pytest.raises(SchemaError, match="lacks the column.* supplier_name"):
        conform_to_schema("drug_supplier", spark.sql("SELECT 1L AS supplier_id"))
    with pytest.raises(SchemaError, match="medicine.gst_percentage is double"):
        conform_to_schema(
            "medicine", spark.sql("SELECT 1L medicine_id, '' name, 5D gst_percentage")
        )


def test_conform_widens_numeric_types_and_converts_timestamps_to_local_time(spark):
    sales_df = spark.sql(
        "SELECT 7 AS sale_id, TIMESTAMP '2025-11-02 06:30:00.000001Z' AS sale_datetime,"
        " '' AS customer_type, '' AS payment_mode"
    )
    conformed_df = conform_to_schema("pharmacy_sale", sales_df)
    assert conformed_df.dtypes[:2] == [
        ("sale_id", "bigint"),
        ("sale_datetime", "timestamp_ntz"),
    ]
    assert conformed_df.first().sale_datetime == datetime(2025, 11, 2, 12, 0, 0, 1)


def test_tables_load_from_catalog(spark, messy):
    messy.suppliers.createOrReplaceGlobalTempView("drug_supplier")
    tables = Tables.from_catalog(spark, "global_temp")
    assert_same_rows(collect_rows(tables.suppliers), collect_rows(messy.suppliers))
    with pytest.raises(SchemaError, match="missing from database global_temp"):
        tables.checked("medicine")


def test_csv_round_trips_text_with_spark_and_stdlib_readers(
    spark, make_tables, tmp_path
):
    fragments = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "𐐀"]
    texts = [
        None,
        "null",
        "\\N",
        "x" * 5000,
        *map("".join, product(fragments, repeat=3)),
    ]
    suppliers_df = make_tables(
        drug_supplier=[*enumerate(texts), (None, None)]
    ).suppliers
    write_csv(suppliers_df, str(tmp_path / "out"))
    round_trip_df = read_csv(spark, str(tmp_path / "out"), suppliers_df.schema)
    assert_same_rows(collect_rows(round_trip_df), collect_rows(suppliers_df))
    with next((tmp_path / "out").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        names = [row["supplier_name"] for row in csv.DictReader(file)]
    assert names == [text or "" for text in [*texts, None]]


def write_source_csvs(folder: Path, **csv_by_table: str) -> str:
    """Write one CSV file per source table, defaulting to a header-only file."""
    for name in SOURCE_TABLES:
        text = csv_by_table.get(name, ",".join(SCHEMAS[name].names) + "\n")
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_csv_accepts_any_column_order_and_crlf_line_endings(spark, tmp_path):
    text = '\ufeffgst_percentage,notes,medicine_id,name\r\n5.500,x,1,""\r\n,,2,\r\n'
    medicines_df = read_csv_tables(
        spark, write_source_csvs(tmp_path, medicine=text)
    ).medicines
    assert collect_rows(medicines_df) == [(1, "", Decimal("5.5")), (2, None, None)]


@pytest.mark.parametrize(("batch", "tasks"), [('"a, ""b"""', 5), ('"two\nlines"', 1)])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, configure, batch, tasks
):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    csv_rows = [",".join(SCHEMAS["pharmacy_sale_item"].names[:7])]
    csv_rows += [f"{n},1,1,{batch if n % 2 else ''},1,2.50," for n in range(5000)]
    sale_items_df = read_csv_tables(
        spark, write_source_csvs(tmp_path, pharmacy_sale_item="\n".join(csv_rows))
    ).lines
    assert min(sale_items_df.rdd.getNumPartitions(), 5) == tasks
    expected_batch = next(csv.reader([batch]))[0]
    actual = sorted(collect_rows(sale_items_df.select("sale_item_id", "batch_no")))
    assert actual == [(n, expected_batch if n % 2 else None) for n in range(5000)]
