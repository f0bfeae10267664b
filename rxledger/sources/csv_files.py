"""Lossless CSV reading and writing.

The dialect follows RFC 4180 and PostgreSQL's `COPY`: a header row, doubled quotes, line breaks
inside quotes, an unquoted empty field for null and `""` for an empty string. A file with multiline
records must be read by a single task. Any other file is splittable, like a Parquet file.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from rxledger.functions.text import matches_pattern
from rxledger.sources.files import Folder
from rxledger.sources.schemas import DATE, SCHEMAS, TEXT, TIMESTAMP, require_columns
from rxledger.sources.tables import Tables

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "mode": "FAILFAST",
    # With column pruning enabled, the parser would not detect rows with too many fields.
    "columnPruning": False,
    # Validate the header of every file against the schema.
    "enforceSchema": False,
    # Spark reads an unquoted empty field as this sentinel and the sentinel as null. With the
    # default value, quoted empty strings would also be read as null.
    "nullValue": uuid.uuid4().hex,
}

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def write_csv(rows: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write `rows` to a new folder. Reading the files in name order preserves row order."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files, requiring each header to match the column names and order of `schema`."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=multi_line)
        .csv(path)
    )


def has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Return whether any line has unbalanced quotes. Even a single file is scanned in parallel."""
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_csv_tables(spark: SparkSession, csv_dir: str) -> Tables:
    """Read the tables in `csv_dir`, each stored as a file `NAME.csv` or a folder `NAME`.

    Columns may be in any order. A value that cannot be cast losslessly to its declared type fails
    the job that reads it, with the table, column and raw value in the error message. Each table is
    first scanned for quoted line breaks; if there are none, its files are split across tasks.
    """
    folder = Folder(spark, csv_dir)

    def load_table(name: str) -> DataFrame | None:
        entry = next(filter(folder.has, (f"{name}.csv", name)), None)
        if entry is None:
            return None
        header = spark.read.options(**_CSV_OPTIONS).csv(folder.path(entry)).columns
        require_columns(name, header)
        string_schema = StructType([StructField(column, TEXT) for column in header])
        multi_line = has_quoted_line_break(spark, folder.path(entry))
        return read_csv(spark, folder.path(entry), string_schema, multi_line).select(
            *(
                _cast_or_fail(name, field)
                for field in SCHEMAS[name]
                if field.name in header
            )
        )

    return Tables(load_table, folder.root, folder.visible_names)


def _cast_or_fail(table_name: str, field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == TEXT:
        return raw_value
    cast_value = raw_value.try_cast(field.dataType)
    if pattern := _get_lossless_cast_pattern(field.dataType):
        cast_value = F.when(matches_pattern(raw_value, pattern), cast_value)
    message = F.lit(
        f"{table_name}.{field.name} is not a valid {field.dataType.simpleString()}: "
    )
    cast_error = F.when(
        raw_value.isNotNull(), F.raise_error(F.concat(message, raw_value))
    )
    return F.coalesce(cast_value, cast_error).alias(field.name)


def _get_lossless_cast_pattern(data_type: DataType) -> str | None:
    """Return a regex for strings that cast losslessly to `data_type`, or None if not needed.

    A plain cast would round extra decimal places, and drop a date's time or a timestamp's zone.
    """
    if isinstance(data_type, DecimalType):
        return rf"[+-]?[0-9]*(\.[0-9]{{0,{data_type.scale}}}0*)?"
    if data_type == DATE:
        return rf"{_DATE_PATTERN}([ T]00:00:00)?"
    if data_type == TIMESTAMP:
        return rf"{_DATE_PATTERN}([ T][0-9:]{{5,8}}(\.[0-9]{{1,6}})?)?"
    return None
