"""Schema definitions and validation for the input tables.

Primary key, foreign key and range constraints are not enforced: any value may be null, duplicated
or unmatched, and such rows must reach the data quality checks.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rxledger.functions.dates import STORE_TIME_ZONE

ID = LongType()
TEXT = StringType()
UNITS = IntegerType()
MONEY = DecimalType(12, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "medicine": _table(
        medicine_id=ID, name=TEXT, gst_percentage=DecimalType(5, 2), category=TEXT
    ),
    "drug_supplier": _table(supplier_id=ID, supplier_name=TEXT),
    "purchase_stock": _table(
        purchase_id=ID,
        medicine_id=ID,
        supplier_id=ID,
        batch_no=TEXT,
        purchase_date=DATE,
        expiry_date=DATE,
        purchase_quantity=UNITS,
        purchase_price=MONEY,
        loaded_at=TIMESTAMP,
    ),
    "pharmacy_sale": _table(
        sale_id=ID,
        sale_datetime=TIMESTAMP,
        customer_type=TEXT,
        payment_mode=TEXT,
        customer_id=ID,
        loaded_at=TIMESTAMP,
    ),
    "pharmacy_sale_item": _table(
        sale_item_id=ID,
        sale_id=ID,
        medicine_id=ID,
        batch_no=TEXT,
        sold_quantity=UNITS,
        selling_price=MONEY,
        discount_amount=MONEY,
        is_returned=BooleanType(),
        loaded_at=TIMESTAMP,
    ),
    "purchase_order": _table(
        order_id=ID,
        supplier_id=ID,
        medicine_id=ID,
        order_date=DATE,
        promised_date=DATE,
        ordered_quantity=UNITS,
        purchase_id=ID,
        returned_quantity=UNITS,
    ),
    "customer_profile": _table(
        customer_id=ID,
        joined_on=DATE,
        age=IntegerType(),
        distance_km=DecimalType(6, 2),
        home_area=TEXT,
        signup_channel=TEXT,
    ),
    "supplier_terms": _table(
        supplier_id=ID,
        order_cost=MONEY,
        min_order_qty=UNITS,
        pack_size=UNITS,
        lead_weeks=IntegerType(),
    ),
    "medicine_offer": _table(
        offer_id=ID,
        medicine_id=ID,
        start_date=DATE,
        end_date=DATE,
        discount_pct=IntegerType(),
    ),
    "sale_upload": _table(line_id=ID, file_name=TEXT, raw_line=TEXT),
    "sale_item_upload": _table(line_id=ID, file_name=TEXT, raw_line=TEXT),
}

# The five tables of the point-of-sale database.
SOURCE_TABLES = (
    "medicine",
    "drug_supplier",
    "purchase_stock",
    "pharmacy_sale",
    "pharmacy_sale_item",
)

# The standard reports run without these; customer, category and incremental jobs require them.
OPTIONAL_COLUMNS = {
    "medicine": {"category"},
    "purchase_stock": {"loaded_at"},
    "pharmacy_sale": {"customer_id", "loaded_at"},
    "pharmacy_sale_item": {"is_returned", "loaded_at"},
}

# Manufacturers reuse batch numbers across medicines, so a batch needs a composite key.
BATCH_KEY = ["medicine_id", "batch_no"]


class SchemaError(ValueError):
    """An input table is missing, or does not have the declared columns, types or values."""


def require_columns(table_name: str, columns: Collection[str]) -> None:
    """Raise `SchemaError` if `columns` is missing any required column of the table."""
    present_or_optional = {*columns, *OPTIONAL_COLUMNS.get(table_name, ())}
    missing = [
        name for name in SCHEMAS[table_name].names if name not in present_or_optional
    ]
    if missing:
        raise SchemaError(
            f"table {table_name} lacks the column(s) {', '.join(missing)}"
        )


def conform_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Validate `df` against the table's schema, applying only lossless type conversions.

    Narrower numeric types are widened, and time-zone-aware timestamps are converted to the store's
    local time.
    """
    require_columns(table_name, df.columns)
    actual_types = {field.name: field.dataType for field in df.schema}
    conversions = {
        field.name: _convert_column(table_name, field, actual_types[field.name])
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(conversions) if conversions else df


def _convert_column(table_name: str, field: StructField, actual: DataType) -> Column:
    column = F.col(field.name)
    expected = field.dataType
    if expected == TIMESTAMP and actual == TimestampType():
        since_epoch = F.unix_micros(column) * F.expr("INTERVAL 1 MICROSECOND")
        utc_timestamp = F.lit("1970-01-01").cast(TIMESTAMP) + since_epoch
        return F.convert_timezone(F.lit("UTC"), F.lit(STORE_TIME_ZONE), utc_timestamp)
    if _is_widening_cast(actual, expected):
        return column.cast(expected)
    raise SchemaError(
        f"column {table_name}.{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
    )


def _is_widening_cast(source: DataType, target: DataType) -> bool:
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    return source in (ShortType(), IntegerType()) and target in (
        IntegerType(),
        LongType(),
    )
