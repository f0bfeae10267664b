"""Parsers for the CSV lines uploaded by offline point-of-sale terminals.

Lines are split on every comma, with no support for quoting. Fields are trimmed of spaces and empty
fields become null. Blank lines and header rows are skipped; every other line gets a `status`, and
its typed columns are populated only if the status is `ok`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import STORE_TIME_ZONE
from rxledger.functions.text import matches_pattern, trim_to_null
from rxledger.sources.schemas import ID, MONEY, SCHEMAS, TIMESTAMP, UNITS

OK = "ok"

SALE_FIELDS = ["sale_id", "sale_datetime", "customer_type", "payment_mode"]
SALE_ITEM_FIELDS = [
    "sale_item_id",
    "sale_id",
    "medicine_id",
    "batch_no",
    "sold_quantity",
    "selling_price",
    "discount_amount",
]

# Patterns for strings that cast to each numeric type without rounding or overflow.
NUMBER_PATTERNS = {
    ID: r"[0-9]{1,18}",
    UNITS: r"-?[0-9]{1,9}",
    MONEY: r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
}
TIMESTAMP_PATTERN = (
    r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
ZONE_OFFSET_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"


def parse_sale_item_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploaded sale lines, flagging rejects `field_count`, `missing_id` or `bad_number`."""
    types = {
        name: SCHEMAS["pharmacy_sale_item"][name].dataType for name in SALE_ITEM_FIELDS
    }
    malformed = (
        ~matches_pattern(F.col(name), NUMBER_PATTERNS[data_type])
        for name, data_type in types.items()
        if data_type in NUMBER_PATTERNS
    )
    return _validate_lines(
        _split_fields(uploads, SALE_ITEM_FIELDS),
        {
            "missing_id": F.col("sale_item_id").isNull(),
            "bad_number": reduce(or_, malformed),
        },
        {name: F.col(name).try_cast(data_type) for name, data_type in types.items()},
    )


def parse_sale_uploads(
    uploads: DataFrame, store_zone: str = STORE_TIME_ZONE
) -> DataFrame:
    """Parse uploaded sale headers, flagging rejects `field_count`, `bad_id` or `bad_time`.

    Timestamps are converted to `store_zone`; those without `Z` or an offset are treated as local.
    """
    pattern = rf"\A({TIMESTAMP_PATTERN})({ZONE_OFFSET_PATTERN})?\z"
    naive_time = F.regexp_extract("sale_datetime", pattern, 1).try_cast(TIMESTAMP)
    offset = F.nullif(F.regexp_extract("sale_datetime", pattern, 2), F.lit(""))
    local_time = F.coalesce(
        F.convert_timezone(offset, F.lit(store_zone), naive_time), naive_time
    )
    sale_id = F.when(
        matches_pattern(F.col("sale_id"), NUMBER_PATTERNS[ID]),
        F.col("sale_id").try_cast(ID),
    )
    return _validate_lines(
        _split_fields(uploads, SALE_FIELDS).withColumns(
            {"sale_id": sale_id, "sale_datetime": local_time}
        ),
        {
            "bad_id": F.col("sale_id").isNull(),
            "bad_time": F.col("sale_datetime").isNull(),
        },
        {name: F.col(name) for name in SALE_FIELDS},
    )


def _split_fields(uploads: DataFrame, field_names: Sequence[str]) -> DataFrame:
    is_blank = F.trim("raw_line") == ""
    is_header = F.trim(F.substring_index("raw_line", ",", 1)) == field_names[0]
    fields = {
        name: trim_to_null(F.get("fields", index))
        for index, name in enumerate(field_names)
    }
    lines = uploads.filter(~is_blank & ~is_header)
    return lines.withColumn("fields", F.split("raw_line", ",")).withColumns(fields)


def _validate_lines(
    lines: DataFrame,
    rejection_rules: Mapping[str, Column],
    columns: Mapping[str, Column],
) -> DataFrame:
    status = F.when(F.size("fields") != len(columns), "field_count")
    for reason, condition in rejection_rules.items():
        status = status.when(condition, reason)
    return lines.withColumn("status", status.otherwise(OK)).select(
        "line_id",
        "file_name",
        "raw_line",
        "status",
        *(
            F.when(F.col("status") == OK, value).alias(name)
            for name, value in columns.items()
        ),
    )
