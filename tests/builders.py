"""Builders for small test input tables. All data is synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType

from rxledger.sources.schemas import DATE, SCHEMAS, TIMESTAMP

Row = Sequence | dict

LOADED_AT = datetime(2025, 1, 1)

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "back\\slash",
    "é",
    "￮",
    "𐐀",
]


def build_arrow_table(name: str, rows: Sequence[Row]) -> pa.Table:
    """Build an Arrow table from dict or positional rows, parsing strings to match the schema.

    Omitted columns are null, except `loaded_at`, which defaults to `LOADED_AT`.
    """
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    records = [{"loaded_at": LOADED_AT, **record} for record in records]
    columns = {
        field.name: [
            _coerce_value(record.get(field.name), field.dataType) for record in records
        ]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def write_tables(folder: Path, **rows_by_table: Sequence[Row]) -> str:
    """Write every input table to `folder` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def build_upload_rows(*lines: str, first_id: int = 1) -> list[Row]:
    """Build upload table rows from raw CSV lines."""
    return [(line_id, "till.csv", line) for line_id, line in enumerate(lines, first_id)]


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return round(Decimal(str(value)), data_type.scale)
    if data_type == DATE:
        return date.fromisoformat(str(value))
    return datetime.fromisoformat(str(value)) if data_type == TIMESTAMP else value


def generate_dirty_rows(seed: int) -> dict[str, list[Row]]:
    """Generate a dataset with nulls, duplicate rows and keys, orphans, ties and boundary dates."""
    rng = random.Random(seed)
    choice = rng.choice
    medicine_ids = [1] * 7 + list(range(2, 16))
    batches = ["B-1", "B-2", "B-3", "B-4", "é", "𐐀", "￮"]
    boundary_dates = [
        "2024-12-01",
        "2024-12-02",
        "2025-01-01",
        "2025-06-30",
        "2025-07-01",
        "2025-10-01",
    ]
    boundary_dates += ["2025-11-30", "2025-12-01", "2025-12-27", "2025-12-28"]
    expiry_dates = [
        "2025-03-01",
        "2025-11-30",
        "2025-12-01",
        "2026-01-30",
        "2026-01-31",
        "2026-09-09",
    ]

    def random_date() -> date:
        uniform_date = date(2025, 12, 28) - timedelta(rng.randrange(600))
        candidate = (
            date.fromisoformat(choice(boundary_dates))
            if rng.random() < 0.3
            else uniform_date
        )
        return random_date() if candidate.month == 3 else candidate

    def random_load_time(base_date: date) -> datetime:
        delay = timedelta(hours=choice([0, 0, 0, 5, 168, 169, 2000]))
        return datetime.combine(base_date, datetime.min.time()) + delay

    def corrupt_rows(
        rows: list[tuple],
        non_null_indices: Sequence[int] = (),
        add_duplicates: bool = True,
    ) -> list[Row]:
        if add_duplicates:
            rows += [choice(rows) for _ in rows[::12]]
            rows += [(choice(rows)[0], *choice(rows)[1:]) for _ in rows[::12]]
        return [
            [
                None if i not in non_null_indices and rng.random() < 0.05 else x
                for i, x in enumerate(row)
            ]
            for row in rows
        ]

    sales, lines = [], []
    for sale_id in range(1, 260):
        sale_date = random_date()
        sale_datetime = f"{sale_date} {choice(['00:00:00', '02:30:00', '23:59:59'])}"
        sale_type = choice(["Retail", "retail", "Corporate"])
        payment_mode = choice(["Cash", "Cash ", "", "UPI"])
        customer_id = choice([1, rng.randrange(2, 40), rng.randrange(2, 40)])
        sales.append(
            (
                sale_id,
                sale_datetime,
                sale_type,
                payment_mode,
                customer_id,
                random_load_time(sale_date),
            )
        )
        for _ in range(60 if sale_id == 7 else choice([0, 1, 2, 3, 5])):
            batch = choice(batches + ["B-1", "b 1", "-", "X-9", "B-5"])
            amounts = (
                choice([1, 1, 2, 3, 0, -1]),
                choice([0, 9.99, 20, 20, 33.33]),
                choice([0, 0, 1, 5]),
            )
            ids = len(lines), sale_id + 1, choice(medicine_ids + [16, 99])
            lines.append(
                (*ids, batch, *amounts, rng.random() < 0.2, random_load_time(sale_date))
            )
    sales = [(sale_id + (rng.random() < 0.9), *rest) for sale_id, *rest in sales]

    purchases = []
    for purchase_id in range(1, 90):
        purchase_date = random_date()
        ids = purchase_id, choice(medicine_ids + [98]), choice([1, 1, 2, 3, 4, 9])
        amounts = choice([2, 5, 5, 12, 40, 0, -3]), choice([0, 8, 8, 12.01, 12.02, 25])
        purchases.append(
            (
                *ids,
                choice(batches),
                purchase_date,
                choice(expiry_dates),
                *amounts,
                random_load_time(random_date()),
            )
        )
    purchases.append(
        (
            90,
            98,
            1,
            "B-5",
            random_date(),
            choice(expiry_dates),
            5,
            8,
            random_load_time(random_date()),
        )
    )

    orders = [
        (
            order_id,
            choice([1, 2, 3, 5]),
            choice(medicine_ids),
            random_date(),
            random_date(),
            choice([1, 4]),
        )
        + (choice([None, rng.randrange(100)]), choice([0, 1]))
        for order_id in range(80)
    ]
    categories = ["Pain", " pain", "Skin", "EYES", "", "Élan"]
    catalogue = [
        (
            medicine_id,
            choice(EDGE_CASE_STRINGS + ["UNKNOWN"]),
            choice([0, 5, 12.5]),
            choice(categories),
        )
        for medicine_id in range(1, 19)
    ]
    profiles = [
        (
            customer_id,
            random_date(),
            choice([20, 33, None]),
            choice([1.5, 7]),
            choice(EDGE_CASE_STRINGS),
            choice("aA"),
        )
        for customer_id in range(5, 50)
    ]
    line_fields = [
        ["3", " 7", "9000", "", "x"],
        ["5", ""],
        ["1", "2"],
        ["B-1", " b ", ""],
    ]
    line_fields += [
        ["2", "-1", "", "1.5"],
        ["9.5", "10", "1.234"],
        ["0", "", "0.25", "0,0"],
    ]
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-02-29 10:00:00",
        "2024-02-29 23:00:00",
        "1/2/2025",
        "",
    ]
    utc_offsets = ["", "Z", "+04:00", "-09:30", "+18:01"]
    return {
        "medicine": corrupt_rows(catalogue),
        "drug_supplier": corrupt_rows(
            [(supplier_id, choice(EDGE_CASE_STRINGS)) for supplier_id in range(1, 6)]
        ),
        "purchase_stock": corrupt_rows(purchases, non_null_indices=[8]),
        "pharmacy_sale": corrupt_rows(sales, non_null_indices=[5]),
        "pharmacy_sale_item": corrupt_rows(lines, non_null_indices=[8]),
        "purchase_order": corrupt_rows(
            orders, non_null_indices=[0], add_duplicates=False
        ),
        "customer_profile": corrupt_rows(
            profiles, non_null_indices=[0], add_duplicates=False
        ),
        "sale_item_upload": build_upload_rows(
            *(",".join(map(choice, line_fields)) for _ in range(80))
        ),
        "sale_upload": build_upload_rows(
            *(
                f"{choice(['1', ' 22 ', '-1'])},{choice(timestamps)}{choice(utc_offsets)},Retail,"
                for _ in range(60)
            )
        ),
        "supplier_terms": [
            (1, 50, 7, 5, 2),
            (2, None, None, 0, None),
            (3, 0, -1, 10, -1),
        ],
        "medicine_offer": corrupt_rows(
            [
                (
                    offer_id,
                    choice(medicine_ids),
                    start := random_date(),
                    start + timedelta(choice([0, 0, 6, -1])),
                )
                + (choice([0, 5, 25]),)
                for offer_id in range(80)
            ],
            non_null_indices=[0],
            add_duplicates=False,
        ),
    }
