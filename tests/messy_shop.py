"""A small retail test dataset with deliberate data quality issues. All names and numbers are synthetic.

It has nulls in every column, orphaned foreign keys, negative ids, duplicate rows, tied amounts, a skewed customer
key with a third of the orders, a category cycle, dates outside the calendar range, and CSV edge-case strings.
"""

import random
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.plans.common_sql import SOURCE_COLUMNS
from tallyard.plans.defaults import FEATURED_PRODUCT, FORECAST_PRODUCT

Rows = list[dict[str, object]]

COLUMNS = {
    **SOURCE_COLUMNS,
    "csv_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "N/A",
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\n",
    "#hash",
    "null",
    "Çé ⛵ 🦀",
    "\ttab",
    "x" * 3000,
]

# The first falls in a DST gap in the test session's time zone; the others are on or beyond a date boundary.
EDGE_CASE_TIMESTAMPS = [
    datetime(2018, 11, 4, 0, 30),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 12, 31, 23, 59, 59, 500000),
    datetime(2026, 1, 1),
    datetime(2026, 4, 1),
    datetime(2028, 1, 1),
]

EDGE_CASE_CELLS = [
    "",
    '""',
    " 7 ",
    "\t8",
    "007",
    "-007",
    "+5",
    "0",
    "0.5",
    ".5",
    "5.",
    "1e3",
    "0e3",
    "-NaN",
    "inf",
    "TRUE",
    "fAlse",
    "2147483648",
    "9223372036854775808",
    "2024-01",
    "2024-1-1",
    "2024-02-30",
    "2024-02-29",
    "2024-02-29T10:00",
    "2024-02-29 24:00:00",
    " 2024-02-29 10:00:00.123456 ",
    "2023-01-01 08:00:00",
    "N/A",
    "1d",
    '"a,b"',
    '"say ""hi"""',
    "back\\",
    '" 12 "',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(table_name: str, rows: Sequence[Mapping[str, object]]) -> pa.Table:
    """Convert rows to an Arrow table using the source table's schema. Missing columns are null."""
    types = {
        column: _ARROW_TYPES.get(dtype)
        or pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
        for column, dtype in COLUMNS[table_name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def write(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write the tables as Parquet files and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_tables(seed: int = 11) -> dict[str, Rows]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        if rng.random() < 0.04:
            return choice(EDGE_CASE_TIMESTAMPS)
        return datetime(2026, 6, 1) - timedelta(seconds=int(rng.random() ** 2 * 2e8))

    def random_value(dtype: str) -> object:
        if dtype == "string":
            return choice(EDGE_CASE_STRINGS)
        if dtype == "boolean":
            return rng.random() < 0.9
        if dtype == "timestamp_ntz":
            return random_timestamp()
        if dtype.startswith("decimal"):
            return Decimal(rng.randint(-500, 12000)).scaleb(-int(dtype[-2]))
        return rng.randint(-3, 9)

    def generate_rows(name: str, size: int, duplicates: int = 0, **generators) -> Rows:
        def generate_cell(column: str, dtype: str) -> object:
            return (
                None
                if rng.random() < 0.04
                else (
                    generators[column]()
                    if column in generators
                    else random_value(dtype)
                )
            )

        columns = COLUMNS[name].items()
        rows = [
            {column: generate_cell(column, dtype) for column, dtype in columns}
            | {"id": n}
            for n in range(-2, size)
        ]
        return rows + rng.choices(rows, k=duplicates)

    def make_fk_generator(parent_size: int):
        return lambda: rng.randint(-2, parent_size + parent_size // 25)

    statuses = ["paid"] * 12 + [
        "confirmed",
        "confirmed",
        "completed",
        "cancelled",
        "PAID",
        " paid",
        "",
    ]
    tables = {
        "brands": generate_rows("brands", 20),
        "categories": generate_rows(
            "categories", 20, parent_category_id=make_fk_generator(20)
        ),
        "locations": generate_rows(
            "locations",
            8,
            location_type=lambda: choice(["store", "store", "warehouse", "Store"]),
        ),
        "employees": generate_rows(
            "employees", 12, primary_location_id=make_fk_generator(8)
        ),
        "customers": generate_rows("customers", 30),
        "products": generate_rows(
            "products",
            70,
            brand_id=make_fk_generator(20),
            category_id=make_fk_generator(20),
        ),
        "product_variants": generate_rows(
            "product_variants", 140, product_id=make_fk_generator(70)
        ),
        "shop_orders": generate_rows(
            "shop_orders",
            700,
            duplicates=40,
            channel=lambda: choice(
                ["pos", "pos", "pos", "ecommerce", "POS", "pos ", ""]
            ),
            status=lambda: choice(statuses),
            customer_id=lambda: (
                3 if rng.random() < 1 / 3 else int(rng.random() ** 3 * 60) - 2
            ),
            salesperson_id=make_fk_generator(12),
            location_id=make_fk_generator(8),
            total=lambda: Decimal(
                choice(
                    [
                        "10.00",
                        "10.00",
                        "25.55",
                        "30.01",
                        "47.10",
                        "61.37",
                        "-90.00",
                        "9999.99",
                    ]
                )
            ),
        ),
        "order_items": generate_rows(
            "order_items",
            1800,
            duplicates=90,
            order_id=make_fk_generator(700),
            product_variant_id=make_fk_generator(140),
        ),
        "order_returns": generate_rows(
            "order_returns",
            120,
            duplicates=10,
            order_id=make_fk_generator(200),
            customer_id=make_fk_generator(30),
            status=lambda: choice(["completed", "completed", "open", "Completed"]),
        ),
        "return_items": generate_rows(
            "return_items",
            200,
            duplicates=10,
            return_id=make_fk_generator(120),
            order_item_id=make_fk_generator(300),
            exchange_variant_id=make_fk_generator(140),
            action=lambda: choice(["refund", "exchange"]),
        ),
    }
    for order in tables["shop_orders"]:
        if (
            order["total"] is not None
            and order["discount_amount"] is not None
            and order["id"] % 9
        ):
            order["subtotal"] = (
                order["total"]
                + order["discount_amount"]
                + Decimal(choice([0, 0, 0, 1, -1, 2])) / 100
            )
    for row in tables["categories"][3:] + tables["products"][:40]:
        row["name"] = f"name {row['id']}"
    for row, parent_id in zip(tables["categories"], [-1, 0, -2, 1]):
        row["parent_category_id"] = parent_id
    for index, name in [
        (5, FEATURED_PRODUCT),
        (6, FORECAST_PRODUCT),
        (9, FORECAST_PRODUCT),
    ]:
        tables["products"][index] |= {
            "name": name,
            "is_active": True,
            "brand_id": 1,
            "category_id": 1,
        }
        tables["product_variants"][index] |= {
            "product_id": tables["products"][index]["id"],
            "is_active": True,
        }
    return tables | {"csv_lines": _generate_csv_lines(rng)}


def _generate_csv_lines(rng: random.Random) -> Rows:
    def random_cells(count: int) -> str:
        return ",".join(rng.choices(EDGE_CASE_CELLS, k=count))

    def random_timestamp() -> str:
        return rng.choice(
            ["2024-02-29", "2024-03-01 10:00:00", " 2024-03-01T10:00 ", "", '""']
        )

    def random_payment() -> str:
        return rng.choice(
            ["10,settled", "10.00,settled", "25.56,settled", ",settled", "47.10,N/A"]
        )

    lines_by_file = {
        "Bins.CSV": [
            '\ufeff"id",CPF,shelf no.,big,huge,mixed,flag,nothing',
            "1,123,4,2147483648,1,1,true,",
        ]
        + ['2,456, 5 ,7,9223372036854775808,1e3,FALSE,""'],
        "cells.csv": [
            ",".join(f"c{index}" for index in range(len(EDGE_CASE_CELLS))),
            ",".join(EDGE_CASE_CELLS),
        ],
        "goods_receipts.csv": ["\ufeffnotes,id,purchase_order_id,received_at"]
        + [random_cells(4) for _ in range(80)]
        + ["", " ", "only notes"],
        "header_only.csv": ["a,b"],
        "notes.csv.bak": ["a,b", "1"],
        "payments.csv": [
            "\ufeffid,order_id,method,installments,amount,status,paid_at,created_at,updated_at"
        ]
        + [
            f"{n // 2}, {n // 2 * 37} ,{random_cells(1)},1,{random_payment()},{random_timestamp()},{random_timestamp()},{random_timestamp()}"
            for n in range(41)
        ],
        "purchase_orders.csv": [
            "id,placed_at,expected_delivery_at,created_at,updated_at"
        ]
        + [random_cells(rng.choice([3, 5, 5, 5, 6])) for _ in range(200)],
        "stock_levels.csv": [
            "location_id,product_variant_id,updated_at,quantity_on_hand"
        ]
        + [
            f"{n % 2},{n % 45},{random_timestamp()},{rng.choice(['2', '0.5', '-3', '40', '', 'N/A'])}"
            for n in range(200)
        ],
        "stock_movements.csv": ["id,quantity,notes,occurred_at"]
        + [
            f"{n % 4},{rng.choice(['5', '5.000', '-2.5'])},{rng.choice(['', 'x'])},2024-01-01"
            for n in range(31)
        ],
    }
    rows, line_id = [], -500
    for file_name, lines in lines_by_file.items():
        for text in lines:
            line_id += rng.choice([1, 2, 10**9])
            rows.append({"line_id": line_id, "file_name": file_name, "line_text": text})
    rng.shuffle(rows)
    return rows
