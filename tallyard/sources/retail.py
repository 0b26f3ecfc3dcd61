"""Retail source tables and their declared schemas.

The only assumptions are that ``id`` is never null, that it is unique in the master tables, and that rows sharing
an ``id`` in the order and return tables are exact duplicates. Any other value may be null or invalid.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.errors import SourceError
from tallyard.sources import files
from tallyard.sources.csv_scan import scan_csv
from tallyard.sources.stored_table import StoredTable

Tables = Mapping[str, DataFrame]

AUDIT_COLUMNS = ("created_at", "updated_at")
_AUDIT_SCHEMA = "created_at timestamp_ntz, updated_at timestamp_ntz"

SCHEMAS = {
    "shop_orders": f"""
        id bigint, order_number string, channel string, customer_id bigint, salesperson_id bigint,
        location_id bigint, status string, subtotal decimal(18,2), discount_amount decimal(18,2),
        total decimal(18,2), placed_at timestamp_ntz, {_AUDIT_SCHEMA}""",
    "order_items": """
        id bigint, order_id bigint, product_variant_id bigint, quantity int, unit_price decimal(18,2),
        icms_rate decimal(5,2), ipi_rate decimal(5,2), line_total decimal(18,2)""",
    "order_returns": f"""
        id bigint, return_number string, order_id bigint, customer_id bigint, received_at_location_id bigint,
        status string, reason string, total_refund_amount decimal(18,2), {_AUDIT_SCHEMA}""",
    "return_items": """
        id bigint, return_id bigint, order_item_id bigint, quantity decimal(12,3), action string,
        exchange_variant_id bigint, unit_refund_amount decimal(18,2)""",
    "customers": f"""
        id bigint, person_type string, legal_name string, trade_name string, tax_id string,
        state_registration string, email string, phone string, is_active boolean, {_AUDIT_SCHEMA}""",
    "products": f"""
        id bigint, name string, description string, brand_id bigint, category_id bigint, ncm_code int,
        unit_of_measure string, is_active boolean, {_AUDIT_SCHEMA}""",
    "product_variants": f"""
        id bigint, product_id bigint, sku string, barcode_ean string, sale_price decimal(18,2),
        cost_price decimal(18,2), weight_kg decimal(12,3), icms_rate decimal(5,2), ipi_rate decimal(5,2),
        is_active boolean, {_AUDIT_SCHEMA}""",
    "categories": f"""
        id bigint, name string, slug string, parent_category_id bigint, is_active boolean, {_AUDIT_SCHEMA}""",
    "brands": f"id bigint, name string, country string, is_active boolean, {_AUDIT_SCHEMA}",
    "locations": f"""
        id bigint, name string, location_type string, postal_code string, street string, number int,
        complement string, district string, city string, state string, country string, is_active boolean,
        {_AUDIT_SCHEMA}""",
    "employees": f"""
        id bigint, full_name string, cpf string, email string, role string, primary_location_id bigint,
        hire_date timestamp_ntz, termination_date timestamp_ntz, is_active boolean, {_AUDIT_SCHEMA}""",
}

# Shorter table names commonly used in shop system exports.
ALIASES = {"shop_orders": "orders", "order_returns": "returns"}


def parquet_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a single Parquet file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


class RetailTables(Tables):
    """A directory's source tables by name, each loaded lazily from Parquet with a fallback to CSV."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name, SCHEMAS[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def _open(self, name: str, schema: str) -> DataFrame:
        for stem in (name, ALIASES.get(name, name)):
            if files.exists(self._spark, path := parquet_path(self._data_dir, stem)):
                return self._read_parquet(path, schema)
            if files.exists(self._spark, path := f"{self._data_dir}/{stem}.csv"):
                return scan_csv(self._spark, path, schema, multiline=True, strict=True)
        raise SourceError(
            f"{self._data_dir} holds neither {name}.parquet nor {name}.csv"
        )

    def _read_parquet(self, path: str, schema: str) -> DataFrame:
        table = StoredTable(self._spark, path)
        if not files.is_folder(self._spark, path) or table.schema() is None:
            return self._spark.read.schema(schema).parquet(path)
        # A table that was loaded from CSV has inferred types, which may be narrower than the declared ones.
        df = table.read()
        return df.select(
            *(
                df[field.name].cast(field.dataType)
                for field in StructType.fromDDL(schema)
            )
        )
