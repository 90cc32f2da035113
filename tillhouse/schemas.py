"""Order line fields and schemas for the tables shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(38,4)"

# Order line fields in extract column order, mapped to their target SQL types.
FIELD_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": MONEY,
    "quantity": "int",
    "discount": "decimal(5,2)",
    "profit": MONEY,
}
FIELDS = tuple(FIELD_TYPES)
RAW_FIELDS = dict.fromkeys(FIELDS, "string")
TEXT_FIELDS = tuple(
    field for field, sql_type in FIELD_TYPES.items() if sql_type == "string"
)
LOCATION_FIELDS = ("country", "city", "state", "postal_code", "region")
MEASURE_FIELDS = ("sales", "quantity", "discount", "profit")


def get_field_types(*fields: str) -> dict[str, str]:
    """Map the given order line fields to their target SQL types."""
    return {field: FIELD_TYPES[field] for field in fields}


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Schemas are always declared and never inferred.

    ``key`` is the primary key, and each ``unique`` column also identifies a row by itself. Those
    and the ``required`` columns are never null. Loads look rows up by the ``key``, ``unique`` and
    ``sought`` columns, so these are written with Parquet Bloom filters.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    sought: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    @property
    def path(self) -> str:
        """The table's directory, relative to the warehouse root."""
        return f"{self.layer}/{self.name}"


# Input tables provided by upstream systems.

EXTRACT_LINES = Table(
    "input",
    "extract_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)
STAGING_SALES = Table(
    "input", "staging_sales", {"staged_id": "bigint", "load_no": "int", **RAW_FIELDS}
)
BRONZE_SALES = Table(
    "input",
    "bronze_sales",
    {"bronze_id": "bigint", "load_timestamp": "timestamp_ntz", **RAW_FIELDS},
)
ORDER_LINES = Table("input", "order_lines", FIELD_TYPES)
KPI_REQUESTS = Table(
    "input",
    "kpi_requests",
    {
        "request_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "top_n": "int",
        "category": "string",
    },
)

# The star schema.

DIM_CUSTOMER = Table(
    "gold",
    "dim_customer",
    {
        "customer_key": "bigint",
        **get_field_types("customer_id", "customer_name", "segment"),
    },
    key=("customer_key",),
    unique=("customer_id",),
)
DIM_PRODUCT = Table(
    "gold",
    "dim_product",
    {
        "product_key": "bigint",
        **get_field_types("product_id", "category", "sub_category", "product_name"),
    },
    key=("product_key",),
    unique=("product_id",),
)
DIM_LOCATION = Table(
    "gold",
    "dim_location",
    {"location_key": "bigint", **get_field_types(*LOCATION_FIELDS)},
    key=("location_key",),
    required=("country",),
)
DIM_SHIP_MODE = Table(
    "gold",
    "dim_ship_mode",
    {"ship_mode_key": "bigint", **get_field_types("ship_mode")},
    key=("ship_mode_key",),
    unique=("ship_mode",),
)
DIM_DATE = Table(
    "gold",
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "day_number": "int",
        "month_number": "int",
        "month_name": "string",
        "quarter_number": "int",
        "year_number": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_key",),
    required=("full_date",),
)
DIMENSION_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION, DIM_SHIP_MODE, DIM_DATE)
FOREIGN_KEYS = {table.key[0]: table for table in DIMENSION_TABLES}
FACT_SALES = Table(
    "gold",
    "fact_sales",
    {
        **get_field_types("row_id", "order_id"),
        **dict.fromkeys(FOREIGN_KEYS, "bigint"),
        **get_field_types(*MEASURE_FIELDS),
    },
    key=("row_id",),
    required=("order_id", *FOREIGN_KEYS),
)
STAR_TABLES = (*DIMENSION_TABLES, FACT_SALES)
