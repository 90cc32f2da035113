"""Builders for small test tables. All customers, products and locations are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    BRONZE_SALES,
    FIELDS,
    ORDER_LINES,
    STAGING_SALES,
    Table,
    ddl,
)

# An order line that passes every validation rule, in raw extract format.
DEFAULT_ORDER_LINE = {
    "order_id": "O-1",
    "order_date": "2016-03-07",
    "ship_date": "2017-12-31",
    "ship_mode": "Ground",
    "customer_id": "C-1",
    "customer_name": "Robin Vale",
    "segment": "Consumer",
    "country": "Northland",
    "city": "Oakby",
    "state": "Lakeshire",
    "postal_code": "01234",
    "region": "West",
    "product_id": "P-1",
    "category": "Furniture",
    "sub_category": "Chairs",
    "product_name": "Pine Chair",
    "sales": "100",
    "quantity": "2",
    "discount": "0.1",
    "profit": "20",
}

# Maps each SQL type to its Arrow type and string parser.
_ARROW_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), "True".__eq__),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(5,2)": (pa.decimal128(5, 2), Decimal),
    "decimal(18,4)": (pa.decimal128(18, 4), Decimal),
}


def line(row_id: object, **changes: object) -> dict:
    """Build an order line from the defaults, overriding the given fields."""
    return {"row_id": row_id, **DEFAULT_ORDER_LINE, **changes}


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a table's schema or a DDL string such as ``'a int, b string'``."""
    if isinstance(schema, Table):
        columns = schema.columns
    else:
        columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(_to_arrow_table(columns, rows), ddl(columns))


def create_order_lines_df(spark: SparkSession, *lines: Mapping) -> DataFrame:
    return create_df(spark, ORDER_LINES, lines)


def history(spark: SparkSession, *lines: Mapping) -> DataFrame:
    """Create a bronze sales DataFrame with sequential bronze ids starting at 1."""
    bronze_rows = (
        {"bronze_id": bronze_id, "load_timestamp": "2016-01-01", **row}
        for bronze_id, row in enumerate(lines, start=1)
    )
    return create_df(spark, BRONZE_SALES, bronze_rows)


def create_staged_df(spark: SparkSession, *lines: Mapping) -> DataFrame:
    """Create a staging sales DataFrame with sequential ids from 1. ``load_no`` defaults to 1."""
    staged_rows = (
        {"staged_id": n, "load_no": 1, **row} for n, row in enumerate(lines, start=1)
    )
    return create_df(spark, STAGING_SALES, staged_rows)


def to_csv_record(row: Mapping, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row[field] for field in FIELDS)
    return buffer.getvalue().removesuffix("\r\n")


def write_extract(directory: Path, filename: str, *lines: Mapping | str) -> str:
    """Write order lines or literal strings to a CSV extract and return its directory."""
    records = [row if isinstance(row, str) else to_csv_record(row) for row in lines]
    directory.mkdir(exist_ok=True)
    (directory / filename).write_bytes(
        "\n".join([",".join(FIELDS), *records, ""]).encode()
    )
    return str(directory)


def write_table(path: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(_to_arrow_table(table.columns, rows), path)


def write_tables(
    directory: Path, tables: Mapping[Table, Iterable[Mapping | tuple]]
) -> str:
    for table, rows in tables.items():
        write_table(directory / f"{table.name}.parquet", table, rows)
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars if one column is requested."""
    rows = sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    arrays = {}
    for name, sql_type in columns.items():
        arrow_type, parse = _ARROW_TYPES[sql_type]
        raw_values = (record.get(name) for record in records)
        arrays[name] = pa.array(
            [v if v is None else parse(str(v)) for v in raw_values], arrow_type
        )
    return pa.table(arrays)
