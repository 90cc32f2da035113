"""DuckDB SQL versions of the type conversions and business rules, for the packages' ``sql`` modules.

The library never runs this SQL. Tests use it to validate each job against a second engine, so it
deliberately shares no expressions with the Spark code.
"""

from __future__ import annotations

from tillhouse.schemas import FIELD_TYPES, FIELDS

ALL_FIELDS = ", ".join(FIELDS)

INVALID = """coalesce(
    quantity <= 0 OR discount < 0 OR discount > 1 OR sales < 0 OR ship_date < order_date, false)"""
COMPLETE = """order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND ship_mode IS NOT NULL AND country IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL AND region IS NOT NULL"""
LOADABLE = f"NOT {INVALID} AND {COMPLETE}"
VALID_LINES = f"(SELECT * FROM order_lines WHERE NOT {INVALID})"
NEWEST_FIRST = "order_date DESC NULLS LAST, row_id DESC NULLS LAST"

DISCOUNT_BAND = """
    CASE WHEN discount = 0 THEN 'No discount'
         WHEN discount <= 0.20 THEN 'Light (up to 20%)'
         WHEN discount <= 0.50 THEN 'Moderate (21-50%)'
         ELSE 'Heavy (over 50%)' END"""


def safe_divide(dividend: str, divisor: str) -> str:
    return f"(({dividend})::DOUBLE / nullif(({divisor})::DOUBLE, 0))"


def convert_field(field: str) -> str:
    """Return a SQL expression that casts a raw field to its schema type."""
    text = f"trim({field}, ' ')"
    sql_type = FIELD_TYPES[field]
    if sql_type == "string":
        return f"nullif({text}, '')"
    if sql_type == "date":
        return rf"""CASE
            WHEN regexp_matches({text}, '^0000-|/0000$') THEN NULL
            WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE)
            WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}')
                THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if "decimal" in sql_type
        else r"[+-]?\d+"
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"


TYPED_FIELDS = ", ".join(f"{convert_field(field)} AS {field}" for field in FIELDS)

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_CSV_VALUES = ", ".join(
    f"""nullif(CASE WHEN starts_with(cells[{index}], '"')
        THEN replace(cells[{index}][2:-2], '""', '"') ELSE cells[{index}] END, '') AS {field}"""
    for index, field in enumerate(FIELDS, start=1)
)
# All non-header lines of extract_lines. Fields are parsed only for well-formed lines.
PARSED_LINES = rf"""(
    SELECT file_name, line_no, well_formed, {_CSV_VALUES}
    FROM (
        SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS record,
            regexp_full_match(record, '{_CSV_FIELD}(?:,{_CSV_FIELD}){{20}}') AS well_formed,
            CASE WHEN well_formed THEN regexp_extract_all(record || ',', '({_CSV_FIELD}),', 1) END
                AS cells
        FROM extract_lines WHERE line_no <> 1))"""
