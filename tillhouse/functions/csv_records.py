"""Validate and parse single-line CSV records (RFC 4180)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv

from tillhouse.schemas import FIELDS, ddl

# A quoted or unquoted field. Possessive quantifiers keep matching linear on very long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
PARSER_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def is_record(line_col: str, fields: Sequence[str] = FIELDS) -> Column:
    """Check whether the line is exactly one well-formed record with the expected field count."""
    record_pattern = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    return expr(f"{_strip_carriage_return(line_col)} RLIKE r'{record_pattern}'")


def parse_csv_record(line_col: str, fields: Sequence[str] = FIELDS) -> Column:
    """Parse a well-formed line into a struct of raw strings, with null for empty fields."""
    # The parser strips a byte order mark (BOM) at the start of its input. Prepend an empty
    # field to preserve a BOM that is part of the first value.
    padded_line = expr(f"concat(',', {_strip_carriage_return(line_col)})")
    schema = ddl(dict.fromkeys(["_lead", *fields], "string"))
    return from_csv(padded_line, schema, PARSER_OPTIONS)


def _strip_carriage_return(line_col: str) -> str:
    return f"if(endswith({line_col}, char(13)), left({line_col}, length({line_col}) - 1), {line_col})"
