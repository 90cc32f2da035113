"""Tests for reading and staging CSV extracts. The malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
from random import Random

import pytest

from tests.builders import to_csv_record, write_extract, create_df, line, values
from tests.odd_rows import MALFORMED_RECORDS
from tillhouse.layers.staging import (
    REJECTED_FILES,
    STAGING,
    load_staging,
    get_staging_fingerprint,
)
from tillhouse.schemas import EXTRACT_LINES, FIELDS
from tillhouse.sources.extracts import read_extract_lines, write_extracts


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip(warehouse, tmp_path, quoting):
    rng = Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "#",
        "'",
        "a",
        "é",
        "\ufeff",
        "\0",
        "null",
    ]
    rows = [
        {field: "".join(rng.choices(tokens, k=rng.randrange(5))) for field in FIELDS}
        for _ in range(300)
    ]
    input_dir = write_extract(
        tmp_path / "in", "a.csv", *(to_csv_record(row, quoting) + "\r" for row in rows)
    )
    assert values(load_staging(warehouse, input_dir)) == [
        ("a.csv", line_no, *(text or None for text in row.values()))
        for line_no, row in enumerate(rows, start=2)
    ]


def test_rejects_only_files_with_malformed_records(warehouse, tmp_path, caplog):
    input_dir = write_extract(tmp_path / "in", "good.csv", line(1))
    malformed_files = [f"bad-{i}.csv" for i in range(len(MALFORMED_RECORDS))]
    for name, record in zip(malformed_files, MALFORMED_RECORDS):
        write_extract(tmp_path / "in", name, line(2), record, line(3))

    assert values(load_staging(warehouse, input_dir), "row_id") == ["1"]
    assert values(warehouse.read(REJECTED_FILES)) == [
        (name, 3, 1, 3) for name in malformed_files
    ]
    assert all(name in caplog.text for name in malformed_files)


def test_load_overwrites_staging_table(warehouse, tmp_path):
    load_staging(warehouse, write_extract(tmp_path / "monday", "a.csv", line(1)))
    load_staging(
        warehouse, write_extract(tmp_path / "tuesday", "a.csv", line(2), line(2))
    )
    assert values(warehouse.read(STAGING), "row_id") == ["2", "2"]


def test_fingerprint_depends_only_on_accepted_records(warehouse, tmp_path):
    def load_and_fingerprint(dir_name: str, *lines: dict) -> str:
        load_staging(warehouse, write_extract(tmp_path / dir_name, "a.csv", *lines))
        return get_staging_fingerprint(warehouse)

    first_fingerprint = load_and_fingerprint("first", line(1), line(2))
    write_extract(tmp_path / "again", "bad.csv", line(3), MALFORMED_RECORDS[0])
    assert load_and_fingerprint("again", line(1), line(2)) == first_fingerprint
    assert load_and_fingerprint("reordered", line(2), line(1)) != first_fingerprint
    assert load_and_fingerprint("empty") == "0"


def test_preserves_line_numbers_across_input_splits(spark_at_scale, tmp_path):
    lines = [
        f"{line_no} " + "x" * (5000 if line_no == 50 else 80)
        for line_no in range(2, 300)
    ]
    input_dir = write_extract(tmp_path / "in box", "a b.csv", *lines)
    assert values(read_extract_lines(spark_at_scale, input_dir))[1:] == [
        ("a b.csv", line_no, text) for line_no, text in enumerate(lines, start=2)
    ]


def test_reads_compressed_extracts(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"header\nfirst\nlast"))
    lines_df = read_extract_lines(spark, str(tmp_path))
    assert values(lines_df, "line_no", "line_text") == [
        (1, "header"),
        (2, "first"),
        (3, "last"),
    ]


def test_partitioned_extract_is_read_as_single_file(spark, tmp_path):
    lines = [("long.csv", line_no, f"line {line_no}") for line_no in range(1, 125)]
    write_extracts(
        create_df(spark, EXTRACT_LINES, lines[::-1]), str(tmp_path), lines_per_part=10
    )
    assert len(list(tmp_path.glob("*/part=*"))) == 13
    assert values(read_extract_lines(spark, str(tmp_path))) == lines


def test_hidden_file_is_reported_as_rejected(warehouse, tmp_path):
    write_extract(tmp_path / "in", "_late.csv", line(1))
    staged_df = load_staging(
        warehouse, write_extract(tmp_path / "in", "a.csv", line(2))
    )
    assert values(staged_df, "row_id") == ["2"]
    assert values(warehouse.read(REJECTED_FILES)) == [("_late.csv", None, None, None)]
