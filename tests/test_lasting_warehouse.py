"""Repeated job runs against a persistent warehouse: incremental loads, retries and recovery."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tests.builders import write_extract, history, line, values, write_tables
from tests.comparison import assert_matches_sql, connect
from tests.odd_rows import date_row
from tillhouse import schemas
from tillhouse.catalog import QUERIES
from tillhouse.functions.sql import COMPLETE, INVALID, TYPED_FIELDS
from tillhouse.layers import bronze, gold
from tillhouse.layers.checked_loads import LOAD_ATTEMPTS, REJECTED_LINES
from tillhouse.layers.silver import SILVER
from tillhouse.plans import compaction
from tillhouse.plans.build import rebuild_from_bronze
from tillhouse.plans.monthly import MONTHLY_FIGURES
from tillhouse.plans.sql import CONSOLIDATED_MONTHS
from tillhouse.quality.integrity import IntegrityError
from tillhouse.schemas import BRONZE_SALES, FACT_SALES, STAGING_SALES
from tillhouse.sources.extracts import read_extract_lines
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star
from tillhouse.streaming.ingest import QUARANTINED_LINES, load_files
from tillhouse.streaming.sql import MERGED_FACT_LINES, STREAM_CSV_LANDING


def test_bronze_append_is_idempotent(spark, warehouse, tmp_path):
    for ids in ((2, 3), (4, None), (4, None)):
        tables = {
            BRONZE_SALES: [line(1, bronze_id=1)],
            STAGING_SALES: [line(row_id, staged_id=n) for n, row_id in enumerate(ids)],
        }
        data_dir = write_tables(tmp_path, tables)
        assert (
            QUERIES["bronze_incremental_append"](
                spark, data_dir, warehouse.root
            ).count()
            == 2
        )
    bronze_df = Warehouse(spark, warehouse.root).read(bronze.BRONZE)
    assert values(bronze_df, "row_id") == [None, "1", "2", "3", "4"]


def test_restating_one_month_preserves_other_months(spark, warehouse, tmp_path):
    day = date_row(date(2016, 1, 4))
    star = {schemas.DIM_DATE: [day], FACT_SALES: [line(1, date_key=day[0])]}
    results = []
    for month in (3, 5, 5):
        lines = {schemas.ORDER_LINES: [line(month, order_date=f"2016-0{month}-01")]}
        data_dir = write_tables(tmp_path, star | lines)
        results.append(
            values(QUERIES["monthly_kpi_restatement"](spark, data_dir, warehouse.root))
        )
    assert results[1] == results[2]
    monthly_df = Warehouse(spark, warehouse.root).read(MONTHLY_FIGURES)
    assert values(monthly_df, "month_number") == [1, 3, 5]


def test_interrupted_silver_merge_does_not_roll_back(
    spark, warehouse, tmp_path, stop_after_writing
):
    rows = [line(n, bronze_id=n, load_timestamp=f"201{n}-01-01") for n in (6, 7)]
    data_dir = write_tables(tmp_path, {BRONZE_SALES: rows})
    QUERIES["silver_incremental_merge"](spark, data_dir, warehouse.root)
    with stop_after_writing(SILVER):
        QUERIES["silver_incremental_merge"](spark, data_dir, warehouse.root)
    assert values(Warehouse(spark, warehouse.root).read(SILVER), "row_id") == [6, 7]
    assert QUERIES["silver_incremental_merge"](
        spark, data_dir, warehouse.root
    ).isEmpty()


def test_stream_resumes_after_interruption(
    spark, warehouse, odd_tables, stop_after_writing
):
    with stop_after_writing(QUARANTINED_LINES, skip=1):
        QUERIES["stream_csv_landing"](spark, odd_tables, warehouse.root)
    result = QUERIES["stream_csv_landing"](spark, odd_tables, warehouse.root)
    assert_matches_sql(result, odd_tables, STREAM_CSV_LANDING)


def count_rows_read(spark, job) -> int:
    """Run the job and return the total input record count across its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    job()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for info in jobs for stage in info.stageIds}
    return sum(
        store.lastStageAttempt(s).inputRecords()
        for s in stages
        if tracker.getStageInfo(s)
    )


def test_incremental_load_scan_does_not_scale_with_history_size(spark, tmp_path):
    input_dir = write_extract(
        tmp_path / "inbox", "a.csv", line(10**9, order_date="2016-03-08")
    )
    rows_read = []
    for size in (3_000, 30_000):
        warehouse = Warehouse(spark, str(tmp_path / str(size)))
        id_columns = {
            "row_id": expr("string(bronze_id)"),
            "customer_id": expr("'C-' || if(bronze_id % 3 = 0, 1, bronze_id % 200)"),
        }
        bronze_ids = explode(sequence(lit(1), lit(size)))
        raw_df = (
            history(spark, line(1))
            .withColumn("bronze_id", bronze_ids)
            .withColumns(id_columns)
        )
        bronze.import_history(warehouse, raw_df)
        rebuild_from_bronze(warehouse)
        rows_read.append(
            count_rows_read(
                spark,
                lambda: load_files(warehouse, read_extract_lines(spark, input_dir)),
            )
        )
        assert warehouse.read(FACT_SALES).count() == size + 1
    assert 0 < rows_read[1] < 1.5 * rows_read[0]


def expected_violations(batch: list[dict], existing_ids: dict[str, set]) -> list[tuple]:
    """Return per-row flags: (missing value, duplicate row ID, conflicting dimension attributes)."""
    id_counts = Counter(row["row_id"] for row in batch)
    variants = defaultdict(set)
    attributes_by_key = {"customer_id": "buyer", "product_id": "article"}
    for row, (key, attributes) in product(batch, attributes_by_key.items()):
        if row[key] is not None and row[key] not in existing_ids[key]:
            variants[key, row[key]].add(row[attributes])
    return [
        (
            not row["complete"],
            row["row_id"] in existing_ids["row_id"]
            or row["has_id"]
            and id_counts[row["row_id"]] > 1,
            any(len(variants[key, row[key]]) > 1 for key in attributes_by_key),
        )
        for row in batch
    ]


def expected_attempts(data_dir: str) -> list[tuple]:
    tables = {
        "row_id": "fact_sales",
        "customer_id": "dim_customer",
        "product_id": "dim_product",
    }
    with connect(data_dir) as connection:
        typed = connection.sql(f"""
            SELECT *, (customer_name, segment) AS buyer, (category, sub_category) AS article,
                row_id IS NOT NULL AS has_id, has_id AND {COMPLETE} AS complete,
                NOT {INVALID} AS valid
            FROM (SELECT load_no, {TYPED_FIELDS} FROM staging_sales)""")
        lines = [dict(zip(typed.columns, row)) for row in typed.fetchall()]
        existing_ids = {
            name: {
                value
                for (value,) in connection.sql(f"SELECT {name} FROM {table}").fetchall()
            }
            for name, table in tables.items()
        }
    attempts = []
    for load_no in sorted({row["load_no"] for row in lines}):
        batch = [row for row in lines if row["load_no"] == load_no and row["valid"]]
        for attempt_no in (1, 2):
            violations = expected_violations(batch, existing_ids)
            if published := not any(map(any, violations)):
                existing_ids = {
                    name: ids | {row[name] for row in batch}
                    for name, ids in existing_ids.items()
                }
            violation_counts = (sum(flags[i] for flags in violations) for i in range(3))
            table_sizes = map(len, existing_ids.values())
            attempts.append(
                (
                    load_no,
                    attempt_no,
                    len(batch),
                    *violation_counts,
                    published,
                    *table_sizes,
                )
            )
            if published:
                break
            batch = [row for row, flags in zip(batch, violations) if not any(flags)]
    return attempts


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_checked_loads_resume_and_match_reference_implementation(
    spark, request, tables, warehouse, stop_after_writing
):
    data_dir = request.getfixturevalue(tables)
    with stop_after_writing(LOAD_ATTEMPTS, skip=1):
        QUERIES["checked_star_loads"](spark, data_dir, warehouse.root)
    attempts_df = QUERIES["checked_star_loads"](spark, data_dir, warehouse.root)
    assert values(attempts_df) == expected_attempts(data_dir)
    rejected_count = Warehouse(spark, warehouse.root).read(REJECTED_LINES).count()
    inserted_count = sum(values(attempts_df.filter("published"), "offered_rows"))
    assert (
        inserted_count + rejected_count
        == read_table(spark, data_dir, STAGING_SALES).count()
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_stored_settings_apply_to_subsequent_loads(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES["warehouse_stored_settings"](spark, data_dir)
    natural_keys = {
        "customer_key": ["customer_id"],
        "product_key": ["product_id"],
        "location_key": schemas.LOCATION_FIELDS,
        "ship_mode_key": ["ship_mode"],
    }
    assert_matches_sql(result.drop(*natural_keys), data_dir, MERGED_FACT_LINES)
    for surrogate_key, fields in natural_keys.items():
        pairs = set(values(result, surrogate_key, f"struct({', '.join(fields)})"))
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({natural_key for _, natural_key in pairs})
        )


def test_compaction_is_resumable_idempotent_and_enables_file_skipping(
    spark, warehouse, odd_tables, stop_after_writing
):
    with stop_after_writing(FACT_SALES, skip=1):
        QUERIES["warehouse_compaction"](spark, odd_tables, warehouse.root)
    result = QUERIES["warehouse_compaction"](spark, odd_tables, warehouse.root)
    assert_matches_sql(
        result.drop("files_before", "files_after"), odd_tables, CONSOLIDATED_MONTHS
    )
    assert values(result, "max(files_before) > 5", "max(files_after)") == [(True, 1)]

    warehouse = Warehouse(spark, warehouse.root)
    files = warehouse.read(FACT_SALES).inputFiles()
    compaction.compact_tables(warehouse)
    assert warehouse.read(FACT_SALES).inputFiles() == files
    leap_day = col("full_date") == date(2016, 2, 29)
    scanned_files = set(
        Star.in_warehouse(warehouse).lines_on(leap_day).inputFiles()
    ) & set(files)
    assert ["month=2016-02" in file for file in scanned_files] == [True]

    gold.merge_into_star(warehouse, read_table(spark, odd_tables, schemas.ORDER_LINES))
    star = Star.in_warehouse(warehouse)
    for predicate in (leap_day, lit(True)):
        assert values(star.lines_on(predicate)) == values(
            star.lines("full_date").filter(predicate)
        )


def test_compaction_that_changes_rows_is_not_published(spark, warehouse, monkeypatch):
    bronze.import_history(warehouse, history(spark, line(1), line(2)))
    original = compaction._in_files
    monkeypatch.setattr(
        compaction, "_in_files", lambda *args: original(*args).replace("100", "1")
    )
    with pytest.raises(IntegrityError):
        compaction.compact_tables(warehouse)
    assert values(Warehouse(spark, warehouse.root).read(bronze.BRONZE), "sales") == [
        "100",
        "100",
    ]
