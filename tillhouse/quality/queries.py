"""Entry points that run each data quality check on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.dimensions import find_attribute_conflicts
from tillhouse.layers.staging import audit_files
from tillhouse.quality import integrity, lines, raw, spellings
from tillhouse.schemas import (
    BRONZE_SALES,
    EXTRACT_LINES,
    ORDER_LINES,
    STAGING_SALES,
    STAR_TABLES,
)
from tillhouse.sources.tables import read_table
from tillhouse.star import Star


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extract file will load, and its first malformed line."""
    return audit_files(read_table(spark, data_dir, EXTRACT_LINES))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded, distinct and over-length values in each bronze field."""
    return raw.profile_columns(read_table(spark, data_dir, BRONZE_SALES))


def conversion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze values that type conversion would silently turn into nulls."""
    return raw.find_conversion_failures(read_table(spark, data_dir, BRONZE_SALES))


def row_id_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row IDs that have more than one string representation in bronze."""
    return raw.find_colliding_row_ids(read_table(spark, data_dir, BRONZE_SALES))


def ignored_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged corrections that the bronze load would ignore, one row per changed field."""
    staged_df = read_table(spark, data_dir, STAGING_SALES)
    return raw.find_ignored_corrections(
        staged_df, read_table(spark, data_dir, BRONZE_SALES)
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that a build would load, and those it would drop at each step."""
    return raw.reconcile_history(read_table(spark, data_dir, BRONZE_SALES))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged order lines by reason."""
    return lines.summarize_flags(read_table(spark, data_dir, ORDER_LINES))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each field of the typed order lines."""
    return lines.count_missing_values(read_table(spark, data_dir, ORDER_LINES))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the order lines that reach the fact table, and those rejected for each reason."""
    return lines.reconcile_load(read_table(spark, data_dir, ORDER_LINES))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products recorded under more than one name."""
    return lines.find_name_conflicts(read_table(spark, data_dir, ORDER_LINES))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs with conflicting attributes across order lines."""
    return find_attribute_conflicts(read_table(spark, data_dir, ORDER_LINES))


def duplicate_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines duplicated under a different row ID."""
    return lines.find_duplicate_lines(read_table(spark, data_dir, ORDER_LINES))


def case_variant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and names that differ only in case."""
    return spellings.find_case_variants(read_table(spark, data_dir, ORDER_LINES))


def usual_spelling_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with case variants normalized to their canonical spelling."""
    return spellings.normalize_spellings(read_table(spark, data_dir, ORDER_LINES))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the published fact table that have no matching dimension row."""
    return integrity.foreign_key_orphans(Star.in_folder(spark, data_dir))


def order_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published orders that span multiple customers, locations, ship modes or dates."""
    return integrity.find_inconsistent_orders(Star.in_folder(spark, data_dir))


def star_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique, not-null and foreign key violations in the published star schema."""
    return integrity.star_violations(Star.in_folder(spark, data_dir))


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the published star schema."""
    star = Star.in_folder(spark, data_dir)
    return integrity.row_counts({table.name: star[table] for table in STAR_TABLES})
