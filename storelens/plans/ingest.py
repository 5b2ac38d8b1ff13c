"""Reading exported catalogue and review CSV files kept as text lines in ``raw_csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS, REVIEW_NUMBER_COLUMNS
from storelens.sources import csv_lines
from storelens.sources.tables import load_table

CATALOG_FILES = "apps/"
REVIEW_FILES = "reviews/"


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_csv_lines")


def ingest_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records as 13 string columns bound by position, keyed by (file, line_no)."""
    return csv_lines.parse_records(lines_table(spark, data_dir), CATALOG_FILES, CATALOG_COLUMNS)


def ingest_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records with the two sentiment numbers typed; records with a bad number voided."""
    records = csv_lines.parse_records(lines_table(spark, data_dir), REVIEW_FILES, REVIEW_COLUMNS)
    return csv_lines.void_unreadable_records(records, REVIEW_COLUMNS, REVIEW_NUMBER_COLUMNS)


def ingest_reviews_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records named by their file's header line, typed by what every value in a column fits."""
    lines = lines_table(spark, data_dir)
    records, names = csv_lines.parse_by_header(lines, REVIEW_FILES, REVIEW_COLUMNS)
    return csv_lines.cast_inferred(records, csv_lines.infer_types(records, names))

