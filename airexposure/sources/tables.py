"""Declared-schema readers of the typed input tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Reading with
the declared schema keeps column pruning and filter pushdown intact and
fails fast when a delivery changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airexposure.schemas import (
    ARCHIVE_BUNDLE_SCHEMA,
    ARCHIVE_LISTING_SCHEMA,
    POSITION_REPORT_SCHEMA,
    REPORT_LINE_SCHEMA,
    SIGMET_FEATURE_SCHEMA,
)

POSITION_REPORTS = "position_reports"
REPORT_LINES = "report_lines"
SIGMET_FEATURES = "sigmet_features"
ARCHIVE_LISTING = "archive_listing"
ARCHIVE_BUNDLES = "archive_bundles"

SCHEMAS = {
    POSITION_REPORTS: POSITION_REPORT_SCHEMA,
    REPORT_LINES: REPORT_LINE_SCHEMA,
    SIGMET_FEATURES: SIGMET_FEATURE_SCHEMA,
    ARCHIVE_LISTING: ARCHIVE_LISTING_SCHEMA,
    ARCHIVE_BUNDLES: ARCHIVE_BUNDLE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POSITION_REPORTS)


def sigmet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SIGMET_FEATURES)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_LINES)


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_LISTING)


def archive_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_BUNDLES)
