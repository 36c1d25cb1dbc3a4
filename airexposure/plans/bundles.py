"""Loading downloaded archive bundles, to fill days that the report table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.operators.common import read_stored
from airexposure.plans.ingest import by_day, of_days, read_report_table, with_archive_day
from airexposure.schemas import REPORT_COLUMNS
from airexposure.session import apply_runtime_conf, default_location, fresh_storage
from airexposure.sources.bundles import unpack_bundles
from airexposure.sources.report_lines import parse_report_lines
from airexposure.sources.tables import archive_bundles

BUNDLES = "bundles"  # their delivery in the report table


def add_missing(rows: DataFrame, known: DataFrame, path: str, *by: str) -> None:
    """Append the different rows that aren't ``known`` yet; nulls compare as equal."""
    new = rows.subtract(known.select(*rows.columns))
    (by_day(new) if "archive_day" in by else new).write.mode("append").partitionBy(*by).parquet(path)


def load_archive_bundles(spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None,
                         unreadable: str | None = None) -> DataFrame:
    """Typed reports of all packed archives, each different one once.

    They are added to the report table, invalid lines to ``quarantine`` (archive, member, line) and the
    paths of bundles that can't be read to ``unreadable``.  Each of the three gets only what it lacks, so
    a day delivered again, in either format, or a repeated load changes nothing.
    """
    apply_runtime_conf(spark)
    table = table or default_location(spark, data_dir, "report_table")
    quarantine = quarantine or default_location(spark, data_dir, "bundle_quarantine")
    unreadable = unreadable or default_location(spark, data_dir, "unreadable_bundles")
    staged = fresh_storage(spark, "unpacked_bundles")
    parse_report_lines(unpack_bundles(archive_bundles(spark, data_dir))).write.parquet(staged)
    lines = spark.read.parquet(staged)

    reports = lines.where("status = 'valid'").select(*REPORT_COLUMNS).distinct()
    stored = with_archive_day(reports).withColumns({"line_no": F.lit(None).cast("bigint"), "delivery": F.lit(BUNDLES)})
    known = of_days(read_report_table(spark, table, BUNDLES), with_archive_day(lines.select("archive").distinct()))
    add_missing(stored, known, table, "archive_day", "delivery")
    add_missing(lines.where("status = 'invalid'").select("member", "line", "archive"),
                read_stored(spark, quarantine, "member string, line string, archive string"), quarantine, "archive")
    add_missing(lines.where("member is null").select("path"), read_stored(spark, unreadable, "path string"), unreadable)
    return reports
