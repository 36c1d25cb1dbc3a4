"""Reading raw report files: one JSON record a line, in a folder for each archive day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.schemas import REPORT_FIELDS
from airexposure.sources.report_lines import parse_report_lines


def load_report_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Typed reports of the files under the folders that ``pattern`` names.

    ``/data/reports/2025-11-*`` reads one month.  A folder bears its archive's
    name, alone or as ``archive=<name>``.  Each valid line gives one row,
    repeated lines too; blank and invalid lines give none.
    """
    folder = F.regexp_extract(F.col("_metadata.file_path"), "/(?:archive=)?([^/]+)/[^/]+$", 1)
    lines = (spark.read.option("recursiveFileLookup", True).text(pattern)
             .select(F.col("value").alias("line"), folder.alias("archive")))
    return (parse_report_lines(lines).where(F.col("status") == "valid")
            .select(*[f.name for f in REPORT_FIELDS], "archive"))
