"""Cleaning, gridding and thinning of position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airexposure.functions.grid import cell_centre, cell_index
from airexposure.schemas import REPORT_COLUMNS


def plausible_fix() -> Column:
    """An airborne fix of an identified aircraft.

    Positive altitude, both coordinates, a registration that is neither
    empty nor the call sign, no stale flag at all and a call sign explicitly
    not suspect.  Null logic is deliberate: a null call sign or suspect flag
    drops the report, and a stale flag of ``false`` drops it like ``true``.
    """
    return (
        (F.col("GAlt") > 0)
        & F.col("Lat").isNotNull() & F.col("Long").isNotNull()
        & F.col("Reg").isNotNull() & (F.col("Reg") != "") & (F.col("Reg") != F.col("Call"))
        & F.col("PosStale").isNull()
        & (F.col("CallSus") == F.lit(False))
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    return reports.where(plausible_fix())


def clean_reports_with_operator(reports: DataFrame) -> DataFrame:
    """Clean reports that name an airline; an empty airline name is kept."""
    return reports.where(plausible_fix() & F.col("Op").isNotNull())


def clean_reports_timed(reports: DataFrame) -> DataFrame:
    """Clean, airline-named reports with a positive report time."""
    return reports.where(plausible_fix() & F.col("Op").isNotNull() & (F.col("PosTime") > 0))


def cleaning_outcome() -> Column:
    """The first cleaning rule that removes a report, or 'kept'."""
    return (F.when(~F.coalesce(F.col("GAlt") > 0, F.lit(False)), "altitude")
            .when(F.col("Lat").isNull() | F.col("Long").isNull(), "position")
            .when(F.coalesce(F.col("Reg"), F.lit("")) == "", "registration")
            .when(F.coalesce(F.col("Call") == F.col("Reg"), F.lit(True)), "call_sign")
            .when(F.col("PosStale").isNotNull(), "stale")
            .when(F.coalesce(F.col("CallSus"), F.lit(True)), "suspect")
            .when(F.col("Op").isNull(), "no_airline")
            .otherwise("kept"))


def reports_in_month(reports: DataFrame, month: str = "2025-12") -> DataFrame:
    """Reports delivered in the archives of one month (by archive name, not report time)."""
    return reports.where(F.col("archive").startswith(F.lit(f"{month}-")))


def archive_day(archive: Column) -> Column:
    """The day an archive file is named after (``yyyy-MM-dd`` prefix)."""
    return F.try_to_date(F.substring(archive, 1, 10), "yyyy-MM-dd")


def assign_cells(reports: DataFrame, size: float = 0.5) -> DataFrame:
    """Located reports with integer cell indices and the cell centre."""
    located = reports.where(F.col("Lat").isNotNull() & F.col("Long").isNotNull())
    lat_idx, lon_idx = cell_index(F.col("Lat"), size), cell_index(F.col("Long"), size)
    return located.select(
        "Id", "PosTime", "Lat", "Long",
        lat_idx.alias("lat_idx"), lon_idx.alias("lon_idx"),
        cell_centre(lat_idx, size).alias("cell_lat"),
        cell_centre(lon_idx, size).alias("cell_lon"),
    )


def assign_cells_one_degree(reports: DataFrame) -> DataFrame:
    """Located reports on the coarse 1-degree exploration grid."""
    located = reports.where(F.col("Lat").isNotNull() & F.col("Long").isNotNull())
    return located.select(
        "Id", "PosTime", "Lat", "Long",
        (F.floor("Lat") + F.lit(0.5)).alias("cell_lat"),
        (F.floor("Long") + F.lit(0.5)).alias("cell_lon"),
    )


def dedupe_per_minute(reports: DataFrame, keys: tuple[str, ...] = ("Reg",),
                      bucket_ms: int = 60_000) -> DataFrame:
    """Keep one report per key and minute: the earliest, ties by the other columns.

    Implemented as a ``min`` over a struct ordered (PosTime, other columns in
    table order), so Spark combines partial minima map-side and no group is
    ever gathered in one place.  Struct ordering puts nulls first and
    compares strings by code point; exact repeats collapse to one row.  A
    null report time forms its own group per key.
    """
    bucket = F.floor(F.col("PosTime") / F.lit(bucket_ms)).alias("_bucket")
    order = ["PosTime"] + [c for c in REPORT_COLUMNS if c != "PosTime"]
    best = F.min(F.struct(*order)).alias("_best")
    thinned = reports.groupBy(*keys, bucket).agg(best)
    return thinned.select(*[F.col("_best")[c].alias(c) for c in REPORT_COLUMNS])
