"""Jobs over the advisory features: validity, rings, bounds and cell cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.functions.geometry import first_ring_candidate, well_formed_ring
from airexposure.operators import advisories as adv
from airexposure.operators import cover as cv
from airexposure.session import default_location, fresh_storage
from airexposure.sources.advisory_files import scan_advisory_files, write_advisory_days
from airexposure.sources.tables import sigmet_features


def flatten_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, named advisory rows with their file date."""
    return adv.flatten_advisories(sigmet_features(spark, data_dir))


def enrich_advisory_validity(spark: SparkSession, data_dir: str, output: str | None = None,
                             rejects_output: str | None = None) -> DataFrame:
    """Validity instants of every advisory row.

    The advisories are written back as one feature collection per day file
    with ``v_from``/``v_to`` added, and the rejected bulletins are listed
    with their reason; both go to the default storage unless a folder is given.
    """
    enriched = adv.with_validity(sigmet_features(spark, data_dir))
    write_advisory_days(enriched, output or default_location(spark, data_dir, "advisory_days"))
    (adv.validity_rejects(sigmet_features(spark, data_dir)).write.mode("overwrite")
     .json(rejects_output or default_location(spark, data_dir, "advisory_rejects")))
    return enriched.select("file_name", "feature_no", "from_ms", "to_ms")


def advisory_day_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The advisories as the weather jobs find them in the day files that :func:`enrich_advisory_validity` writes."""
    output = output or fresh_storage(spark, "advisory_days")
    write_advisory_days(adv.with_validity(sigmet_features(spark, data_dir)), output)
    ring = well_formed_ring(first_ring_candidate(F.col("geometry.coordinates")))
    return scan_advisory_files(spark, output).select(
        "file_name", "properties.hazard", "properties.base", "properties.top", F.col("properties.v_from").alias("from_ms"),
        F.col("properties.v_to").alias("to_ms"), F.col("properties.rawSigmet").alias("raw_text"), ring.alias("ring"))


def advisories_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisories with both validity instants."""
    return adv.advisories_timed(sigmet_features(spark, data_dir))


def advisories_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed advisories that state both altitude limits."""
    return adv.advisories_banded(sigmet_features(spark, data_dir))


def advisory_area_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisories with an area outline, and that outline."""
    return adv.area_rings(sigmet_features(spark, data_dir))


def advisory_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective ceiling and hazard code of each advisory."""
    return adv.advisory_ceilings(sigmet_features(spark, data_dir))


def validity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end tokens of each validity clause."""
    return adv.validity_tokens(sigmet_features(spark, data_dir))


def validity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity dates by the file-day rollover rule."""
    return adv.validity_dates(sigmet_features(spark, data_dir), "fixed")


def validity_dates_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity dates resolved to the nearest date with the token's day."""
    return adv.validity_dates(sigmet_features(spark, data_dir), "nearest")


def advisory_validity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulletins whose validity could not be derived, with the reason."""
    return adv.validity_rejects(sigmet_features(spark, data_dir))


def advisory_polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed ring size, bounding box and corner cells of each area."""
    return cv.polygon_bounds(adv.area_rings(sigmet_features(spark, data_dir)))


def advisory_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose centre lies in each area, last box row and column untested."""
    return cv.cover_output(cv.cell_cover(adv.area_rings(sigmet_features(spark, data_dir))))


def advisory_cell_cover_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell cover that also tests the last row and column of the box."""
    return cv.cover_output(cv.cell_cover(adv.area_rings(sigmet_features(spark, data_dir)),
                                         inclusive=True))
