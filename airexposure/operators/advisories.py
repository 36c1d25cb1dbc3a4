"""Advisory preparation: flattening, validity, area rings and ceilings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.functions import validity as V
from airexposure.functions.geometry import first_ring_candidate, well_formed_ring
from airexposure.operators.common import fence, spread

VALIDITY_COLUMNS = ("file_date", "from_token", "to_token", "from_date", "to_date",
                    "from_ms", "to_ms", "reject_reason")

DEFAULT_CEILING = 100_000


def flatten_advisories(features: DataFrame) -> DataFrame:
    """One flat, named row per delivered feature, repeats kept."""
    return features.select(
        "file_name", "feature_no",
        V.file_date(F.col("file_name")).alias("file_date"),
        F.col("properties.rawSigmet").alias("raw_text"),
        F.col("properties.hazard").alias("hazard"),
        F.col("properties.base").alias("base"),
        F.col("properties.top").alias("top"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )


def with_validity(features: DataFrame) -> DataFrame:
    """Add file_date, tokens, dates, from_ms, to_ms and reject_reason."""
    raw = features.withColumn("_raw_text", F.col("properties.rawSigmet"))
    enriched = V.with_validity_columns(raw, "_raw_text", "file_name").drop("_raw_text")
    return fence(enriched, list(VALIDITY_COLUMNS))


def validity_tokens(features: DataFrame) -> DataFrame:
    from_token, to_token = V.tokens(F.col("properties.rawSigmet"))
    return features.select("file_name", "feature_no",
                           from_token.alias("from_token"), to_token.alias("to_token"))


def validity_dates(features: DataFrame, rollover: str = "fixed") -> DataFrame:
    """Validity dates by the file-day rule, or by the nearest matching day."""
    from_token, to_token = V.tokens(F.col("properties.rawSigmet"))
    day = V.file_date(F.col("file_name"))
    if rollover == "fixed":
        from_date, to_date = V.token_date(from_token, day, -1), V.token_date(to_token, day, 1)
    elif rollover == "nearest":
        from_date, to_date = V.nearest_token_date(from_token, day), V.nearest_token_date(to_token, day)
    else:
        raise ValueError(f"unknown rollover rule {rollover!r}")
    return features.select("file_name", "feature_no",
                           from_date.alias("from_date"), to_date.alias("to_date"))


def validity_instants(features: DataFrame) -> DataFrame:
    return with_validity(features).select("file_name", "feature_no", "from_ms", "to_ms")


def validity_rejects(features: DataFrame) -> DataFrame:
    """Bulletins whose validity could not be derived, with the first failing reason."""
    return (with_validity(features)
            .where(F.col("from_ms").isNull() | F.col("to_ms").isNull())
            .select("file_name", "feature_no", F.col("reject_reason").alias("reason"),
                    F.col("properties.rawSigmet").alias("raw_text")))


def timed(features_with_validity: DataFrame) -> DataFrame:
    return features_with_validity.where(F.col("from_ms").isNotNull() & F.col("to_ms").isNotNull())


def banded(features: DataFrame) -> DataFrame:
    return features.where(F.col("properties.base").isNotNull() & F.col("properties.top").isNotNull())


def advisories_timed(features: DataFrame) -> DataFrame:
    return timed(with_validity(features)).select("file_name", "feature_no", "from_ms", "to_ms")


def advisories_banded(features: DataFrame) -> DataFrame:
    return banded(timed(with_validity(features))).select(
        "file_name", "feature_no", "from_ms", "to_ms",
        F.col("properties.base").alias("base"), F.col("properties.top").alias("top"))


def with_ring(features: DataFrame, coordinates: str = "geometry.coordinates") -> DataFrame:
    """Keep features with an area outline and add it as ``ring``.

    The JSON is parsed once into a staging column, then checked, and the
    result is fenced so the not-null filter does not re-parse it.
    """
    staged = features.withColumn("_ring0", first_ring_candidate(F.col(coordinates)))
    parsed = fence(staged.withColumn("ring", well_formed_ring(F.col("_ring0"))).drop("_ring0"), ["ring"])
    return parsed.where(F.col("ring").isNotNull())


def area_rings(features: DataFrame) -> DataFrame:
    return with_ring(features).select("file_name", "feature_no", "ring")


def ceiling_column(top: str = "properties.top", base: str = "properties.base"):
    """The effective ceiling: top, or 100000 when top is 0 or equals base."""
    top, base = F.col(top), F.col(base)
    return (F.when(top.isNull(), F.lit(None).cast("bigint"))
            .when((top == 0) | (top == base), F.lit(DEFAULT_CEILING).cast("bigint"))
            .otherwise(top))


def hazard_column():
    return F.coalesce(F.col("properties.hazard"), F.lit(""))


def advisory_ceilings(features: DataFrame) -> DataFrame:
    """Effective ceiling: 100000 when top is 0 or equals base; hazard '' when null."""
    return features.select(
        "file_name", "feature_no",
        F.col("properties.base").alias("base"), F.col("properties.top").alias("top"),
        ceiling_column().alias("ceiling"), hazard_column().alias("hazard"))


def advisory_rows(features: DataFrame) -> DataFrame:
    """The flat columns the weather jobs need, selected before anything else so
    the scan reads only them and no shuffle carries the rest of the feature."""
    return features.select(
        "file_name", "feature_no",
        F.col("properties.rawSigmet").alias("raw_text"),
        F.col("properties.hazard").alias("hazard_text"),
        F.col("properties.base").alias("base"), F.col("properties.top").alias("top"),
        F.col("geometry.coordinates").alias("coordinates"))


def weather_advisories(features: DataFrame) -> DataFrame:
    """The population of weather frequency: timed advisories with an area ring.

    Columns: file_name, feature_no, file_date, from_ms, to_ms, coordinates,
    ring, bulletin (a digest of its text), hazard ('' for null), base, top and ceiling.  The rows are spread
    over all cores first, since each one is later exploded into its covered
    cells and time buckets.
    """
    flat = spread(advisory_rows(features), ["file_name", "feature_no"])
    dated = fence(V.with_validity_columns(flat, "raw_text", "file_name"), list(VALIDITY_COLUMNS))
    prepared = with_ring(timed(dated), "coordinates")
    return prepared.select(
        "file_name", "feature_no", "file_date", "from_ms", "to_ms", "coordinates", "ring",
        F.md5("raw_text").alias("bulletin"), F.coalesce(F.col("hazard_text"), F.lit("")).alias("hazard"), "base", "top",
        ceiling_column("top", "base").alias("ceiling"))


def encounter_advisories(prepared: DataFrame) -> DataFrame:
    """The population of encounters: prepared weather advisories that also state
    both altitude limits."""
    return prepared.where(F.col("base").isNotNull() & F.col("top").isNotNull())
