"""Daily advisory files: GeoJSON feature collections, one per fetched day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.schemas import ADVISORY_FILE_SCHEMA
from airexposure.sources.report_lines import one_json_value


def scan_advisory_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per feature of the day files: file_name, feature_no, type, properties, geometry.

    Each file is one JSON document.  Its name is that of the file or, for
    files written by :func:`write_advisory_days`, that of its folder.
    """
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, "/file_name=([^/]+)/", 1)
    docs = (spark.read.schema(ADVISORY_FILE_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
            .json(paths).select("features", F.when(folder != "", folder).otherwise(F.col("_metadata.file_name")).alias("file_name")))
    feats = docs.select("file_name", F.posexplode("features").alias("feature_no", "f"))
    return feats.select("file_name", F.col("feature_no").cast("int"), "f.type", "f.properties",
                        "f.geometry")


def write_advisory_days(enriched: DataFrame, path: str) -> None:
    """Write advisories back as one GeoJSON feature collection per day file.

    Each document holds the day's features in their original order with
    ``v_from``/``v_to`` added to the properties; rejected features are
    written too, without validity.  A document is bounded by the advisories
    of one day.  Earlier output is replaced.
    """
    props = F.col("properties").withField("v_from", F.col("from_ms")).withField("v_to", F.col("to_ms"))
    geometry = F.when(F.col("geometry").isNotNull(), F.struct(
        "geometry.type", one_json_value(F.col("geometry.coordinates")).alias("coordinates")))
    feature = F.to_json(F.struct("type", props.alias("properties"), geometry.alias("geometry")))
    features = F.array_sort(F.collect_list(F.struct("feature_no", feature.alias("json"))))["json"]
    document = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join(features, ","), F.lit("]}"))
    (enriched.groupBy("file_name").agg(document.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file_name").text(path))
