"""Refreshing stored exposure results after new days of reports or advisories arrive.

Traffic and encounters are stored as counts per archive day.  A refresh
counts only days whose reports changed and, for encounters, days whose
reports meet changed advisories, then recombines the factors.  A rerun, or a
restart after a stop, leaves the stored results as they were; the result
equals a full recomputation over all stored days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS, utc_day
from airexposure.operators import advisories as adv
from airexposure.operators import encounters as enc
from airexposure.operators import exposure as ex
from airexposure.operators import positions as pos
from airexposure.operators.common import materialize, read_stored
from airexposure.plans import ingest
from airexposure.plans.stages import prepared_advisories, weather_frequency
from airexposure.session import default_location
from airexposure.sources.tables import sigmet_features


FLOWN_SCHEMA = "archive_day date, mark bigint, day bigint"


def daily_encounter_counts(reports: DataFrame, advisories: DataFrame) -> DataFrame:
    """Encounters per archive day, cell and airline, from prepared advisories."""
    pairs = enc.encounter_pairs(pos.clean_reports_timed(reports), adv.encounter_advisories(advisories))
    return (pairs.withColumn("archive_day", pos.archive_day(F.col("archive")))
            .groupBy("archive_day", *CELL_KEYS, "op").agg(F.count(F.lit(1)).alias("n")))


def keep_flown_days(spark: SparkSession, report_table: str, flown: str) -> None:
    """Store (archive_day, mark, day): the UTC days of each archive day's reports, read again only where the mark changed.

    One of a day's rows has no ``day``.  The table is small, so it is written anew as a whole.
    """
    marks = ingest.day_marks(spark, report_table)
    done = read_stored(spark, flown, FLOWN_SCHEMA)
    changed = materialize(marks.join(done, ["archive_day", "mark"], "left_anti"))
    timed = pos.clean_reports_timed(ingest.of_days(ingest.read_report_table(spark, report_table), changed))
    days = timed.select("archive_day", utc_day(F.col("PosTime")).alias("day")).distinct().join(changed, "archive_day")
    rows = done.join(marks, ["archive_day", "mark"], "left_semi").unionByName(days).unionByName(
        changed.withColumn("day", F.lit(None).cast("bigint")))
    materialize(rows).coalesce(1).write.mode("overwrite").parquet(flown)


def weather_marks(marks: DataFrame, flown: DataFrame, advisories: DataFrame) -> DataFrame:
    """``marks`` of archive days, changed to differ also with the advisories valid on the UTC days of their reports."""
    live = advisories.where(F.col("to_ms") > F.col("from_ms"))
    fields = ["file_name", "feature_no", "from_ms", "to_ms", "coordinates", "base", "top"]
    content = F.hash(*fields, *[F.col(c).isNull() for c in fields])  # a hash alone passes over nulls
    weather = (live.select(F.explode(F.sequence(utc_day(F.col("from_ms")), utc_day(F.col("to_ms")))).alias("day"),
                           content.cast("bigint").alias("content"))
               .groupBy("day").agg(F.sum("content").alias("weather")))
    met = flown.join(weather, "day").groupBy("archive_day").agg(F.sum("weather").alias("weather"))
    return (marks.join(met, "archive_day", "left")
            .select("archive_day", F.xxhash64("mark", "weather").alias("mark")))


def _counts(spark: SparkSession, path: str) -> DataFrame:
    return (ingest.read_daily_counts(spark, path)
            .groupBy(*CELL_KEYS, "op").agg(F.sum("n").alias("n")))


def combine_stored(spark: SparkSession, store: str) -> DataFrame:
    """Per-cell exposure from the stored per-day counts and weather frequency."""
    weather = spark.read.schema("lat_idx bigint, lon_idx bigint, p double").parquet(f"{store}/weather")
    factors = ex.exposure_factors(_counts(spark, f"{store}/traffic_counts"), weather,
                                  _counts(spark, f"{store}/encounter_counts"))
    return ex.cell_exposure(factors)


def refresh_stored_exposure(spark: SparkSession, store: str, features: DataFrame, report_table: str) -> None:
    """Bring the stored results up to date with the report table and the advisories."""
    ingest.upsert_daily_counts(spark, report_table, f"{store}/traffic_counts")
    prepared, reports = prepared_advisories(features), ingest.read_report_table(spark, report_table)
    keep_flown_days(spark, report_table, f"{store}/flown_days")
    flown = read_stored(spark, f"{store}/flown_days", FLOWN_SCHEMA).where("day is not null")
    marks = weather_marks(ingest.day_marks(spark, report_table), flown, prepared)
    days = ingest.changed_days(marks, f"{store}/encounter_counts")
    met = daily_encounter_counts(ingest.of_days(reports, days), prepared)
    ingest.replace_day_counts(met, days, f"{store}/encounter_counts")
    weather_frequency(prepared).write.mode("overwrite").parquet(f"{store}/weather")
    cell = combine_stored(spark, store)
    cell.write.mode("overwrite").parquet(f"{store}/cell_exposure")
    ex.airline_exposure(cell).write.mode("overwrite").parquet(f"{store}/airline_exposure")


def refresh_exposure_after_new_days(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored per-airline exposure after merging newly arrived typed reports and raw lines."""
    store = store or default_location(spark, data_dir, "exposure_store")
    report_table = f"{store}/report_table"
    ingest.merge_reports(spark, data_dir, report_table, f"{store}/quarantine")
    refresh_stored_exposure(spark, store, sigmet_features(spark, data_dir), report_table)
    return spark.read.schema("op string, p double").parquet(f"{store}/airline_exposure")
