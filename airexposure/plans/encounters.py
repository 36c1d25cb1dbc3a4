"""Jobs over the join of reports and advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.functions.grid import utc_date
from airexposure.operators import advisories as adv
from airexposure.operators import encounters as enc
from airexposure.operators import positions as pos
from airexposure.operators import systems
from airexposure.operators import traffic as tr
from airexposure.operators.common import materialize
from airexposure.plans.stages import encounter_shares, encounters as encounter_stage, prepared_advisories
from airexposure.plans.stages import keep_result, weather_cover, with_centres
from airexposure.sources.tables import position_reports, sigmet_features

PAIR_COLUMNS = enc.PAIR_COLUMNS


def _pairs(spark: SparkSession, data_dir: str, mode: str = "cover") -> DataFrame:
    return encounter_stage(position_reports(spark, data_dir),
                           prepared_advisories(sigmet_features(spark, data_dir)), mode)


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-advisory pairs inside the time window, altitude band and area."""
    return _pairs(spark, data_dir).select(*PAIR_COLUMNS)


def encounters_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters decided by cell cover alone, without the ring test."""
    return _pairs(spark, data_dir, "coarse").select(*PAIR_COLUMNS)


def encounters_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters decided by the ring alone, without the cell cover condition."""
    return _pairs(spark, data_dir, "exact").select(*PAIR_COLUMNS)


def encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per cell and airline."""
    return with_centres(enc.encounter_counts(_pairs(spark, data_dir)), "op", "n")


def encounter_counts_by_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per cell, airline and hazard code."""
    return with_centres(enc.encounter_counts(_pairs(spark, data_dir), ("hazard",)), "op", "hazard", "n")


def encounter_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per UTC day of the report, cell and airline."""
    pairs = _pairs(spark, data_dir).withColumn("day", utc_date(F.col("PosTime")))
    counts = enc.encounter_counts(pairs, ("day",))
    return with_centres(counts, "day", "op", "n").select("day", "cell_lat", "cell_lon", "op", "n")


def airline_share_under_weather(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """P(op|wx,cell); also stored as nested-pair JSON lines."""
    shares = with_centres(encounter_shares(_pairs(spark, data_dir)), "op", "p")
    return keep_result(shares, data_dir, "airline_share_under_weather", "cell_op_value", output)


def dominant_airline_under_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline with the largest share of encounters per cell."""
    return with_centres(tr.dominant(encounter_shares(_pairs(spark, data_dir))), "op", "p")


def cell_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report x cover-row candidate counts per cell, before any test."""
    reports = pos.clean_reports_timed(position_reports(spark, data_dir))
    advisories = adv.encounter_advisories(adv.weather_advisories(sigmet_features(spark, data_dir)))
    return with_centres(enc.candidate_pair_counts(reports, advisories), "pairs")


def reports_in_advisory_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean timed reports inside each advisory ring, ignoring time and altitude."""
    reports = pos.clean_reports_timed(position_reports(spark, data_dir))
    rings = adv.with_ring(sigmet_features(spark, data_dir)).select(
        "file_name", "feature_no", F.col("geometry.coordinates").alias("coordinates"), "ring")
    return enc.reports_in_rings(reports, rings)


def encounter_counts_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per airline and UTC month of the report."""
    month = F.date_format(utc_date(F.col("PosTime")), "yyyy-MM").alias("month")
    return _pairs(spark, data_dir).groupBy(month, "op").agg(F.count(F.lit(1)).alias("n"))


def flights_through_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights (registration, call sign and UTC day) that met advisories: how often, when and which hazards."""
    reports = (pos.clean_reports_timed(position_reports(spark, data_dir))
               .withColumns({"day": utc_date(F.col("PosTime")), "reg": F.col("Reg"), "callsign": F.col("Call")}))
    advisories = adv.encounter_advisories(prepared_advisories(sigmet_features(spark, data_dir)))
    flight = ["day", "reg", "callsign"]
    met = (enc.encounter_pairs(reports, advisories, carry_report=tuple(flight), carry_advisory=("bulletin",))
           .groupBy(*flight).agg(
               F.countDistinct("PosTime").alias("weather_positions"), F.countDistinct("bulletin").alias("bulletins"),
               F.array_sort(F.collect_set("hazard")).alias("hazards"),
               F.min("PosTime").alias("first_ms"), F.max("PosTime").alias("last_ms")))
    flown = reports.groupBy(*flight).agg(F.countDistinct("PosTime").alias("positions"))
    return met.join(flown, flight).select(*flight, "positions", "weather_positions", "bulletins", "hazards",
                                          "first_ms", "last_ms")


def weather_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive and overlapping advisories joined into weather systems, with the traffic that each met."""
    prepared = prepared_advisories(sigmet_features(spark, data_dir)).where(F.col("to_ms") > F.col("from_ms"))
    advisories = materialize(prepared.withColumn("advisory", F.monotonically_increasing_id()))
    cover = weather_cover(advisories).select("advisory", "hazard", "from_ms", "to_ms", "bulletin", "lat_idx", "lon_idx")
    tagged = position_reports(spark, data_dir).withColumn("row", F.monotonically_increasing_id())
    met = enc.encounter_pairs(pos.clean_reports_timed(tagged), adv.encounter_advisories(advisories),
                              carry_report=("row",), carry_advisory=("advisory",)).select("row", "advisory")
    return systems.weather_systems(cover, systems.system_members(cover), met)
