"""Jobs for weather frequency per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.functions.grid import with_cell
from airexposure.operators import advisories as adv
from airexposure.operators import positions as pos
from airexposure.operators import weather as wx
from airexposure.plans.stages import keep_result, weather_cover, weather_frequency, with_centres
from airexposure.sources.tables import position_reports, sigmet_features


YEAR_2025 = (1_735_689_600_000, 1_767_225_600_000)  # from and to, epoch milliseconds


def _advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    return adv.weather_advisories(sigmet_features(spark, data_dir))


def weather_frequency_by_cell(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """P(wx|cell); also stored as nested-pair JSON lines."""
    freq = with_centres(weather_frequency(_advisories(spark, data_dir)), "p")
    return keep_result(freq, data_dir, "weather_frequency_by_cell", "cell_value", output)


def weather_frequency_by_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(wx|cell) split by hazard code."""
    freq = weather_frequency(_advisories(spark, data_dir), by=("hazard",))
    return with_centres(freq, "hazard", "p")


def cell_advisory_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed advisory milliseconds over each covered cell."""
    return with_centres(wx.cell_advisory_time(_advisories(spark, data_dir)), "total_ms")


def cell_advisory_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advisories covering each cell, sorted."""
    return with_centres(wx.cell_advisory_lists(weather_cover(_advisories(spark, data_dir))),
                        "n", "advisories")


def advisory_hours_by_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisories and their summed hours per file month and hazard, to see what drives weather frequency."""
    hours = F.sum(F.col("to_ms") - F.col("from_ms")) / F.lit(wx.HOUR_MS)
    return (_advisories(spark, data_dir).groupBy(F.date_format("file_date", "yyyy-MM").alias("month"), "hazard")
            .agg(F.count(F.lit(1)).alias("advisories"), hours.alias("hours")))


def weather_episodes_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping and repeated advisories over each cell merged into unbroken episodes."""
    return with_centres(wx.weather_episodes(weather_cover(_advisories(spark, data_dir))),
                        "start_ms", "end_ms", "bulletins")


def traffic_under_weather_by_cell(spark: SparkSession, data_dir: str, period: tuple[int, int] = YEAR_2025) -> DataFrame:
    """Each cell's traffic during advisories and at other times, to see where aircraft avoid the weather."""
    timed = with_cell(pos.clean_reports_timed(position_reports(spark, data_dir)).select("Lat", "Long", "PosTime"))
    episodes = wx.weather_episodes(weather_cover(_advisories(spark, data_dir)))
    return with_centres(wx.traffic_under_weather(timed, episodes, *period),
                        "weather_hours", "calm_hours", "weather_reports", "calm_reports", "ratio")
