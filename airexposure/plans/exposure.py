"""Exposure jobs: the four factors, their Bayes product, and its variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS, DAY_MS, utc_date
from airexposure.operators import advisories as adv
from airexposure.operators import encounters as enc
from airexposure.operators import exposure as ex
from airexposure.operators import observed
from airexposure.operators import positions as pos
from airexposure.operators import traffic as tr
from airexposure.operators import weather as wx
from airexposure.plans.stages import ExposureOptions, cell_exposure, exposure_factors as factors_stage
from airexposure.plans.stages import encounter_shares, encounters, keep_result, prepared_advisories, traffic_counts
from airexposure.plans.stages import weather_frequency, with_centres
from airexposure.operators.common import materialize
from airexposure.session import default_location
from airexposure.sources import results
from airexposure.sources.tables import position_reports, sigmet_features


def _inputs(spark: SparkSession, data_dir: str):
    return position_reports(spark, data_dir), sigmet_features(spark, data_dir)


def exposure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """share, weather, share_wx and cell_given side by side per cell and airline."""
    f = factors_stage(*_inputs(spark, data_dir))
    return with_centres(f, "op", "share", "weather", "share_wx", "cell_given")


def exposure_by_cell_airline(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Exposure of each airline in each cell; also stored as nested pairs."""
    e = with_centres(cell_exposure(*_inputs(spark, data_dir)), "op", "p")
    return keep_result(e, data_dir, "exposure_by_cell_airline", "cell_op_value", output)


def _by_airline(spark: SparkSession, data_dir: str, opts: ExposureOptions) -> DataFrame:
    return ex.airline_exposure(cell_exposure(*_inputs(spark, data_dir), opts))


def exposure_by_airline(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per-airline exposure, an estimate of P(wx|op), with every stage stored.

    The folder ``store`` gets the four factors and the exposure per cell as
    nested pairs, and the totals as one JSON-lines file.  Each stage is
    computed once, and later stages read what was written.
    """
    store = store or default_location(spark, data_dir, "exposure_stages")
    reports, features = _inputs(spark, data_dir)
    counts, prepared = materialize(traffic_counts(reports)), prepared_advisories(features)

    def stage(name: str, rows: DataFrame, layout: str, value: str) -> DataFrame:
        results.write_result(rows, f"{store}/{name}", layout)
        return results.read_result(spark, f"{store}/{name}", layout).withColumnRenamed("p", value)

    share = stage("airline_share_by_cell", with_centres(tr.airline_share(counts), "op", "p"), "cell_op_value", "share")
    given = stage("cell_given_airline", with_centres(tr.cell_given_airline(counts), "op", "p"), "cell_op_value", "cell_given")
    weather = stage("weather_frequency_by_cell", with_centres(weather_frequency(prepared), "p"), "cell_value", "weather")
    share_wx = stage("airline_share_under_weather", with_centres(encounter_shares(encounters(reports, prepared)), "op", "p"),
                     "cell_op_value", "share_wx")
    cell = ["cell_lat", "cell_lon"]
    factors = share.join(given, [*cell, "op"]).join(share_wx, [*cell, "op"]).join(weather, cell)
    exposure = stage("exposure_by_cell_airline", ex.cell_exposure(factors).select(*cell, "op", "p"), "cell_op_value", "p")
    return keep_result(ex.airline_exposure(exposure), data_dir, "", "op_value", f"{store}/exposure_by_airline", single_file=True)


def exposure_exact_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline exposure with encounters decided by the ring alone."""
    return _by_airline(spark, data_dir, ExposureOptions(encounter_mode="exact"))


def exposure_coarse_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline exposure with encounters decided by cell cover alone."""
    return _by_airline(spark, data_dir, ExposureOptions(encounter_mode="coarse"))


def exposure_inclusive_cover_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline exposure with the inclusive cell cover everywhere."""
    return _by_airline(spark, data_dir, ExposureOptions(inclusive_cover=True))


def monthly_exposure_by_airline(spark: SparkSession, data_dir: str, month: str = "2025-12") -> DataFrame:
    """Per-airline exposure with encounter shares from one month's archives only."""
    return _by_airline(spark, data_dir, ExposureOptions(encounter_month=month))


def exposure_share_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell exposure rescaled to sum to 1 over each cell's airlines."""
    return with_centres(ex.exposure_share_by_cell(cell_exposure(*_inputs(spark, data_dir))), "op", "share")


def exposure_by_airline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline exposure split by hazard code."""
    e = cell_exposure(*_inputs(spark, data_dir), hazard=True)
    return ex.airline_exposure(e, by=("hazard",)).select("op", "hazard", "p")


def _month(date):
    return F.date_format(date, "yyyy-MM")


def exposure_by_airline_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline exposure computed separately for each calendar month.

    Every factor is keyed by month: reports by the UTC month of their time
    (reports without a positive time are left out), advisories by the month
    of their file date, and the weather period is the number of days in the
    month.  An encounter needs report and advisory in the same month, which
    is one more equi-join key.
    """
    reports, features = _inputs(spark, data_dir)
    by = ("month",)
    dated = reports.where(F.col("PosTime") > 0).withColumn("month", _month(utc_date(F.col("PosTime"))))
    counts = (tr.gridded(pos.clean_reports_with_operator(dated))
              .groupBy("month", *CELL_KEYS, F.col("Op").alias("op"))
              .agg(F.count(F.lit(1)).alias("n")))

    weather_adv = prepared_advisories(features).withColumn("month", _month(F.col("file_date")))
    days_in_month = F.dayofmonth(F.last_day(F.col("file_date"))).cast("double")
    freq = (wx.cell_advisory_time(
                weather_adv.withColumn("period_ms", days_in_month * F.lit(float(DAY_MS))),
                by=("month", "period_ms"))
            .select("month", *CELL_KEYS, (F.col("total_ms") / F.col("period_ms")).alias("p")))

    enc_adv = adv.encounter_advisories(weather_adv)
    pairs = enc.encounter_pairs(pos.clean_reports_timed(dated), enc_adv, extra_keys=by)
    f = ex.exposure_factors(counts, freq, enc.encounter_counts(pairs, by), by=by)
    return ex.airline_exposure(ex.cell_exposure(f), by=by).select("month", "op", "p")


def exposure_rank_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airlines of each cell ranked by exposure, for map legends."""
    return with_centres(ex.rank_in_cell(cell_exposure(*_inputs(spark, data_dir))), "op", "rank", "p")


def exposure_check_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's estimated exposure beside the share of its reports that lie in an advisory."""
    reports, features = _inputs(spark, data_dir)
    tagged = reports.withColumn("row", F.monotonically_increasing_id())
    advisories = adv.encounter_advisories(prepared_advisories(features))
    met = (enc.encounter_pairs(pos.clean_reports_timed(tagged), advisories, carry_report=("row",))
           .groupBy("op").agg(F.countDistinct("row").alias("met")))
    total = pos.clean_reports_timed(reports).groupBy(F.col("Op").alias("op")).agg(F.count(F.lit(1)).alias("reports"))
    estimate = ex.airline_exposure(cell_exposure(reports, features)).withColumnRenamed("p", "estimate")
    weather_reports = F.coalesce("met", F.lit(0))
    return (total.join(met, "op", "left").join(estimate, "op", "left")
            .select("op", "reports", weather_reports.alias("weather_reports"),
                    (weather_reports / F.col("reports")).alias("direct"), "estimate"))


def _weather_counts(spark: SparkSession, data_dir: str, period: Column, by: list[str]) -> DataFrame:
    reports, features = _inputs(spark, data_dir)
    advisories = adv.encounter_advisories(prepared_advisories(features))
    return observed.weather_counts(pos.clean_reports_timed(reports), advisories, period, by)


def airline_weather_avoidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each airline flies in advisories, against all traffic in the same cells and months."""
    month = _month(utc_date(F.col("PosTime")))
    return observed.weather_avoidance(_weather_counts(spark, data_dir, month, CELL_KEYS))


def exposure_confidence_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each airline's reports that lie in an advisory, with a 95 % confidence interval."""
    return observed.exposure_confidence(_weather_counts(spark, data_dir, utc_date(F.col("PosTime")), []))
