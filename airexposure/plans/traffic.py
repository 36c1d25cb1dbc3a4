"""Jobs over position reports alone: cleaning, cells, counts and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.operators import positions as pos
from airexposure.operators import traffic as tr
from airexposure.plans.stages import keep_result, traffic_counts, with_centres
from airexposure.sources.tables import position_reports


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible airborne fixes of identified aircraft, all columns unchanged."""
    return pos.clean_reports(position_reports(spark, data_dir))


def clean_reports_with_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports that also name an airline."""
    return pos.clean_reports_with_operator(position_reports(spark, data_dir))


def clean_reports_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, airline-named reports with a positive report time."""
    return pos.clean_reports_timed(position_reports(spark, data_dir))


def reports_in_month(spark: SparkSession, data_dir: str, month: str = "2025-12") -> DataFrame:
    """Reports delivered in one month's archives."""
    return pos.reports_in_month(position_reports(spark, data_dir), month)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located report with its 0.5-degree cell indices and centre."""
    return pos.assign_cells(position_reports(spark, data_dir))


def assign_cells_one_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located report with its 1-degree cell centre."""
    return pos.assign_cells_one_degree(position_reports(spark, data_dir))


def dedupe_reports_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports thinned to the earliest per registration and minute."""
    return pos.dedupe_per_minute(pos.clean_reports(position_reports(spark, data_dir)))


def report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of clean, airline-named reports (one row)."""
    return tr.report_total(pos.clean_reports_with_operator(position_reports(spark, data_dir)))


def cell_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, airline-named reports per 0.5-degree cell."""
    counts = tr.cell_counts(pos.clean_reports_with_operator(position_reports(spark, data_dir)))
    return with_centres(counts, "n")


def cell_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell airline histogram of clean reports."""
    return with_centres(traffic_counts(position_reports(spark, data_dir)), "op", "n")


def airline_share_by_cell(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """P(op|cell); also stored as nested-pair JSON lines."""
    shares = with_centres(tr.airline_share(traffic_counts(position_reports(spark, data_dir))), "op", "p")
    return keep_result(shares, data_dir, "airline_share_by_cell", "cell_op_value", output)


def cell_given_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(cell|op): how each airline's reports spread over cells."""
    return with_centres(tr.cell_given_airline(traffic_counts(position_reports(spark, data_dir))), "op", "p")


def traffic_density_by_cell(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reports per cell and P(cell); also stored as nested pairs."""
    counts = tr.cell_counts(pos.clean_reports_with_operator(position_reports(spark, data_dir)))
    density = with_centres(tr.traffic_density(counts), "n", "p")
    return keep_result(density, data_dir, "traffic_density_by_cell", "cell_count_value", output)


def dominant_airline_by_cell(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The airline with the largest share of each cell (smallest name on a tie)."""
    shares = tr.airline_share(traffic_counts(position_reports(spark, data_dir)))
    best = with_centres(tr.dominant(shares), "op", "p")
    return keep_result(best, data_dir, "dominant_airline_by_cell", "cell_op_pair", output)


def approx_distinct_aircraft_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per cell (HyperLogLog++, about 1% error)."""
    return tr.approx_distinct_aircraft(pos.clean_reports_with_operator(position_reports(spark, data_dir)))


def cell_report_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports of each 1-degree cell as sorted lists, in ordered chunks."""
    return tr.cell_report_chunks(pos.clean_reports(position_reports(spark, data_dir)))


def report_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of each archive by the first cleaning rule that removes them, to spot bad deliveries."""
    reports = position_reports(spark, data_dir)
    return reports.groupBy("archive", pos.cleaning_outcome().alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def airline_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an airline's name with the most frequent one, to add up totals per airline."""
    return tr.airline_spellings(position_reports(spark, data_dir))


def recover_missing_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports with the airline named by its code where the name is missing, so that fewer are lost."""
    reports = position_reports(spark, data_dir)
    return tr.with_recovered_airline(pos.clean_reports(reports), reports)
