"""Each job against its reference SQL on the sf0.01 tables and on the odd tables."""

import pytest

from airexposure.plans import (advisories, encounters, exposure, ingest, refresh, saved, surfaces, traffic,
                              weather)
from airexposure.plans.reference_sql import BY_JOB
from airexposure.streaming import jobs as streams
from tests.frames import assert_same_rows, duck, rows_of_duckdb, rows_of_spark

JOBS = {
    "airline_weather_avoidance": exposure.airline_weather_avoidance,
    "exposure_confidence_by_airline": exposure.exposure_confidence_by_airline,
    "stream_weather_alerts": streams.stream_weather_alerts,
    "report_cleaning_losses": traffic.report_cleaning_losses,
    "airline_spellings": traffic.airline_spellings,
    "recover_missing_airlines": traffic.recover_missing_airlines,
    "exposure_rank_by_cell": exposure.exposure_rank_by_cell,
    "exposure_check_by_airline": exposure.exposure_check_by_airline,
    "encounter_counts_by_airline_month": encounters.encounter_counts_by_airline_month,
    "flights_through_weather": encounters.flights_through_weather,
    "advisory_hours_by_hazard": weather.advisory_hours_by_hazard,
    "weather_episodes_by_cell": weather.weather_episodes_by_cell,
    "traffic_under_weather_by_cell": weather.traffic_under_weather_by_cell,
    "advisory_day_files": advisories.advisory_day_files,
    "airline_share_by_cell": traffic.airline_share_by_cell,
    "traffic_density_by_cell": traffic.traffic_density_by_cell,
    "dominant_airline_by_cell": traffic.dominant_airline_by_cell,
    "cell_given_airline": traffic.cell_given_airline,
    "report_total": traffic.report_total,
    "dedupe_reports_per_minute": traffic.dedupe_reports_per_minute,
    "enrich_advisory_validity": advisories.enrich_advisory_validity,
    "advisory_validity_rejects": advisories.advisory_validity_rejects,
    "validity_dates": advisories.validity_dates,
    "advisory_area_rings": advisories.advisory_area_rings,
    "advisory_cell_cover": advisories.advisory_cell_cover,
    "advisory_cell_cover_inclusive": advisories.advisory_cell_cover_inclusive,
    "weather_frequency_by_cell": weather.weather_frequency_by_cell,
    "encounters": encounters.encounters,
    "encounter_counts": encounters.encounter_counts,
    "airline_share_under_weather": encounters.airline_share_under_weather,
    "exposure_factors": exposure.exposure_factors,
    "exposure_by_cell_airline": exposure.exposure_by_cell_airline,
    "exposure_by_airline": exposure.exposure_by_airline,
    "clean_reports": traffic.clean_reports,
    "clean_reports_with_operator": traffic.clean_reports_with_operator,
    "clean_reports_timed": traffic.clean_reports_timed,
    "reports_in_month": traffic.reports_in_month,
    "assign_cells": traffic.assign_cells,
    "cell_report_counts": traffic.cell_report_counts,
    "cell_airline_counts": traffic.cell_airline_counts,
    "advisories_timed": advisories.advisories_timed,
    "advisories_banded": advisories.advisories_banded,
    "advisory_ceilings": advisories.advisory_ceilings,
    "cell_advisory_time": weather.cell_advisory_time,
    "weather_frequency_by_hazard": weather.weather_frequency_by_hazard,
    "encounter_counts_by_hazard": encounters.encounter_counts_by_hazard,
    "encounter_counts_by_day": encounters.encounter_counts_by_day,
    "dominant_airline_under_weather": encounters.dominant_airline_under_weather,
    "exposure_share_by_cell": exposure.exposure_share_by_cell,
    "encounters_coarse": encounters.encounters_coarse,
    "encounters_exact": encounters.encounters_exact,
    "exposure_coarse_by_airline": exposure.exposure_coarse_by_airline,
    "exposure_exact_by_airline": exposure.exposure_exact_by_airline,
    "exposure_inclusive_cover_by_airline": exposure.exposure_inclusive_cover_by_airline,
    "airline_exposure_surface": surfaces.airline_exposure_surface,
    "log_surface": surfaces.log_surface,
    "surface_crop": surfaces.surface_crop,
    "surface_extent": surfaces.surface_extent,
    "cell_candidate_pairs": encounters.cell_candidate_pairs,
    "reports_in_advisory_polygons": encounters.reports_in_advisory_polygons,
    "validity_tokens": advisories.validity_tokens,
    "validity_dates_nearest": advisories.validity_dates_nearest,
    "flatten_advisories": advisories.flatten_advisories,
    "assign_cells_one_degree": traffic.assign_cells_one_degree,
    "monthly_exposure_by_airline": exposure.monthly_exposure_by_airline,
    "exposure_by_airline_hazard": exposure.exposure_by_airline_hazard,
    "dense_raster": surfaces.dense_raster,
    "mercator_raster_coordinates": surfaces.mercator_raster_coordinates,
    "gnomonic_density_projection": surfaces.gnomonic_density_projection,
    "exposure_by_airline_per_month": exposure.exposure_by_airline_per_month,
    "cell_advisory_lists": weather.cell_advisory_lists,
    "advisory_polygon_bounds": advisories.advisory_polygon_bounds,
    "gnomonic_density_projection_literal": surfaces.gnomonic_density_projection_literal,
    "exposure_log_raster": surfaces.exposure_log_raster,
    "plan_archive_backfill": ingest.plan_archive_backfill,
    "ingest_position_reports": ingest.ingest_position_reports,
    "stream_airline_share_by_cell": streams.stream_airline_share_by_cell,
    "stream_encounter_counts": streams.stream_encounter_counts,
    "stream_dedupe_reports_per_minute": streams.stream_dedupe_reports_per_minute,
    "stream_daily_traffic_by_cell": streams.stream_daily_traffic_by_cell,
    "stream_weather_frequency_by_cell": streams.stream_weather_frequency_by_cell,
    "stream_exposure_by_airline": streams.stream_exposure_by_airline,
    "ingest_report_lines": ingest.ingest_report_lines,
    "stream_report_lines_ingest": streams.stream_report_lines_ingest,
    "upsert_daily_cell_airline_counts": ingest.upsert_daily_cell_airline_counts,
    "refresh_exposure_after_new_days": refresh.refresh_exposure_after_new_days,
    "read_saved_results": saved.read_saved_results,
    "map_surface_file": saved.map_surface_file,
}


def test_every_reference_query_is_checked():
    assert sorted(JOBS) == sorted(BY_JOB)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(JOBS[name](spark, data_dir))
    want = rows_of_duckdb(duck(data_dir), BY_JOB[name])
    assert_same_rows(got, want)
