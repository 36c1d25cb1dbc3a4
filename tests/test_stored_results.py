"""Jobs that store their result: the files hold the returned rows, and a second run replaces the first."""

import os

import pytest

from airexposure.plans import advisories, encounters, exposure, surfaces, traffic, weather
from airexposure.session import default_location
from airexposure.sources import results
from tests.frames import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("job, layout", [
    (traffic.airline_share_by_cell, "cell_op_value"),
    (traffic.traffic_density_by_cell, "cell_count_value"),
    (traffic.dominant_airline_by_cell, "cell_op_pair"),
    (weather.weather_frequency_by_cell, "cell_value"),
    (encounters.airline_share_under_weather, "cell_op_value"),
    (exposure.exposure_by_cell_airline, "cell_op_value"),
    (surfaces.airline_exposure_surface, "cell_value"),
])
def test_result_is_stored_by_default(spark, odd, job, layout):
    first, second = job(spark, odd), job(spark, odd)
    stored = rows_of_spark(results.read_result(spark, default_location(spark, odd, job.__name__), layout))
    assert stored == rows_of_spark(second)
    assert_same_rows(rows_of_spark(first), stored)


def test_every_exposure_stage_is_stored(spark, odd, scratch):
    for _ in range(2):
        totals = exposure.exposure_by_airline(spark, odd, store=scratch)
    assert_same_rows(rows_of_spark(results.read_result(spark, f"{scratch}/exposure_by_airline", "op_value")), rows_of_spark(totals))
    assert len([f for f in os.listdir(f"{scratch}/exposure_by_airline") if f.endswith(".json")]) == 1
    for job, layout in ((traffic.cell_given_airline, "cell_op_value"), (weather.weather_frequency_by_cell, "cell_value"),
                        (exposure.exposure_by_cell_airline, "cell_op_value")):
        assert_same_rows(rows_of_spark(results.read_result(spark, f"{scratch}/{job.__name__}", layout)), rows_of_spark(job(spark, odd)))


def test_rejected_bulletins_are_listed(spark, odd, scratch):
    advisories.enrich_advisory_validity(spark, odd, f"{scratch}/days", f"{scratch}/rejects")
    listed = spark.read.schema("file_name string, feature_no int, reason string, raw_text string").json(f"{scratch}/rejects")
    assert rows_of_spark(listed) == rows_of_spark(advisories.advisory_validity_rejects(spark, odd))
