"""Physical plans keep the properties large inputs depend on."""

import contextlib
import io
import os
import re

from airexposure.operators import advisories as adv
from airexposure.operators import encounters as enc
from airexposure.operators import positions as pos
from airexposure.plans import exposure
from airexposure.sources.tables import position_reports, sigmet_features


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scans_are_pruned_and_filtered(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = formatted_plan(exposure.exposure_factors(spark, data_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    report_scans = [s for s in schemas if "GAlt" in s]
    assert report_scans, plan
    for s in report_scans:
        assert "Icao" not in s and "Sqk" not in s and "member" not in s, s
    assert "GreaterThan(GAlt,0)" in plan and "IsNull(PosStale)" in plan


def test_small_advisory_index_is_broadcast_not_shuffled(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    reports = pos.clean_reports_timed(position_reports(spark, data_dir))
    advisories = adv.encounter_advisories(adv.weather_advisories(sigmet_features(spark, data_dir)))
    plan = formatted_plan(enc.encounter_pairs(reports, advisories))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
