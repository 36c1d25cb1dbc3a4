"""Streams over tables split into shuffled files must end equal to the batch jobs,
including after a stop and restart in the middle of the input."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from airexposure.plans import encounters, exposure, ingest, traffic, weather
from airexposure.streaming import jobs as streams
from tests.frames import assert_same_rows, rows_of_spark


def split_table(src_dir: str, table: str, dest: str, parts: int, seed: int = 7) -> list[str]:
    """Write the table as ``parts`` files of shuffled rows; return their paths in order."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    import numpy as np
    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(order)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * t.num_rows // parts, (i + 1) * t.num_rows // parts - i * t.num_rows // parts)
        path = os.path.join(dest, f"{table}-{i:02d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _staged_input(odd, scratch, table, parts=3):
    src = os.path.join(scratch, "landing")
    os.makedirs(src, exist_ok=True)
    held = os.path.join(scratch, "held")
    os.makedirs(held, exist_ok=True)
    paths = split_table(odd, table, held, parts)
    return src, paths


def _land(src, paths):
    for p in paths:
        shutil.copyfile(p, os.path.join(src, os.path.basename(p)))


@pytest.mark.parametrize("stream_job, batch_job, table", [
    (streams.stream_airline_share_by_cell, traffic.airline_share_by_cell, "position_reports"),
    (streams.stream_dedupe_reports_per_minute, traffic.dedupe_reports_per_minute, "position_reports"),
    (streams.stream_encounter_counts, encounters.encounter_counts, "position_reports"),
    (streams.stream_weather_frequency_by_cell, weather.weather_frequency_by_cell, "sigmet_features"),
])
def test_stream_with_restart_equals_batch(spark, odd, scratch, stream_job, batch_job, table):
    src, paths = _staged_input(odd, scratch, table)
    for t in ("sigmet_features", "position_reports"):
        if t != table:
            shutil.copyfile(f"{odd}/{t}.parquet", os.path.join(src, f"{t}.parquet"))
    store = os.path.join(scratch, "store")
    glob = f"{table}-*.parquet"
    _land(src, paths[:1])
    stream_job(spark, src, glob=glob, store=store).collect()
    _land(src, paths[1:])
    got = rows_of_spark(stream_job(spark, src, glob=glob, store=store))
    want = rows_of_spark(batch_job(spark, odd))
    assert_same_rows(got, want)


def test_stream_reads_a_table_of_several_files(spark, odd, scratch):
    held, table = os.path.join(scratch, "held"), os.path.join(scratch, "tables", "position_reports.parquet")
    os.makedirs(held)
    os.makedirs(table)
    paths, store = split_table(odd, "position_reports", held, 3), os.path.join(scratch, "store")
    _land(table, paths[:2])
    streams.stream_airline_share_by_cell(spark, os.path.dirname(table), store=store).collect()
    _land(table, paths[2:])
    got = rows_of_spark(streams.stream_airline_share_by_cell(spark, os.path.dirname(table), store=store))
    assert_same_rows(got, rows_of_spark(traffic.airline_share_by_cell(spark, odd)))


def test_daily_traffic_counts_late_reports_in_their_own_day(spark, odd, scratch):
    src, paths = _staged_input(odd, scratch, "position_reports")
    _land(src, paths)
    got = streams.stream_daily_traffic_by_cell(spark, src, glob="position_reports-*.parquet",
                                               store=os.path.join(scratch, "store"))
    # Summed over days, the counts are the timed subset of the per-cell report counts.
    from pyspark.sql import functions as F
    from airexposure.operators import positions as pos
    from airexposure.sources.tables import position_reports
    from airexposure.operators import traffic as tr
    from airexposure.plans.stages import with_centres
    timed = pos.clean_reports_timed(position_reports(spark, odd))
    want = rows_of_spark(with_centres(tr.cell_counts(timed), "n"))
    summed = rows_of_spark(got.groupBy("cell_lat", "cell_lon").agg(F.sum("n").alias("n")))
    assert_same_rows(summed, want)


def test_stream_ingest_equals_batch_ingest(spark, odd, scratch):
    src, paths = _staged_input(odd, scratch, "report_lines")
    store = os.path.join(scratch, "store")
    _land(src, paths[:2])
    streams.stream_report_lines_ingest(spark, src, glob="report_lines-*.parquet", store=store).collect()
    _land(src, paths[2:])
    got = rows_of_spark(streams.stream_report_lines_ingest(spark, src, glob="report_lines-*.parquet", store=store))
    batch_store = os.path.join(scratch, "batch")
    want = rows_of_spark(ingest.ingest_report_lines(
        spark, odd, table=f"{batch_store}/t", quarantine=f"{batch_store}/q"))
    assert_same_rows(got, want)


def test_stream_exposure_equals_batch(spark, odd, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    rep = split_table(odd, "position_reports", src, 2)
    feat = split_table(odd, "sigmet_features", src, 2)
    assert rep and feat
    got = rows_of_spark(streams.stream_exposure_by_airline(
        spark, src, report_glob="position_reports-*.parquet", feature_glob="sigmet_features-*.parquet",
        store=os.path.join(scratch, "store")))
    want = rows_of_spark(exposure.exposure_by_airline(spark, odd))
    assert_same_rows(got, want)


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_exposure_survives_a_stop_after_any_write(spark, odd, scratch, monkeypatch, writes):
    from airexposure.sources.tables import position_reports, sigmet_features
    reports, features = position_reports(spark, odd), sigmet_features(spark, odd)
    state, done = streams.DeltaExposure(spark, scratch), []
    write = streams.DeltaExposure._write

    def stop(*args):
        raise InterruptedError

    def write_or_stop(self, *args):
        if len(done) == writes:
            stop()
        write(self, *args)
        done.append(args)

    with monkeypatch.context() as patch:
        patch.setattr(streams.DeltaExposure, "_write", write_or_stop)
        patch.setattr(streams.DeltaExposure, "_finish", stop)
        with pytest.raises(InterruptedError):
            state.report_batch(reports, 0)
    state.advisory_batch(features, 0)
    for _ in range(2):
        state.report_batch(reports, 0)
    assert_same_rows(rows_of_spark(state.exposure()), rows_of_spark(exposure.exposure_by_airline(spark, odd)))


@pytest.mark.parametrize("merge_every", [2, 50])
def test_thinning_keeps_no_state_and_survives_a_stopped_merge(spark, odd, scratch, monkeypatch, merge_every):
    src, paths = _staged_input(odd, scratch, "position_reports", parts=5)
    job = {"glob": "position_reports-*.parquet", "store": os.path.join(scratch, "store"), "max_files": 1, "merge_every": merge_every}
    _land(src, paths[:3])
    write = streams.ThinnedReports._write

    def stop_in_merge(self, rows, part, batch_id):
        write(self, rows, part, batch_id)
        if part == "merged" and batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(streams.ThinnedReports, "_write", stop_in_merge)
        if merge_every < 50:
            with pytest.raises(Exception, match="InterruptedError"):
                streams.stream_dedupe_reports_per_minute(spark, src, **job)
    _land(src, paths[3:])
    got = rows_of_spark(streams.stream_dedupe_reports_per_minute(spark, src, **job))
    assert_same_rows(got, rows_of_spark(traffic.dedupe_reports_per_minute(spark, odd)))
    assert not os.path.exists(f"{scratch}/store/thinned/checkpoint/state")
    assert os.path.exists(f"{scratch}/store/thinned/merged") == (merge_every < 50)
