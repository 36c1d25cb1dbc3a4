"""Operators without a SQL statement, checked against brute force on small
tables built here (made up for the tests), odd rows included."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from airexposure.operators import encounters as enc
from airexposure.operators import positions as pos
from airexposure.operators import surfaces as sf
from airexposure.operators import traffic as tr
from airexposure.operators import weather as wx
from airexposure.operators.advisories import encounter_advisories, weather_advisories
from airexposure.operators.cover import cell_cover
from airexposure.sources.tables import position_reports, sigmet_features
from tests.frames import rows_of_spark

LIST_FIELDS = "PosTime bigint, Lat double, Long double, GAlt bigint, Reg string, Call string, Op string"


def _report_rows():
    # Made-up reports: one hot cell with exact repeats and null fields, plus a few quiet cells.
    hot = [(1000 + (i % 7), 10.2, 20.3, 3000, f"R{i % 5}", None if i % 4 == 0 else "C", "Air")
           for i in range(300)]
    repeats = [(5, 10.9, 20.9, 100, "R", "C", None)] * 40
    quiet = [(None, -3.5, 7.25, 10, None, "X", "Op"), (2, -3.1, 7.9, 11, "", "Y", "Op"),
             (3, 45.0, -0.5, 12, "Z", "Z", "Op")]
    return hot + repeats + quiet


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


def test_cell_report_chunks_chunks_concatenate_to_each_cells_sorted_list(spark):
    df = spark.createDataFrame(_report_rows(), LIST_FIELDS)
    chunks = tr.cell_report_chunks(df, partitions=6, longest=25).collect()
    got = {}
    for r in sorted(chunks, key=lambda r: (r.cell_lat, r.cell_lon, r.chunk)):
        assert r.n == len(r.reports) <= 25
        got.setdefault((r.cell_lat, r.cell_lon), []).extend(tuple(x) for x in r.reports)
    want = {}
    for row in _report_rows():
        cell = (float(np.floor(row[1])) + 0.5, float(np.floor(row[2])) + 0.5)
        want.setdefault(cell, []).append(row)
    assert got == {k: sorted(v, key=_sort_key) for k, v in want.items()}
    hot_chunks = [r for r in chunks if (r.cell_lat, r.cell_lon) == (10.5, 20.5)]
    assert len(hot_chunks) > 1, "a hot cell must be split over several chunks"


def test_spectrum_equals_numpy_fft2(spark):
    rng = np.random.default_rng(3)
    cells = [(int(a), int(b), float(v)) for a, b, v in
             zip(rng.integers(-4, 5, 40), rng.integers(10, 22, 40), rng.random(40))]
    cells = list({(a, b): (a, b, v) for a, b, v in cells}.values())
    df = spark.createDataFrame(cells, "lat_idx bigint, lon_idx bigint, p double")
    lat0, lon0 = min(c[0] for c in cells), min(c[1] for c in cells)
    grid = np.zeros((max(c[0] for c in cells) - lat0 + 1, max(c[1] for c in cells) - lon0 + 1))
    for a, b, v in cells:
        grid[a - lat0, b - lon0] = v
    want = np.abs(np.fft.fft2(grid))
    got = sf.spectrum(df, "p").collect()
    assert len(got) == want.size
    for r in got:
        assert r.magnitude == pytest.approx(want[r.u, r.v], abs=1e-9)


def test_dense_raster_fills_gaps_with_the_smallest_value(spark):
    cells = [(0, 0, 3.0), (2, 3, 1.5), (1, 1, None), (2, 0, 7.0)]
    df = spark.createDataFrame(cells, "lat_idx bigint, lon_idx bigint, value double")
    got = {(r.row_idx, r.col_idx): r.value for r in sf.dense_raster(df, "value").collect()}
    assert len(got) == 3 * 4
    assert got[(0, 0)] == 3.0 and got[(2, 3)] == 1.5 and got[(2, 0)] == 7.0
    assert got[(1, 1)] == 1.5 and got[(0, 3)] == 1.5


def test_shuffled_and_salted_encounter_join_equals_the_broadcast_join(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    reports = pos.clean_reports_timed(position_reports(spark, data_dir))
    advisories = encounter_advisories(weather_advisories(sigmet_features(spark, data_dir)))
    broadcast = enc.encounter_pairs(reports, advisories)
    shuffled = enc.encounter_pairs(reports, advisories, broadcast_rows=0, broadcast_vertices=0, salt=3)
    assert rows_of_spark(shuffled.select(*enc.PAIR_COLUMNS)) == rows_of_spark(broadcast.select(*enc.PAIR_COLUMNS))


def test_dedupe_keeps_the_earliest_report_per_registration_and_minute(spark):
    cols = ("Id", "Reg", "PosTime")
    rows = [(1, "A", 60_000), (2, "A", 60_500), (3, "A", 119_999), (4, "A", 120_000),
            (5, "B", 60_500), (5, "B", 60_500), (6, None, 10), (7, None, 20), (8, "C", None)]
    base = spark.createDataFrame(rows, "Id bigint, Reg string, PosTime bigint")
    full = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "position_reports.parquet"))
    df = base.select(*[F.col(c) if c in cols else F.lit(None).cast(t).alias(c) for c, t in full.dtypes])
    got = sorted((r.Id, r.Reg, r.PosTime) for r in pos.dedupe_per_minute(df).collect())
    assert got == [(1, "A", 60_000), (4, "A", 120_000), (5, "B", 60_500), (6, None, 10), (8, "C", None)]


def test_approx_distinct_aircraft_is_within_five_percent_of_exact(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    clean = pos.clean_reports_with_operator(position_reports(spark, data_dir))
    exact = {(r.lat_idx, r.lon_idx): r.n for r in
             clean.select(F.floor(F.col("Lat") / 0.5).alias("lat_idx"), F.floor(F.col("Long") / 0.5).alias("lon_idx"), "Id")
             .groupBy("lat_idx", "lon_idx").agg(F.countDistinct("Id").alias("n")).collect()}
    got = {(round(r.cell_lat / 0.5 - 0.5), round(r.cell_lon / 0.5 - 0.5)): r.aircraft
           for r in tr.approx_distinct_aircraft(clean).collect()}
    assert set(got) == set(exact)
    for cell, n in exact.items():
        assert abs(got[cell] - n) <= 0.05 * n


def _prepared(spark):
    return encounter_advisories(weather_advisories(sigmet_features(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))))


@pytest.mark.parametrize("inclusive", [False, True])
def test_advisory_index_has_few_rows_and_every_covered_cell(spark, inclusive):
    live = enc.with_ring_key(_prepared(spark)).where("to_ms > from_ms").persist()
    cells = cell_cover(live, inclusive=inclusive).withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("from_ms") / enc.DAY_MS), F.floor(F.col("to_ms") / enc.DAY_MS))))
    index = enc.advisory_index(live, inclusive=inclusive).persist()
    assert index.agg(F.sum(F.expr("bit_count(cells)"))).first()[0] == cells.count() > 6 * index.count()
    assert index.count() <= enc.index_bounds(live)[0]


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sums_equal_the_sum_over_all_covered_cells(spark, inclusive):
    # Made-up rings: a box within one column, one on cell centres, a crossing one and one wound twice.
    rings = [[[0.1, 0.1], [0.3, 0.1], [0.3, 9.0], [0.1, 9.0]], [[-2.25, -2.25], [4.25, -2.25], [4.25, 4.25], [-2.25, 4.25]],
             [[0.0, 0.0], [7.0, 7.0], [7.0, 0.0], [0.0, 7.0]], [[0.0, 0.0], [6.0, 0.0], [3.0, 6.0]] * 2]
    made_up = spark.createDataFrame([(ring, 0, 1000 + k * 7 if k else -5) for k, ring in enumerate(rings)],
                                    "ring array<array<double>>, from_ms bigint, to_ms bigint")
    for advisories in (made_up, _prepared(spark).select("ring", "from_ms", "to_ms")):
        want = cell_cover(advisories, inclusive=inclusive).groupBy("lat_idx", "lon_idx").agg(F.sum(F.col("to_ms") - F.col("from_ms")))
        assert rows_of_spark(wx.cell_advisory_time(advisories, inclusive)) == rows_of_spark(want)
