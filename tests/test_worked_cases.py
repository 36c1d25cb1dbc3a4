"""Cases worked out by hand: validity clauses, the ring rule, the cell cover and the encounter bounds.

All bulletins, outlines and reports are made up for the tests.
"""

import os
from datetime import datetime, timezone
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from airexposure.functions.geometry import inside_ring, ring_edges
from airexposure.functions.validity import with_validity_columns
from airexposure.operators import encounters as enc
from airexposure.operators.cover import cell_cover
from airexposure.sources.report_files import load_report_files

SQUARE = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]]


def _ms(day, hour, minute=0, month=1):
    return int(datetime(2025, month, day, hour, minute, tzinfo=timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("text, start, end, reason", [
    ("SIGMET 1 VALID 050600/051230 X-", _ms(5, 6), _ms(5, 12, 30), None),
    ("SIGMET 2 VALID 042200/050200 X-", _ms(4, 22), _ms(5, 2), None),
    ("SIGMET 3 VALID 052200/060200 X-", _ms(5, 22), _ms(6, 2), None),
    # Any other day counts as the day before for a start and the day after for an end.
    ("SIGMET 4 VALID 200600/200700 X-", _ms(4, 6), _ms(6, 7), None),
    ("SIGMET 5 VALID 052400/060200 X-", None, None, "bad_start"),
    ("SIGMET 6 VALID 050600/050760 X-", _ms(5, 6), None, "bad_end"),
    ("SIGMET 7 VALID 050600-051200 X-", None, None, "malformed_clause"),
    ("SIGMET 8 valid 050600/051200 X-", None, None, "no_valid_clause"),
])
def test_validity_clause(spark, text, start, end, reason):
    df = spark.createDataFrame([(text, "20250105.json")], "raw string, file_name string")
    row = with_validity_columns(df, "raw", "file_name").first()
    assert (row.from_ms, row.to_ms, row.reject_reason) == (start, end, reason)


def test_a_ring_holds_its_north_and_east_sides_only(spark):
    points = [(1.0, 1.0, True), (2.0, 1.0, True), (1.0, 2.0, True), (2.0, 2.0, True), (0.0, 1.0, False),
              (1.0, 0.0, False), (0.0, 0.0, False), (2.1, 1.0, False), (-0.1, 1.0, False), (1.0, 2.1, False)]
    df = spark.createDataFrame([(*p, SQUARE) for p in points], "lat double, lon double, want boolean, ring array<array<double>>")
    got = df.select("lat", "lon", "want", inside_ring(F.col("lat"), F.col("lon"), ring_edges(F.col("ring"))).alias("got"))
    assert [r for r in got.collect() if r.want != r.got] == []


@pytest.mark.parametrize("north, inclusive, lat_indices", [
    (2.0, False, {0, 1, 2, 3}), (2.0, True, {0, 1, 2, 3}), (0.4, False, set()), (0.4, True, {0}),
    (1.2, False, {0, 1}), (1.3, False, {0, 1}), (1.3, True, {0, 1, 2})])
def test_cover_holds_cells_whose_centre_is_inside(spark, north, inclusive, lat_indices):
    ring = [[lon, min(lat, north)] for lon, lat in SQUARE]
    df = spark.createDataFrame([(ring,)], "ring array<array<double>>")
    got = {(r.lat_idx, r.lon_idx) for r in cell_cover(df, inclusive=inclusive).collect()}
    assert got == {(i, j) for i in lat_indices for j in range(4)}


def test_encounter_bounds_are_strict(spark):
    advisories = spark.createDataFrame(
        [("20250105.json", 0, "square", SQUARE, "TS", 1000, 2000, 10_000, 20_000)],
        "file_name string, feature_no int, coordinates string, ring array<array<double>>, hazard string, "
        "from_ms bigint, to_ms bigint, base bigint, ceiling bigint")
    cases = [(1, 1001, 10_001), (2, 1999, 19_999), (3, 1000, 15_000), (4, 2000, 15_000), (5, 1500, 10_000), (6, 1500, 20_000)]
    reports = spark.createDataFrame([(i, t, 1.1, 1.1, alt, "Air", "2025-01-05.tar.gz") for i, t, alt in cases],
                                    "Id bigint, PosTime bigint, Lat double, Long double, GAlt bigint, Op string, archive string")
    assert {r.Id for r in enc.encounter_pairs(reports, advisories).collect()} == {1, 2}


def test_reports_in_rings_equal_a_test_of_every_report(spark):
    # A concave outline, one within a single cell, one over many cells, and a repeated one.
    rings = {"notch": [[0.0, 0.0], [6.0, 0.0], [6.0, 6.0], [3.0, 0.7], [0.0, 6.0]], "tiny": [[1.1, 1.1], [1.2, 1.1], [1.15, 1.3]],
             "large": [[-3.0, -3.0], [7.5, -3.0], [7.5, 7.5], [-3.0, 7.5], [-3.0, -3.0]]}
    rows = [("a", k, name, ring) for k, (name, ring) in enumerate(rings.items())] + [("b", 0, "notch", rings["notch"])]
    df = spark.createDataFrame(rows, "file_name string, feature_no int, coordinates string, ring array<array<double>>")
    # A lattice of points, many of them on cell borders and on edges.
    reports = spark.range(61 * 61).select(
        F.col("id").alias("Id"), F.lit(1).cast("bigint").alias("PosTime"),
        (F.floor(F.col("id") / 61) * 0.25 - 5).alias("Lat"), ((F.col("id") % 61) * 0.25 - 5).alias("Long"))
    every = (df.crossJoin(reports).where(inside_ring(F.col("Lat"), F.col("Long"), ring_edges(F.col("ring"))))
             .groupBy("file_name", "feature_no").count())
    want = {(r.file_name, r.feature_no): r["count"] for r in every.collect()}
    got = {(r.file_name, r.feature_no): r.reports for r in enc.reports_in_rings(reports, df).collect()}
    assert got == {(f, k): want.get((f, k), 0) for f, k, _, _ in rows}
    assert got["a", 0] == got["b", 0] > 0


def test_outlines_are_never_sent_to_every_task(spark, scratch):
    # A stored table of a few outlines looks small, but may cover very many cells.
    spark.createDataFrame([("a", 0, "square", SQUARE)], "file_name string, feature_no int, coordinates string, ring array<array<double>>"
                          ).write.parquet(f"{scratch}/rings")
    reports = spark.createDataFrame([(k, 1, 1.1, 1.1) for k in range(20)], "Id bigint, PosTime bigint, Lat double, Long double")
    counted = enc.reports_in_rings(reports, spark.read.parquet(f"{scratch}/rings"), together=3)
    lines = counted._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for k, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = takewhile(lambda n: depths[n] > depths[k], range(k + 1, len(lines)))
            assert not any("edges#" in lines[n] or "outline#" in lines[n] for n in below)
    assert [row.reports for row in counted.collect()] == [20]


def test_report_files_of_one_month(spark, scratch):
    files = {"2025-11-30.tar.gz": ['{"Id": 1, "Op": "Air"}'],
             "2025-12-01.tar.gz": ['{"Id": 2, "Op": "\\u00c5ir ", "New": 1}', "", '{"Id": 3', '{"Id": 4, "Lat": "n/a"}', '{"Id": 5}', '{"Id": 5}'],
             "archive=2025-12-02.tar.gz": ['{"Id": 6}']}
    for folder, lines in files.items():
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "part.json"), "w") as f:
            f.write("\n".join(lines))
    got = sorted((r.Id, r.Op or "", r.archive) for r in load_report_files(spark, f"{scratch}/*2025-12-*").collect())
    first, second = "2025-12-01.tar.gz", "2025-12-02.tar.gz"
    assert got == [(2, "Åir ", first), (5, "", first), (5, "", first), (6, "", second)]
