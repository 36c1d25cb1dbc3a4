"""Saved results: every nested-pair layout reads back exactly as written."""

import json
import os

import pytest

from airexposure.sources import results
from tests.frames import rows_of_spark

# Made-up rows with odd values: an empty airline, accents, trailing space, nulls.
ROWS = {
    "cell_op_value": ([(10.25, -0.25, "Göksel Air", 0.5), (10.25, -0.25, "", 0.25),
                       (-89.75, 179.75, "Nordvika Air ", None)],
                      "cell_lat double, cell_lon double, op string, p double"),
    "cell_value": ([(0.25, 0.75, 1e-300), (-0.25, -0.75, 2.5)],
                   "cell_lat double, cell_lon double, p double"),
    "cell_count_value": ([(0.25, 0.75, 3, 0.125), (1.25, 0.75, 9007199254740993, 0.875)],
                         "cell_lat double, cell_lon double, n bigint, p double"),
    "cell_op_pair": ([(0.25, 0.75, "A", 1.0), (1.25, 0.75, None, 0.0)],
                     "cell_lat double, cell_lon double, op string, p double"),
    "op_value": ([("A", 0.1), ("", 0.2), ("Ünïcode", None)], "op string, p double"),
}


@pytest.mark.parametrize("layout", sorted(ROWS))
def test_nested_layout_round_trip(spark, scratch, layout):
    rows, schema = ROWS[layout]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, layout)
    results.write_result(df, path, layout)
    first = json.loads(next(open(os.path.join(path, f)) for f in sorted(os.listdir(path))
                            if f.endswith(".json") and os.path.getsize(os.path.join(path, f))).readline())
    assert set(first) == {"_1", "_2"}
    assert rows_of_spark(results.read_result(spark, path, layout)) == rows_of_spark(df)


def test_single_file_surface_reads_back(spark, scratch):
    rows, schema = ROWS["cell_value"]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "surface")
    results.write_single_file(df, path, "cell_value")
    parts = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(parts) == 1
    assert rows_of_spark(results.read_result(spark, path, "cell_value")) == rows_of_spark(df)


def test_json_array_files_flatten(spark, scratch):
    path = os.path.join(scratch, "arrays")
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w") as f:
        json.dump([{"_1": {"_1": 0.25, "_2": 0.75}, "_2": 0.5},
                   {"_1": {"_1": -0.25, "_2": 1.75}, "_2": 1e-9}], f, indent=1)
    with open(os.path.join(path, "b.json"), "w") as f:
        json.dump([{"_1": {"_1": 10.25, "_2": 20.75}, "_2": 3.0}], f)
    got = rows_of_spark(results.read_result_arrays(spark, path, "cell_value"))
    assert got == [(-0.25, 1.75, 1e-9), (0.25, 0.75, 0.5), (10.25, 20.75, 3.0)]
