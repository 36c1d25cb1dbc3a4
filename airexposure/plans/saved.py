"""Reloading results saved by earlier stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airexposure.plans import surfaces, traffic
from airexposure.session import default_location, fresh_storage
from airexposure.sources import results


def read_saved_results(spark: SparkSession, data_dir: str, saved: str | None = None,
                       layout: str = "cell_op_value", arrays: bool = False) -> DataFrame:
    """A stored result as a later stage sees it: nested pairs, read back flat.

    ``saved`` is the folder of an existing result in ``layout``, stored as
    JSON lines or, with ``arrays``, as files that each hold one JSON array.
    Without it the airline shares are computed and saved to a fresh folder
    under the shared storage root first.
    """
    if saved is None:
        saved, layout, arrays = fresh_storage(spark, "saved_results"), "cell_op_value", False
        traffic.airline_share_by_cell(spark, data_dir, output=saved)
    read = results.read_result_arrays if arrays else results.read_result
    return read(spark, saved, layout)


def map_surface_file(spark: SparkSession, data_dir: str, op: str = surfaces.DEFAULT_OPERATOR,
                     output: str | None = None) -> DataFrame:
    """One airline's exposure surface as the single JSON array that map pages load, read back flat."""
    output = output or default_location(spark, data_dir, "map_surface_file")
    results.write_array_file(surfaces.airline_exposure_surface(spark, data_dir, op), output, "cell_value")
    return read_saved_results(spark, data_dir, output, "cell_value", arrays=True)
