"""Map-ready jobs: one airline's surface, its crops and rasters, density grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.functions.grid import centres
from airexposure.operators import positions as pos
from airexposure.operators import surfaces as sf
from airexposure.operators import traffic as tr
from airexposure.operators.common import materialize
from airexposure.plans.stages import cell_exposure, keep_result
from airexposure.sources.tables import position_reports, sigmet_features

DEFAULT_OPERATOR = "Skyvora Air"


def _surface(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    e = cell_exposure(position_reports(spark, data_dir), sigmet_features(spark, data_dir))
    return sf.operator_surface(e, op)


def _density(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = tr.cell_counts(pos.clean_reports_with_operator(position_reports(spark, data_dir)))
    return tr.traffic_density(counts)


def _grid_input(surface: DataFrame) -> DataFrame:
    """A surface checkpointed once before a raster or spectrum, whose extent and
    fill value are scalar subqueries that would otherwise each recompute it.
    A surface has at most one row per grid cell."""
    return materialize(surface)


def airline_exposure_surface(spark: SparkSession, data_dir: str, op: str = DEFAULT_OPERATOR,
                             output: str | None = None) -> DataFrame:
    """One airline's per-cell exposure; stored as one JSON-lines file of (cell, value)."""
    surface = _surface(spark, data_dir, op).select(*centres(), "p")
    return keep_result(surface, data_dir, "airline_exposure_surface", "cell_value", output, single_file=True)


def surface_extent(spark: SparkSession, data_dir: str, op: str = DEFAULT_OPERATOR) -> DataFrame:
    """Extent and value range of one airline's surface."""
    return sf.extent(_surface(spark, data_dir, op).select(*centres(), "p"))


def log_surface(spark: SparkSession, data_dir: str, op: str = DEFAULT_OPERATOR) -> DataFrame:
    """One airline's surface on a natural-log scale."""
    return _surface(spark, data_dir, op).select(*centres(), sf.log_value(F.col("p")).alias("value"))


def surface_crop(spark: SparkSession, data_dir: str, op: str = DEFAULT_OPERATOR) -> DataFrame:
    """One airline's surface within the European map window (strict bounds)."""
    return sf.crop(_surface(spark, data_dir, op).select(*centres(), "p"), **sf.EUROPE_WINDOW)


def exposure_log_raster(spark: SparkSession, data_dir: str, op: str = DEFAULT_OPERATOR) -> DataFrame:
    """Dense log-scale raster of one airline's surface with Mercator coordinates."""
    logged = _grid_input(_surface(spark, data_dir, op)).withColumn("value", sf.log_value(F.col("p")))
    raster = sf.dense_raster(logged, "value")
    return sf.with_mercator(raster).select("row_idx", "col_idx", "cell_lat", "cell_lon", "value", "x", "y")


def dense_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic-density surface expanded over its full extent."""
    return sf.dense_raster(_grid_input(_density(spark, data_dir)).withColumnRenamed("p", "value"), "value")


def mercator_raster_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mercator metres of every cell of the dense density grid."""
    raster = sf.dense_raster(_grid_input(_density(spark, data_dir)).withColumnRenamed("p", "value"), "value")
    return sf.with_mercator(raster).select("row_idx", "col_idx", "cell_lat", "cell_lon", "x", "y")


def traffic_density_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude of the 2-D DFT of the traffic-density grid."""
    return sf.spectrum(_grid_input(_density(spark, data_dir)), "p")


def gnomonic_density_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density cells on the plane tangent at (0, 0), in kilometres."""
    cells = _density(spark, data_dir).select(*centres(), "n", "p")
    return sf.with_gnomonic(cells)


def gnomonic_density_projection_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density cells through the spectrum sketch's literal tangent-plane mapping."""
    cells = _density(spark, data_dir).select(*centres(), "n", "p")
    return sf.with_gnomonic(cells, literal=True)
