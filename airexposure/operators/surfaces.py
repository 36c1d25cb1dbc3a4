"""Surfaces (values per cell) for mapping: slices, crops, rasters, projections, spectra.

Surfaces are keyed by cell indices.  Dense rasters span a surface's extent;
they are bounded by the global grid (360 x 720 cells at 0.5 degrees), so
expanding one is a bounded job whatever the size of the traffic input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS, CELL_SIZE, cell_centre
from airexposure.functions.projections import gnomonic, gnomonic_literal, mercator
from airexposure.operators.common import spread

# Map window of the exposure plots, strict bounds in degrees.
EUROPE_WINDOW = {"south": 34.0, "north": 71.0, "west": -26.0, "east": 56.0}


def operator_surface(exposure: DataFrame, op: str) -> DataFrame:
    """One airline's (lat_idx, lon_idx, p); the name is matched exactly."""
    return exposure.where(F.col("op") == F.lit(op)).select(*CELL_KEYS, "p")


def crop(surface: DataFrame, south: float, north: float, west: float, east: float) -> DataFrame:
    lat, lon = F.col("cell_lat"), F.col("cell_lon")
    return surface.where((lat > south) & (lat < north) & (lon > west) & (lon < east))


def extent(surface: DataFrame, value: str = "p") -> DataFrame:
    """One row: min/max of cell_lat, cell_lon and the value (nulls for an empty surface)."""
    return surface.agg(
        F.min("cell_lat").alias("min_lat"), F.max("cell_lat").alias("max_lat"),
        F.min("cell_lon").alias("min_lon"), F.max("cell_lon").alias("max_lon"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def log_value(p):
    """Natural log of positive values; null for zero, negative or null."""
    return F.when(p > 0, F.log(p))


def dense_raster(surface: DataFrame, value: str = "value", size: float = CELL_SIZE) -> DataFrame:
    """Expand (lat_idx, lon_idx, value) over its full extent, both ends included.

    row_idx 0 is the southernmost row and col_idx 0 the westernmost column.
    Gaps and null values take the smallest non-null value.
    """
    bounds = surface.agg(F.min("lat_idx").alias("lat0"), F.max("lat_idx").alias("lat1"),
                         F.min("lon_idx").alias("lon0"), F.max("lon_idx").alias("lon1"))
    rows = bounds.select("lat0", "lon0", "lon1",
                         F.explode(F.sequence(F.lit(0), (F.col("lat1") - F.col("lat0")).cast("int")))
                         .alias("row_idx"))
    grid = (spread(rows, ["row_idx"])
            .select("row_idx", F.explode(F.sequence(F.lit(0), (F.col("lon1") - F.col("lon0")).cast("int")))
                    .alias("col_idx"), "lat0", "lon0")
            .withColumns({"lat_idx": F.col("lat0") + F.col("row_idx"),
                          "lon_idx": F.col("lon0") + F.col("col_idx")}))
    fill = surface.agg(F.min(value)).scalar()
    joined = grid.join(surface.select(*CELL_KEYS, value), CELL_KEYS, "left")
    return joined.select(
        "row_idx", "col_idx",
        cell_centre(F.col("lat_idx"), size).alias("cell_lat"),
        cell_centre(F.col("lon_idx"), size).alias("cell_lon"),
        F.coalesce(F.col(value), fill).alias("value"))


def with_mercator(cells: DataFrame) -> DataFrame:
    x, y = mercator(F.col("cell_lat"), F.col("cell_lon"))
    return cells.withColumns({"x": x, "y": y})


def with_gnomonic(cells: DataFrame, literal: bool = False) -> DataFrame:
    x, y = (gnomonic_literal if literal else gnomonic)(F.col("cell_lat"), F.col("cell_lon"))
    return cells.withColumns({"x": x, "y": y})


def spectrum(surface: DataFrame, value: str = "p") -> DataFrame:
    """Magnitude of the 2-D DFT of a surface on its full grid, unscaled and unshifted.

    The transform is separable: one grouped pass transforms each grid row,
    a second transforms each frequency column.  Each group holds one line of
    the grid (at most 720 values at 0.5 degrees), and rows without any value
    contribute zeros, so they are simply absent from the first pass.
    """
    lat0, lon0 = surface.agg(F.min("lat_idx")).scalar(), surface.agg(F.min("lon_idx")).scalar()
    n_rows = (surface.agg(F.max("lat_idx") - F.min("lat_idx") + 1)).scalar().cast("int")
    n_cols = (surface.agg(F.max("lon_idx") - F.min("lon_idx") + 1)).scalar().cast("int")
    cells = surface.select((F.col("lat_idx") - lat0).cast("int").alias("r"),
                           (F.col("lon_idx") - lon0).cast("int").alias("c"),
                           F.col(value).cast("double").alias("p"),
                           n_rows.alias("n_rows"), n_cols.alias("n_cols"))

    # Defined here so they travel to the Python workers by value: the
    # workers then need numpy and pandas, not this package.
    def row_transform(pdf: pd.DataFrame) -> pd.DataFrame:
        """1-D DFT along one grid row: (r, v, re, im) for v in 0..C-1."""
        cols = int(pdf["n_cols"].iloc[0])
        line = np.zeros(cols)
        line[pdf["c"].to_numpy()] = pdf["p"].to_numpy()
        f = np.fft.fft(line)
        return pd.DataFrame({"r": np.full(cols, pdf["r"].iloc[0], dtype="int32"),
                             "v": np.arange(cols, dtype="int32"), "re": f.real, "im": f.imag,
                             "n_rows": np.full(cols, pdf["n_rows"].iloc[0], dtype="int32")})

    def column_transform(pdf: pd.DataFrame) -> pd.DataFrame:
        """1-D DFT along one frequency column, completing the 2-D transform."""
        rows = int(pdf["n_rows"].iloc[0])
        line = np.zeros(rows, dtype=complex)
        line[pdf["r"].to_numpy()] = pdf["re"].to_numpy() + 1j * pdf["im"].to_numpy()
        f = np.fft.fft(line)
        return pd.DataFrame({"u": np.arange(rows, dtype="int32"),
                             "v": np.full(rows, pdf["v"].iloc[0], dtype="int32"),
                             "magnitude": np.abs(f)})

    by_row = cells.groupBy("r").applyInPandas(
        row_transform, "r int, v int, re double, im double, n_rows int")
    return by_row.groupBy("v").applyInPandas(column_transform, "u int, v int, magnitude double")
