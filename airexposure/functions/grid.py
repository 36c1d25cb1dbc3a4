"""The regular latitude/longitude grid that keys every per-cell result.

A cell is named by integer indices ``floor(v / size)`` for joins and
grouping, and by its centre ``(index + 0.5) * size`` on output.  A point on
a cell border belongs to the cell north or east of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_SIZE = 0.5
CELL_KEYS = ["lat_idx", "lon_idx"]
DAY_MS = 86_400_000
YEAR_MS = 365 * DAY_MS


def cell_index(value: Column, size: float = CELL_SIZE) -> Column:
    return F.floor(value / F.lit(float(size)))


def cell_centre(index: Column, size: float = CELL_SIZE) -> Column:
    return (index + F.lit(0.5)) * F.lit(float(size))


def with_cell(df: DataFrame, lat: str = "Lat", lon: str = "Long",
              size: float = CELL_SIZE) -> DataFrame:
    """Add ``lat_idx``/``lon_idx`` for the point in columns ``lat``/``lon``."""
    return df.withColumns({
        "lat_idx": cell_index(F.col(lat), size),
        "lon_idx": cell_index(F.col(lon), size),
    })


def centres(size: float = CELL_SIZE, prefix: str = "") -> list[Column]:
    """``cell_lat``/``cell_lon`` columns from the cell indices."""
    return [cell_centre(F.col(f"{prefix}lat_idx"), size).alias("cell_lat"),
            cell_centre(F.col(f"{prefix}lon_idx"), size).alias("cell_lon")]


def utc_day(epoch_ms: Column) -> Column:
    """Days since 1970-01-01 of an epoch-millisecond instant, in UTC."""
    return F.floor(epoch_ms / F.lit(DAY_MS))


def utc_date(epoch_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant, whatever the session time zone."""
    return F.date_from_unix_date(utc_day(epoch_ms).cast("int"))
