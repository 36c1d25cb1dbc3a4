"""Map projections of cell centres, as Column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Sphere radius and true-scale latitude of the map's Mercator projection.
MERCATOR_RADIUS_M = 6_370_997.0
MERCATOR_TRUE_SCALE_LAT = 1.0
MERCATOR_ORIGIN = (-89.0, -180.0)  # lower-left corner, (lat, lon) in degrees


def gnomonic(lat_deg: Column, lon_deg: Column, lat0: float = 0.0, lon0: float = 0.0,
             radius: float = EARTH_RADIUS_KM) -> tuple[Column, Column]:
    """Gnomonic (tangent-plane) projection centred on (lat0, lon0).

    Snyder, *Map Projections: A Working Manual* (1987).  Points on the far
    hemisphere (cos c <= 0) have no image and give null.
    """
    phi, lam = F.radians(lat_deg), F.radians(lon_deg)
    phi0, lam0 = math.radians(lat0), math.radians(lon0)
    dlam = lam - F.lit(lam0)
    cos_c = (F.lit(math.sin(phi0)) * F.sin(phi)
             + F.lit(math.cos(phi0)) * F.cos(phi) * F.cos(dlam))
    x = F.lit(radius) * F.cos(phi) * F.sin(dlam) / cos_c
    y = F.lit(radius) * (F.lit(math.cos(phi0)) * F.sin(phi)
                         - F.lit(math.sin(phi0)) * F.cos(phi) * F.cos(dlam)) / cos_c
    visible = cos_c > 0
    return F.when(visible, x), F.when(visible, y)


def gnomonic_literal(lat_deg: Column, lon_deg: Column,
                     radius: float = EARTH_RADIUS_KM) -> tuple[Column, Column]:
    """The spectrum sketch's own tangent-plane mapping, axes swapped on purpose.

    Latitude is used as the longitude angle and vice versa, and the
    unit-sphere plane coordinates go through ``radius * atan2(v, radius)``.
    Null where the denominator is 0.
    """
    lam, phi = F.radians(lat_deg), F.radians(lon_deg)
    d = F.cos(phi) * F.cos(lam)
    x1 = F.try_divide(F.cos(phi) * F.sin(lam), d)
    y1 = F.try_divide(F.sin(phi), d)
    r = F.lit(radius)
    ok = d != 0
    return F.when(ok, r * F.atan2(x1, r)), F.when(ok, r * F.atan2(y1, r))


def mercator(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column]:
    """Mercator metres from the map's lower-left corner, x east and y north."""
    k = MERCATOR_RADIUS_M * math.cos(math.radians(MERCATOR_TRUE_SCALE_LAT))
    lat0, lon0 = MERCATOR_ORIGIN
    y0 = math.log(math.tan(math.pi / 4 + math.radians(lat0) / 2))
    x = F.lit(k) * (F.radians(lon_deg) - F.lit(math.radians(lon0)))
    y = F.lit(k) * (F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_deg) / 2)) - F.lit(y0))
    return x, y
