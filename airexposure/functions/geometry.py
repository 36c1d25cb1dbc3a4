"""Polygon expressions: ring extraction, bounds and the even-odd point test.

Rings are arrays of ``[lon, lat]`` vertices.  The containment rule is the
crossing-number test on edges between consecutive vertices (the last joined
to the first).  For a point (lat, lon) an edge counts when

    min(lon1, lon2) < lon <= max(lon1, lon2)
    and lat <= max(lat1, lat2)
    and (lat1 = lat2 or lat <= (lon - lon1) * (lat2 - lat1) / (lon2 - lon1) + lat1)

and the point is inside when an odd number of edges count.  A box therefore
contains its north and east sides but not its south and west ones.  The
arithmetic keeps that order of operations so results are bit-for-bit stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airexposure.functions.json_text import listed_with_hash
from airexposure.schemas import RING_TYPE


def first_ring_candidate(coordinates: Column) -> Column:
    """The first element of the raw GeoJSON coordinates text, parsed as a list of vertices.

    Null if the text isn't exactly one JSON value.
    """
    listed = listed_with_hash(coordinates)
    alone = F.get_json_object(listed, "$[1]") == F.xxhash64(coordinates).cast("string")
    return F.when(alone, F.from_json(F.get_json_object(listed, "$[0][0]"), RING_TYPE))


def well_formed_ring(candidate: Column) -> Column:
    """The candidate when it is a non-empty list of ``[lon, lat]`` number pairs, else null.

    A point, a line, a multi-area (whose first element holds rings), empty
    or unparsable text all fail.  Holes and further parts are never read,
    and the ring is returned exactly as given.
    """
    ok = (F.size(candidate) > 0) & F.forall(
        candidate, lambda v: (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull())
    return F.when(ok, candidate)


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last one differs from it."""
    return F.when(F.element_at(ring, -1) == ring[0], ring).otherwise(
        F.concat(ring, F.array(ring[0])))


def ring_lats(ring: Column) -> Column:
    return F.transform(ring, lambda v: v[1])


def ring_lons(ring: Column) -> Column:
    return F.transform(ring, lambda v: v[0])


def ring_edges(ring: Column) -> Column:
    """Edges between consecutive vertices, the last joined to the first.

    Each edge carries its ends and the bounds the test needs, computed once
    per polygon instead of once per tested point.
    """
    n = F.size(ring)

    def edge(i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, (i + 1) % n + 1)
        return F.struct(
            a[0].alias("lon1"), a[1].alias("lat1"),
            b[0].alias("lon2"), b[1].alias("lat2"),
            F.least(a[0], b[0]).alias("lon_lo"),
            F.greatest(a[0], b[0]).alias("lon_hi"),
            F.greatest(a[1], b[1]).alias("lat_hi"),
        )

    return F.transform(F.sequence(F.lit(0), n - 1), edge)


def edge_counts(lat: Column, lon: Column, e: Column) -> Column:
    slope_lat = F.try_divide((lon - e["lon1"]) * (e["lat2"] - e["lat1"]),
                             e["lon2"] - e["lon1"]) + e["lat1"]
    return (
        (e["lon_lo"] < lon) & (lon <= e["lon_hi"]) & (lat <= e["lat_hi"])
        & ((e["lat1"] == e["lat2"]) | (lat <= slope_lat))
    )


def inside_ring(lat: Column, lon: Column, edges: Column) -> Column:
    """True when (lat, lon) is inside the ring whose :func:`ring_edges` are given."""
    crossings = F.size(F.filter(edges, lambda e: edge_counts(lat, lon, e)))
    return (crossings % 2) == 1


def edge_threshold(lon: Column, e: Column) -> Column:
    """For an edge spanning ``lon``, the highest latitude for which it counts.

    An edge with min(lon1, lon2) < lon <= max(lon1, lon2) counts for a point
    at that longitude exactly when ``lat <= threshold``: its higher end for
    an edge of constant latitude, else the lower of its higher end and its
    latitude interpolated at ``lon`` (same arithmetic as :func:`edge_counts`).
    """
    slope_lat = F.try_divide((lon - e["lon1"]) * (e["lat2"] - e["lat1"]),
                             e["lon2"] - e["lon1"]) + e["lat1"]
    return F.when(e["lat1"] == e["lat2"], e["lat_hi"]).otherwise(F.least(e["lat_hi"], slope_lat))


def column_thresholds(lon: Column, edges: Column) -> Column:
    """Thresholds of the edges spanning ``lon``; a point at that longitude is
    inside when an odd number of them are >= its latitude."""
    spanning = F.filter(edges, lambda e: (e["lon_lo"] < lon) & (lon <= e["lon_hi"]))
    return F.transform(spanning, lambda e: edge_threshold(lon, e))
