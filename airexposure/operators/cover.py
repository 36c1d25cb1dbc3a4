"""Bounding boxes and grid-cell cover of advisory areas.

The cover of an area lists the cells whose centre lies inside its ring.
Candidates come from the bounding box's corner cells; by default the box's
northernmost row and easternmost column are not tested (so an area within
one row or column covers nothing), and ``inclusive=True`` tests them too.
All work is per advisory row and needs no join.  The test runs as a
scanline: for each candidate column the thresholds of the edges spanning
its centre longitude are computed once, and a candidate row is covered when
an odd number of thresholds lie at or above its centre latitude.  This is
the per-point even-odd rule evaluated column by column, so results are
identical, but only covered cells are ever materialised as rows.  Each
advisory's candidates are bounded by the size of the global grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.functions.geometry import close_ring, column_thresholds, ring_edges, ring_lats, ring_lons
from airexposure.functions.grid import CELL_SIZE, cell_centre, cell_index


GEOMETRY_COLUMNS = ("closed_ring", "n_vertices", "min_lat", "max_lat", "min_lon", "max_lon", "edges")


def with_geometry(rings: DataFrame) -> DataFrame:
    """Add the closed ring, its vertex count, its box and its edges.

    A table that already has them (such as prepared advisories computed
    once and checkpointed) is returned as it is.
    """
    if all(c in rings.columns for c in GEOMETRY_COLUMNS):
        return rings
    out = rings.withColumn("closed_ring", close_ring(F.col("ring")))
    lats, lons = ring_lats(F.col("closed_ring")), ring_lons(F.col("closed_ring"))
    return out.withColumns({
        "n_vertices": F.size("closed_ring"),
        "min_lat": F.array_min(lats), "max_lat": F.array_max(lats),
        "min_lon": F.array_min(lons), "max_lon": F.array_max(lons),
        "edges": ring_edges(F.col("closed_ring")),
    })


def with_bounds(rings: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    """Add the ring geometry (:func:`with_geometry`) and the box's corner cell indices."""
    out = with_geometry(rings)
    return out.withColumns({
        "min_lat_idx": cell_index(F.col("min_lat"), size),
        "max_lat_idx": cell_index(F.col("max_lat"), size),
        "min_lon_idx": cell_index(F.col("min_lon"), size),
        "max_lon_idx": cell_index(F.col("max_lon"), size),
    })


def polygon_bounds(rings: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    b = with_bounds(rings, size)
    return b.select(
        "file_name", "feature_no", "n_vertices", "min_lat", "max_lat", "min_lon", "max_lon",
        cell_centre(F.col("min_lat_idx"), size).alias("min_cell_lat"),
        cell_centre(F.col("min_lon_idx"), size).alias("min_cell_lon"),
        cell_centre(F.col("max_lat_idx"), size).alias("max_cell_lat"),
        cell_centre(F.col("max_lon_idx"), size).alias("max_cell_lon"),
    )


def _index_range(lo: str, hi: str, inclusive: bool):
    if inclusive:
        return F.sequence(F.col(lo), F.col(hi))
    # sequence(a, a - 1) would count down, so an empty range is spelled out.
    return F.when(F.col(hi) > F.col(lo), F.sequence(F.col(lo), F.col(hi) - 1)).otherwise(
        F.array().cast("array<bigint>"))


def cell_cover(rings: DataFrame, size: float = CELL_SIZE, inclusive: bool = False) -> DataFrame:
    """One row per (advisory row, covered cell): the input columns plus cell indices.

    The result keeps every input column (and ``edges``), so later joins can
    test points against the ring without another lookup.
    """
    b = with_bounds(rings, size)
    rows = _index_range("min_lat_idx", "max_lat_idx", inclusive)
    cols = _index_range("min_lon_idx", "max_lon_idx", inclusive)

    def covered_in_column(j):
        thresholds = column_thresholds(cell_centre(j, size), F.col("edges"))
        inside = F.filter(rows, lambda i: F.size(F.filter(
            thresholds, lambda t: cell_centre(i, size) <= t)) % 2 == 1)
        return F.transform(inside, lambda i: F.struct(i.alias("lat_idx"), j.alias("lon_idx")))

    cells = F.flatten(F.transform(cols, covered_in_column))
    return b.select("*", F.inline(cells))


def cover_changes(rings: DataFrame, size: float = CELL_SIZE, inclusive: bool = False) -> DataFrame:
    """Where the cover (:func:`cell_cover`) begins and ends: the input columns, a cell and ``sign``.

    Going north along a column of cells, a run of covered ones begins at a cell with the sign 1 and
    ends before one with -1.  A column has a few runs at most, whatever its height.
    """
    b = with_bounds(rings, size)
    south, behind = F.col("min_lat_idx"), F.col("max_lat_idx") + F.lit(1 if inclusive else 0)

    def next_row(t):
        """The first row whose centre lies north of a threshold."""
        near = F.floor(t / F.lit(size) - F.lit(0.5))
        row = (F.when(cell_centre(near + 1, size) <= t, near + 2).when(cell_centre(near, size) <= t, near + 1).otherwise(near))
        return F.greatest(south, F.least(behind, row))

    def runs(j):
        # A closed ring crosses a column an even number of times, so every second threshold ends a run.
        rows = F.array_sort(F.transform(column_thresholds(cell_centre(j, size), F.col("edges")), next_row))
        return F.transform(rows, lambda i, k: F.struct(
            i.alias("lat_idx"), j.alias("lon_idx"), F.when(k % 2 == 0, 1).otherwise(-1).alias("sign")))

    changes = F.flatten(F.transform(_index_range("min_lon_idx", "max_lon_idx", inclusive), runs))
    return b.select("*", F.inline(changes))


def bbox_cells(rings: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    """Every cell the ring's bounding box touches, last row and column included.

    Any point inside the ring lies in one of these cells, so joining points to
    them on the cell key and then testing the ring finds all containments.
    """
    b = with_bounds(rings, size)
    return (b.withColumn("lat_idx", F.explode(F.sequence("min_lat_idx", "max_lat_idx")))
             .withColumn("lon_idx", F.explode(F.sequence("min_lon_idx", "max_lon_idx"))))


def cover_output(cover: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    return cover.select("file_name", "feature_no",
                        cell_centre(F.col("lat_idx"), size).alias("cell_lat"),
                        cell_centre(F.col("lon_idx"), size).alias("cell_lon"))
