"""Encounters: (report, advisory) pairs in one time window, altitude band and area.

The join is a spatial and temporal index join, not a cartesian product.
Two sizes of cells index an advisory: it has one row for every block of 8 x 8
grid cells that it touches and every time bucket of its validity, and the row
holds the covered cells of the block as the bits of one number.  Each report
has exactly one block and one bucket.  An equi-join on (block, bucket) thus
yields each candidate pair once, and the residual condition tests the report's
cell bit, the strict time and altitude bounds and then the exact even-odd ring
(cheap tests first).

The advisory index is bounded by the advisory table, not by traffic.  It is
broadcast when its row count is under a limit that is checked before
planning; beyond it both sides are shuffled on the join key, where adaptive
execution splits hot (block, bucket) partitions and a salt spreads a single
hot key over several tasks.  The exact ring test runs only on
pairs that passed the time and altitude bounds, against a per-advisory
table of ring edges, so the index itself stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.functions.geometry import inside_ring
from airexposure.functions.grid import CELL_KEYS, CELL_SIZE, cell_centre, centres, with_cell
from airexposure.operators.common import materialize, spread
from airexposure.operators.cover import bbox_cells, cell_cover, with_bounds

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DEFAULT_BUCKET_MS = DAY_MS
# Upper bound of index rows up to which the advisory index is broadcast
# instead of shuffling both sides.  A row takes about 100 bytes, so the
# broadcast stays under about 200 MB; the real index is usually well under
# its bound, which counts whole boxes rather than covered blocks.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Vertices up to which the table of ring edges is broadcast; an edge takes
# about 60 bytes, so about 60 MB.
DEFAULT_BROADCAST_VERTICES = 1_000_000
# Tasks over which the reports of one hot key are spread when both sides are
# shuffled; the advisory side is repeated as many times.
DEFAULT_SALT = 32
# Reports of one cell that a task tests against the outlines crossing it.
DEFAULT_TOGETHER = 5_000
BLOCK_KEYS = ["block_lat", "block_lon"]
BLOCK_BITS = 3  # a block has 2^3 cells a side, one bit each of a 64-bit number
ALL_CELLS = -1

REPORT_PAYLOAD = ["Id", "PosTime", "Lat", "Long", "GAlt", "Op", "archive"]
PAIR_COLUMNS = ["Id", "PosTime", "Lat", "Long", "GAlt", "op", "cell_lat", "cell_lon",
                "file_name", "feature_no", "hazard"]
RING_KEY = ["file_name", "feature_no", "ring_key"]

MODES = ("cover", "coarse", "exact")


def with_ring_key(advisories: DataFrame) -> DataFrame:
    """Tag each advisory row with a hash of its coordinate text, so pairs can
    find the ring again.

    Together with file_name and feature_no it names the ring (the ring is a
    function of the text); identical repeated rows share it, which is
    harmless because their rings are equal.
    """
    return advisories.withColumn("ring_key", F.xxhash64("coordinates"))


def _live(advisories: DataFrame) -> DataFrame:
    return advisories.where(F.col("to_ms") > F.col("from_ms"))


def _buckets(bucket_ms: int):
    first = F.floor(F.col("from_ms") / F.lit(bucket_ms))
    last = F.floor(F.col("to_ms") / F.lit(bucket_ms))
    return first, last


def _block(cell: str):
    return F.shiftright(cell, BLOCK_BITS)


def _bit_in_block():
    """The place of the cell (lat_idx, lon_idx) among the bits of its block."""
    def within(cell):
        return F.col(cell).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))

    return (within("lat_idx") * F.lit(1 << BLOCK_BITS) + within("lon_idx")).cast("int")


def advisory_index(advisories: DataFrame, mode: str = "cover", inclusive: bool = False,
                   bucket_ms: int = DEFAULT_BUCKET_MS, size: float = CELL_SIZE,
                   extra_keys: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """Advisory rows keyed by (block, time bucket), with the block's ``cells``, without their rings.

    ``cover``/``coarse`` set the bits of covered cells; ``exact`` sets all bits in every block of
    the bounding box, since any point inside the ring lies in one of them.
    Rows whose validity is empty or reversed can match no report and are
    left out here (they still count in weather frequency).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    live = _live(advisories)
    keep = [*RING_KEY, "hazard", "from_ms", "to_ms", "base", "ceiling", *extra_keys, *carry]
    if mode == "exact":
        def blocks(lo: str, hi: str):
            return F.explode(F.sequence(_block(lo), _block(hi)))
        indexed = (with_bounds(live, size).withColumn("block_lat", blocks("min_lat_idx", "max_lat_idx"))
                   .withColumn("block_lon", blocks("min_lon_idx", "max_lon_idx"))
                   .select(*keep, *BLOCK_KEYS, F.lit(ALL_CELLS).cast("bigint").alias("cells")))
    else:
        # Repeated advisory rows cover the same cells, so a group has a whole number of rows for each bit.
        bit = F.expr("shiftleft(1L, bit)")
        covered = cell_cover(live, size, inclusive).select(
            *keep, _block("lat_idx").alias("block_lat"), _block("lon_idx").alias("block_lon"), _bit_in_block().alias("bit"))
        indexed = (covered.groupBy(*keep, *BLOCK_KEYS).agg(F.bit_or(bit).alias("cells"), F.count(F.lit(1)).alias("rows"))
                   .withColumn("copy", F.explode(F.sequence(F.lit(1), F.expr("rows div bit_count(cells)")))))
    first, last = _buckets(bucket_ms)
    return indexed.withColumn("bucket", F.explode(F.sequence(first, last))).select(*keep, *BLOCK_KEYS, "cells", "bucket")


def index_bounds(advisories: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
                 size: float = CELL_SIZE) -> tuple[int, int]:
    """(upper bound of :func:`advisory_index` rows, number of ring vertices).

    The bound is the box's blocks times buckets per advisory, computed from the
    rings' bounds with one small aggregate, so the broadcast decision never
    has to build the index first.
    """
    b = with_bounds(_live(advisories), size)
    first, last = _buckets(bucket_ms)
    blocks = (_block("max_lat_idx") - _block("min_lat_idx") + 1) * (_block("max_lon_idx") - _block("min_lon_idx") + 1)
    row = b.agg(F.sum(blocks * (last - first + 1)).alias("bound"),
                F.sum("n_vertices").alias("vertices")).first()
    return int(row["bound"] or 0), int(row["vertices"] or 0)


def _salted(reports: DataFrame, index: DataFrame, salt: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``salt`` to join on: each report has one, each index row all."""
    return (reports.withColumn("salt", F.pmod(F.xxhash64("Id", "PosTime", "Lat", "Long"), F.lit(salt))),
            index.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1)))))


def keyed_reports(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
                  size: float = CELL_SIZE, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    cols = [c for c in REPORT_PAYLOAD if c in reports.columns] + list(extra_keys)
    return with_cell(reports.select(*cols), size=size).withColumns({
        "block_lat": _block("lat_idx"), "block_lon": _block("lon_idx"), "bit": _bit_in_block(),
        "bucket": F.floor(F.col("PosTime") / F.lit(bucket_ms))})


def encounter_pairs(reports: DataFrame, advisories: DataFrame, mode: str = "cover",
                    inclusive: bool = False, bucket_ms: int = DEFAULT_BUCKET_MS,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    broadcast_vertices: int = DEFAULT_BROADCAST_VERTICES, salt: int = DEFAULT_SALT,
                    size: float = CELL_SIZE, extra_keys: tuple[str, ...] = (),
                    carry_report: tuple[str, ...] = (), carry_advisory: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of clean timed reports and encounter advisories.

    Returns the report's ``Id, PosTime, Lat, Long, GAlt, op``, its cell
    (indices and centre), ``archive``, and the advisory's ``file_name,
    feature_no, hazard``.  All bounds are strict.  Repeated rows on either
    side give repeated pairs.  ``extra_keys`` are columns of both inputs
    that must also be equal (such as a month), kept in the output;
    ``carry_report`` and ``carry_advisory`` are further columns to keep.

    Plan: (1) reports join the (block, bucket) index with the time and
    altitude residual; (2) the surviving pairs join the ring edges of their
    advisory and keep those inside the ring.  Both small sides are
    broadcast when their size bounds allow, so the reports are never
    shuffled; otherwise the join shuffles on its salted keys.
    """
    adv = with_ring_key(advisories)
    index = advisory_index(adv, mode, inclusive, bucket_ms, size, extra_keys, carry_advisory)
    left = keyed_reports(reports, bucket_ms, size, (*extra_keys, *carry_report))
    keys = [*BLOCK_KEYS, "bucket", *extra_keys]
    index_rows, vertices = index_bounds(adv, bucket_ms, size)
    if index_rows <= broadcast_rows:
        index = F.broadcast(index)
    else:
        left, index = _salted(left, index, salt)
        keys.append("salt")
    r, a = left.alias("r"), index.alias("a")
    cond = [F.col(f"r.{k}") == F.col(f"a.{k}") for k in keys]
    cond += [
        F.expr("shiftright(a.cells, r.bit) & 1 = 1"),
        F.col("a.from_ms") < F.col("r.PosTime"), F.col("r.PosTime") < F.col("a.to_ms"),
        F.col("a.base") < F.col("r.GAlt"), F.col("r.GAlt") < F.col("a.ceiling"),
    ]
    pairs = r.join(a, on=cond, how="inner").select(
        "r.Id", "r.PosTime", "r.Lat", "r.Long", "r.GAlt", F.col("r.Op").alias("op"),
        "r.lat_idx", "r.lon_idx", *centres(size, "r."), "r.archive",
        "a.file_name", "a.feature_no", "a.ring_key", "a.hazard", *[f"r.{k}" for k in (*extra_keys, *carry_report)],
        *[f"a.{k}" for k in carry_advisory])
    if mode != "coarse":
        rings = (with_bounds(_live(adv), size).select(*RING_KEY, "edges")
                 .dropDuplicates(RING_KEY))
        if vertices <= broadcast_vertices:
            rings = F.broadcast(rings)
        pairs = (pairs.join(rings, RING_KEY)
                 .where(inside_ring(F.col("Lat"), F.col("Long"), F.col("edges")))
                 .drop("edges"))
    return pairs.drop("ring_key")


def encounter_counts(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(lat_idx, lon_idx, op, *by, n): pairs per cell and airline (and more keys)."""
    return pairs.groupBy(*CELL_KEYS, "op", *by).agg(F.count(F.lit(1)).alias("n"))


def candidate_pair_counts(reports: DataFrame, advisories: DataFrame,
                          size: float = CELL_SIZE) -> DataFrame:
    """Report x cover-row products per cell, before any time, altitude or ring test.

    Computed as (reports per cell) x (cover rows per cell) from two
    aggregates, so no pair is materialised.
    """
    rep = with_cell(reports, size=size).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("nr"))
    cov = cell_cover(advisories, size).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("nc"))
    return (rep.join(cov, CELL_KEYS).select(*CELL_KEYS, (F.col("nr") * F.col("nc")).alias("pairs")))


def outline_cells(outlines: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    """(outline, cell, edges) for the cells in which points can lie inside an outline.

    Where no edge comes near a cell, all its points share one answer: such a
    cell is kept when it lies inside, without edges.  Other cells carry the
    edges that can count for one of their points.
    """
    near = F.lit(1e-6)  # degrees, more than any rounding
    south, west = F.col("lat_idx") * F.lit(size) - near, F.col("lon_idx") * F.lit(size) - near
    north, east = south + F.lit(size) + 2 * near, west + F.lit(size) + 2 * near

    def can_count(e):
        return (e["lon_lo"] <= east) & (e["lon_hi"] >= west) & (e["lat_hi"] >= south)

    crossed = F.exists("edges", lambda e: can_count(e) & (F.least(e["lat1"], e["lat2"]) <= north))
    centre = cell_centre(F.col("lat_idx"), size), cell_centre(F.col("lon_idx"), size)
    return (bbox_cells(outlines, size).withColumn("crossed", crossed)
            .where(F.col("crossed") | inside_ring(*centre, F.col("edges")))
            .select("outline", *CELL_KEYS, F.when(F.col("crossed"), F.filter("edges", can_count)).alias("edges")))


def reports_in_rings(reports: DataFrame, rings: DataFrame, size: float = CELL_SIZE,
                     together: int = DEFAULT_TOGETHER) -> DataFrame:
    """For each ring row, the number of reports inside it (0 when none).

    Each distinct outline is counted once.  Cells wholly inside it add their
    report count; single reports are tested only in the cells along its edges.
    Both sides of that test are shuffled.  A cell with more than ``together``
    reports is split into parts, and only its outlines are repeated for each part.
    """
    named = rings.withColumn("outline", F.sha2("coordinates", 256))
    outlines = spread(named.select("outline", "ring"), ["outline"]).dropDuplicates(["outline"])
    cells = materialize(outline_cells(outlines, size))
    points = with_cell(reports.select("Id", "PosTime", "Lat", "Long"), size=size)
    # One row for each cell of the grid that has reports, so its size has a limit at any traffic.
    per_cell = F.broadcast(points.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n")))
    parts = F.ceil(F.col("n") / F.lit(together))
    met = cells.join(per_cell, CELL_KEYS)
    whole = met.where(F.col("edges").isNull()).select("outline", "n")
    along = (met.where(F.col("edges").isNotNull())
             .select("outline", *CELL_KEYS, "edges", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part")))
    single = points.join(per_cell, CELL_KEYS).select(
        *CELL_KEYS, "Lat", "Long", F.pmod(F.xxhash64("Id", "PosTime", "Lat", "Long"), parts).alias("part"))
    tested = (single.join(along.hint("merge"), [*CELL_KEYS, "part"])
              .where(inside_ring(F.col("Lat"), F.col("Long"), F.col("edges")))
              .groupBy("outline").agg(F.count(F.lit(1)).alias("n")))
    hits = whole.unionByName(tested).groupBy("outline").agg(F.sum("n").alias("reports"))
    return (named.join(hits, "outline", "left")
            .select("file_name", "feature_no",
                    F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports")))
