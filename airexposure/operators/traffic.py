"""Traffic factors from clean, gridded reports: counts, shares and densities.

All shares are computed from one per-(cell, airline) count table, so the
reports are scanned and shuffled once; normalising totals are small
aggregates joined back (or windows over groups bounded by the number of
airlines per cell or cells per airline), never a global sort.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airexposure.functions.grid import CELL_KEYS, CELL_SIZE, centres, with_cell


def gridded(reports: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    return with_cell(reports, size=size)


def report_total(clean: DataFrame) -> DataFrame:
    """Exactly one row: the number of reports (0 for none)."""
    return clean.agg(F.count(F.lit(1)).alias("n"))


def cell_airline_counts(clean: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    """(lat_idx, lon_idx, op, n): reports per cell and airline, map-side combined."""
    return (gridded(clean, size).groupBy(*CELL_KEYS, F.col("Op").alias("op"))
            .agg(F.count(F.lit(1)).alias("n")))


def cell_counts(clean: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    return gridded(clean, size).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n"))


def share_within(counts: DataFrame, group: list[str], value: str = "n") -> DataFrame:
    """Add ``p`` = value / its sum over ``group``."""
    total = F.sum(value).over(Window.partitionBy(*group))
    return counts.withColumn("p", F.col(value) / total)


def airline_share(counts: DataFrame) -> DataFrame:
    """P(op|cell) from cell-airline counts; sums to 1 in each cell."""
    return share_within(counts, CELL_KEYS)


def cell_given_airline(counts: DataFrame) -> DataFrame:
    """P(cell|op) from cell-airline counts; sums to 1 for each airline.

    The window groups one airline's cells, at most the size of the grid.
    """
    return share_within(counts, ["op"])


def traffic_density(cell_n: DataFrame) -> DataFrame:
    """P(cell): each cell's reports over all reports, via a scalar subquery."""
    total = cell_n.agg(F.sum("n")).scalar()
    return cell_n.withColumn("p", F.col("n") / total)


def dominant(shares: DataFrame, value: str = "n") -> DataFrame:
    """The airline with the largest share per cell; ties go to the smallest name.

    Compared on counts, which order like the shares within a cell, so ties
    are exact.  ``min_by`` over (-count, op) is a plain aggregate with
    map-side combine.
    """
    key = F.struct((-F.col(value)).alias("neg"), F.col("op").alias("op"))
    return (shares.groupBy(*CELL_KEYS)
            .agg(F.min_by(F.struct("op", "p"), key).alias("best"))
            .select(*CELL_KEYS, F.col("best.op").alias("op"), F.col("best.p").alias("p")))


def airline_spellings(reports: DataFrame) -> DataFrame:
    """(op, airline, reports): every spelling with the most frequent one of the same airline.

    Case, outer white space and the encoding of accents make no difference.
    Names are compared after counting, so Python sees each spelling once.
    """
    @F.pandas_udf(T.StringType())
    def airline_key(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name).strip().lower())

    counts = reports.where(F.col("Op").isNotNull()).groupBy(F.col("Op").alias("op")).agg(F.count(F.lit(1)).alias("reports"))
    best = F.min(F.struct(-F.col("reports"), "op")).over(Window.partitionBy("key"))
    return counts.withColumn("key", airline_key("op")).select("op", best["op"].alias("airline"), "reports")


def with_recovered_airline(clean: DataFrame, reports: DataFrame) -> DataFrame:
    """``clean`` with ``op``, the airline, taken from the report's airline code where its name is missing.

    A code's name is the one that most of all ``reports`` with this code give, the smallest on a tie.
    ``recovered`` tells which names come from the code.  Empty or blank names are missing, and an
    empty code is none.
    """
    missing = F.coalesce(F.col("Op"), F.lit("")).rlike(r"^\s*$")
    counts = (reports.where(~missing & (F.col("OpIcao") != "")).groupBy(F.col("OpIcao").alias("code"), F.col("Op").alias("name"))
              .agg(F.count(F.lit(1)).alias("n")))
    names = counts.groupBy("code").agg(F.min_by("name", F.struct(-F.col("n"), "name")).alias("name"))
    found = clean.join(names, F.col("OpIcao") == F.col("code"), "left")
    return found.select("Id", "PosTime", "archive", "member", "OpIcao", F.when(missing, F.col("name")).otherwise(F.col("Op")).alias("op"),
                        (missing & F.col("name").isNotNull()).alias("recovered"))


def approx_distinct_aircraft(clean: DataFrame, size: float = CELL_SIZE,
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per cell (1% relative error)."""
    return (gridded(clean, size).groupBy(*CELL_KEYS)
            .agg(F.approx_count_distinct("Id", rsd).cast("double").alias("aircraft"))
            .select(*centres(size), "aircraft"))


def cell_report_chunks(clean: DataFrame, partitions: int | None = None, longest: int = 10_000) -> DataFrame:
    """The reports of each 1-degree cell as sorted lists, in ordered chunks.

    One row per (cell, chunk): ``n`` reports of that chunk and their list of
    (PosTime, Lat, Long, GAlt, Reg, Call, Op), sorted with nulls first.
    Concatenating a cell's chunks in ``chunk`` order gives the cell's full
    sorted list, and the chunks' ``n`` add up to the cell's reports.

    A busy cell can hold a large share of all traffic, so its list is never
    gathered in one task or one row: the reports are range-sorted by (cell,
    list fields, a row tag that tells exact repeats apart), which splits a
    hot cell over many partitions, and each partition's part of a cell is cut
    into chunks of at most ``longest`` reports.  Chunk numbers ascend in list
    order, with gaps.
    """
    fields = ["PosTime", "Lat", "Long", "GAlt", "Reg", "Call", "Op"]
    n = partitions or int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gridded_1deg = clean.select(
        (F.floor("Lat") + F.lit(0.5)).alias("cell_lat"), (F.floor("Long") + F.lit(0.5)).alias("cell_lon"),
        *fields, F.monotonically_increasing_id().alias("_tag"))
    ranged = (gridded_1deg.repartitionByRange(n, "cell_lat", "cell_lon", *fields, "_tag")
              .withColumn("part", F.spark_partition_id().cast("bigint")))
    place = F.row_number().over(Window.partitionBy("cell_lat", "cell_lon", "part").orderBy(*fields, "_tag"))
    cut = ranged.withColumn("piece", F.floor((place - 1) / F.lit(longest)))
    return (cut.groupBy("cell_lat", "cell_lon", "part", "piece")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list(F.struct(*fields))).alias("reports"))
            .select("cell_lat", "cell_lon", (F.col("part") * F.lit(1 << 32) + F.col("piece")).alias("chunk"),
                    "n", "reports"))
