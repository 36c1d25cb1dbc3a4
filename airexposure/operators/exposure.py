"""Bayesian weather exposure per cell and airline, and its sums per airline.

    exposure(cell, op) = P(cell|op) * (P(op|wx,cell) * P(wx|cell) / P(op|cell))

summed over cells estimates P(wx|op).  The four factors are small
aggregates (one row per cell, or per cell and airline), so combining them is
cheap; the expensive work is in the encounter join and the report scans.
Extra keys in ``by`` (such as a month) are carried through every factor,
and ``hazard=True`` splits weather frequency and encounter shares by hazard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS


def exposure_factors(counts: DataFrame, weather: DataFrame, wx_counts: DataFrame,
                     by: tuple[str, ...] = (), hazard: bool = False) -> DataFrame:
    """(*by, cell, op[, hazard], share, weather, share_wx, cell_given) for pairs in all four,
    with the airline's encounters in the cell and its reports everywhere.

    ``counts``: (*by, cell, op, n) clean reports; ``weather``: (*by, cell[, hazard], p);
    ``wx_counts``: (*by, cell, op[, hazard], n) encounters.
    """
    by = list(by)
    hz = ["hazard"] if hazard else []
    traffic = counts.select(
        *by, *CELL_KEYS, "op",
        (F.col("n") / F.sum("n").over(Window.partitionBy(*by, *CELL_KEYS))).alias("share"),
        (F.col("n") / F.sum("n").over(Window.partitionBy(*by, "op"))).alias("cell_given"),
        F.sum("n").over(Window.partitionBy(*by, "op")).alias("reports"))
    under_wx = wx_counts.select(
        *by, *CELL_KEYS, "op", *hz,
        (F.col("n") / F.sum("n").over(Window.partitionBy(*by, *CELL_KEYS, *hz))).alias("share_wx"),
        F.col("n").alias("encounters"))
    freq = weather.select(*by, *CELL_KEYS, *hz, F.col("p").alias("weather"))
    return (traffic.join(under_wx, [*by, *CELL_KEYS, "op"])
            .join(freq, [*by, *CELL_KEYS, *hz])
            .select(*by, *CELL_KEYS, "op", *hz, "share", "weather", "share_wx", "cell_given",
                    "encounters", "reports"))


def cell_exposure(factors: DataFrame) -> DataFrame:
    p = F.col("cell_given") * (F.col("share_wx") * F.col("weather") / F.col("share"))
    return factors.withColumn("p", p)


def airline_exposure(exposure: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of per-cell exposure per airline (and extra keys)."""
    return exposure.groupBy(*by, "op").agg(F.sum("p").alias("p"))


def exposure_share_by_cell(exposure: DataFrame) -> DataFrame:
    """Per-cell exposure rescaled to sum to 1 over the airlines of a cell (null for a zero sum)."""
    total = F.sum("p").over(Window.partitionBy(*CELL_KEYS))
    return exposure.withColumn("share", F.try_divide(F.col("p"), total))


def rank_in_cell(exposure: DataFrame) -> DataFrame:
    """Adds ``rank``: the airline's place in its cell by exposure, ties by name.

    Within a cell, exposure is proportional to encounters / reports.  That
    ratio is compared as a decimal, so equal exposures tie whatever rounding
    did to ``p``.
    """
    ratio = F.col("encounters").cast("decimal(24,12)") / F.col("reports").cast("decimal(13,0)")
    order = F.when(F.col("weather") > 0, ratio).when(F.col("weather") < 0, -ratio).otherwise(F.lit(0))
    return exposure.withColumn("rank", F.row_number().over(
        Window.partitionBy(*CELL_KEYS).orderBy(order.desc(), "op")))
