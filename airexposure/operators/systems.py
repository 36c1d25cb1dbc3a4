"""Weather systems: advisories of one hazard that follow or overlap each other in time and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS
from airexposure.operators.components import components


def system_members(cover: DataFrame) -> DataFrame:
    """(advisory, system) for every advisory of a cell cover; a system bears its smallest advisory's number.

    ``cover`` has one row for each cell of an ``advisory``, with hazard, from_ms and to_ms.  In each
    cell the advisories of one unbroken stretch of time are linked to the first of them only, so there are no
    more links than cover rows; chains across cells are then followed to their end.
    """
    in_order = Window.partitionBy(*CELL_KEYS, "hazard").orderBy("from_ms", "to_ms", "advisory")
    earlier = F.max("to_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(earlier.isNull() | (F.col("from_ms") > earlier), F.col("advisory"))
    links = (cover.withColumn("first", first)
             .select("advisory", F.last("first", ignorenulls=True).over(in_order).alias("first")).distinct())
    found = components(links.select(F.col("advisory").alias("a"), F.col("first").alias("b")))
    linked = found.select(F.col("node").alias("advisory"), F.col("root").alias("system"))
    return (cover.select("advisory").distinct().join(linked, "advisory", "left")
            .select("advisory", F.coalesce("system", "advisory").alias("system")))


def weather_systems(cover: DataFrame, members: DataFrame, met: DataFrame) -> DataFrame:
    """(hazard, start_ms, end_ms, bulletins, cells, reports) of each system.

    ``met`` holds a (row, advisory) for each report and advisory that met; a report counts once a system.
    """
    named = cover.join(members, "advisory")
    systems = named.groupBy("system").agg(
        F.first("hazard").alias("hazard"), F.min("from_ms").alias("start_ms"), F.max("to_ms").alias("end_ms"))
    bulletins = named.groupBy("system").agg(F.countDistinct("bulletin").alias("bulletins"))
    cells = named.groupBy("system").agg(F.countDistinct(*CELL_KEYS).alias("cells"))
    reports = met.join(members, "advisory").groupBy("system").agg(F.countDistinct("row").alias("reports"))
    return (systems.join(bulletins, "system").join(cells, "system").join(reports, "system", "left")
            .select("hazard", "start_ms", "end_ms", "bulletins", "cells", F.coalesce("reports", F.lit(0)).alias("reports")))
