"""Weather frequency per cell from the cell cover of timed advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS, YEAR_MS, utc_day
from airexposure.operators.cover import cover_changes

DEFAULT_PERIOD_MS = YEAR_MS
HOUR_MS = 3_600_000


def time_changes(advisories: DataFrame, inclusive: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """(cell, *by, ms, n): by how much advisory time and the number of advisories differ from the cell south of it.

    Advisories add where a covered run of a column begins and subtract behind its end, so none gives a
    row for each of its cells.  Changes of different advisories simply add up.
    """
    sign = F.col("sign")
    return (cover_changes(advisories, inclusive=inclusive).groupBy(*CELL_KEYS, *by)
            .agg(F.sum(sign * (F.col("to_ms") - F.col("from_ms"))).alias("ms"), F.sum(sign).alias("n")))


def summed_time(changes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Advisory time of every covered cell, from :func:`time_changes`, by running sums along each column."""
    north = Window.partitionBy("lon_idx", *by).orderBy("lat_idx")
    runs = changes.where("ms != 0 or n != 0").select(
        "lon_idx", *by, F.col("lat_idx").alias("first"), (F.lead("lat_idx").over(north) - 1).alias("last"),
        F.sum("ms").over(north).alias("total_ms"), F.sum("n").over(north).alias("covering"))
    return runs.where("covering > 0").select(F.explode(F.sequence("first", "last")).alias("lat_idx"), "lon_idx", *by, "total_ms")


def cell_advisory_time(advisories: DataFrame, inclusive: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Summed ``to_ms - from_ms`` per covered cell: overlaps, repeats and negatives all add."""
    return summed_time(time_changes(advisories, inclusive, by), by)


def weather_frequency(advisories: DataFrame, inclusive: bool = False, period_ms: int = DEFAULT_PERIOD_MS,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """P(wx|cell): advisory time over the period, not clamped, so it may exceed 1.

    Milliseconds are summed as integers and divided once, which is exact and
    does not depend on the order partial sums are combined in.
    """
    return (cell_advisory_time(advisories, inclusive, by)
            .withColumn("p", F.col("total_ms") / F.lit(float(period_ms)))
            .drop("total_ms"))


def cell_advisory_lists(cover: DataFrame) -> DataFrame:
    """The advisories covering each cell, sorted by (file_name, feature_no).

    A cell's list is bounded by the advisory table (not by traffic).
    """
    return (cover.groupBy(*CELL_KEYS)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list(F.struct("file_name", "feature_no"))).alias("advisories")))


def weather_episodes(cover: DataFrame) -> DataFrame:
    """(cell, start_ms, end_ms, bulletins): unbroken stretches of time under advisories.

    An advisory that starts when another ends continues its episode.
    """
    spans = (cover.where(F.col("to_ms") > F.col("from_ms"))
             .select(*CELL_KEYS, "from_ms", "to_ms", "bulletin").distinct())
    in_order = Window.partitionBy(*CELL_KEYS).orderBy("from_ms", "to_ms", "bulletin")
    earlier = F.max("to_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("from_ms") <= earlier, 0).otherwise(1)
    numbered = spans.withColumn("opens", opens).withColumn("episode", F.sum("opens").over(in_order))
    return (numbered.groupBy(*CELL_KEYS, "episode")
            .agg(F.min("from_ms").alias("start_ms"), F.max("to_ms").alias("end_ms"),
                 F.countDistinct("bulletin").alias("bulletins")).drop("episode"))


def traffic_under_weather(timed: DataFrame, episodes: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Each cell's reports and hours within and outside weather episodes of a period.

    ``timed`` holds reports with their cell.  A report meets at most one
    episode, since those of a cell are disjoint; they are joined by cell and day.
    """
    reports = timed.where((F.col("PosTime") >= start_ms) & (F.col("PosTime") < end_ms))
    hours = (F.least("end_ms", F.lit(end_ms)) - F.greatest("start_ms", F.lit(start_ms))) / F.lit(HOUR_MS)
    weather = (episodes.where((F.col("end_ms") > start_ms) & (F.col("start_ms") < end_ms))
               .groupBy(*CELL_KEYS).agg(F.sum(hours).alias("weather_hours")))
    days = episodes.withColumn("day", F.explode(F.sequence(utc_day(F.col("start_ms")), utc_day(F.col("end_ms")))))
    met = (reports.withColumn("day", utc_day(F.col("PosTime"))).join(days, [*CELL_KEYS, "day"])
           .where((F.col("start_ms") < F.col("PosTime")) & (F.col("PosTime") < F.col("end_ms")))
           .groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("met")))
    total = reports.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("total"))
    under = F.coalesce("met", F.lit(0))
    out = (total.join(weather, CELL_KEYS).join(met, CELL_KEYS, "left")
           .withColumns({"calm_hours": F.lit((end_ms - start_ms) / HOUR_MS) - F.col("weather_hours"),
                         "weather_reports": under, "calm_reports": F.col("total") - under}))
    calm = F.try_divide("calm_reports", "calm_hours")
    return out.withColumn("ratio", F.try_divide(F.col("weather_reports") / F.col("weather_hours"), calm))
