"""Statistics of the weather that airlines' reports actually met, counted rather than estimated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS
from airexposure.operators import encounters as enc
from airexposure.operators import traffic as tr

NORMAL_95 = 1.96  # standard errors on either side that hold 95 % of a normal distribution


def weather_counts(timed: DataFrame, advisories: DataFrame, period: Column, by: list[str]) -> DataFrame:
    """(op, period, *by, reports, met): clean timed reports, and how many of them lie in an advisory.

    ``by`` may name the cell's indices.  A report counts once, however many advisories it meets.
    """
    dated = timed.withColumns({"period": period, "row": F.monotonically_increasing_id()})
    keys = ["op", "period", *by]
    met = (enc.encounter_pairs(dated, advisories, carry_report=("row", "period"))
           .groupBy(*keys).agg(F.countDistinct("row").alias("met")))
    total = tr.gridded(dated).withColumnRenamed("Op", "op").groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"))
    return total.join(met, keys, "left").withColumn("met", F.coalesce("met", F.lit(0)))


def weather_avoidance(counts: DataFrame) -> DataFrame:
    """(op, reports, observed, expected, ratio) from :func:`weather_counts` per cell and period.

    ``expected`` is the number of reports that would lie in advisories if the airline met as many as
    all traffic does in the same cells and periods.
    """
    place = Window.partitionBy(*CELL_KEYS, "period")
    share = F.sum("met").over(place) / F.sum("reports").over(place)
    return (counts.withColumn("expected", F.col("reports") * share).groupBy("op")
            .agg(F.sum("reports").alias("reports"), F.sum("met").alias("observed"), F.sum("expected").alias("expected"))
            .withColumn("ratio", F.try_divide("observed", "expected")))


def exposure_confidence(counts: DataFrame) -> DataFrame:
    """(op, days, share, std_error, low, high) from :func:`weather_counts` per day.

    Reports of one day depend on each other, so the error is taken from how the share changes when
    one day at a time is left out.  With a single day there is none.
    """
    airline = Window.partitionBy("op")
    others = ((F.sum("met").over(airline) - F.col("met"))
              / F.nullif(F.sum("reports").over(airline) - F.col("reports"), F.lit(0)))
    share, error = F.col("share"), F.lit(NORMAL_95) * F.col("std_error")
    return (counts.withColumn("others", others).groupBy("op")
            .agg(F.count(F.lit(1)).alias("days"), (F.sum("met") / F.sum("reports")).alias("share"),
                 F.var_pop("others").alias("variance"))
            .withColumn("std_error", F.when(F.col("days") > 1, F.sqrt((F.col("days") - 1) * F.col("variance"))))
            .select("op", "days", "share", "std_error",
                    F.when(error.isNotNull(), F.greatest(share - error, F.lit(0.0))).alias("low"),
                    F.when(error.isNotNull(), F.least(share + error, F.lit(1.0))).alias("high")))
