"""Loading jobs: archive backfill planning, report table loads and upserts.

The report table is Parquet partitioned by ``archive_day`` (the day an
archive file is named after) and ``delivery``.  Typed reports replace their
own delivery's days; raw lines are added once per position.  So deliveries
never erase each other, and a load repeated or resumed after a stop leaves
one complete copy.  Stored tables live under the session's shared
checkpoint folder unless a location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airexposure.functions.grid import CELL_KEYS, centres
from airexposure.operators import positions as pos
from airexposure.operators import traffic as tr
from airexposure.operators.common import materialize, read_stored
from airexposure.schemas import POSITION_REPORT_SCHEMA, REPORT_COLUMNS
from airexposure.session import apply_runtime_conf, default_location
from airexposure.sources import report_lines as rl
from airexposure.sources.tables import POSITION_REPORTS, archive_listing, position_reports, report_lines, table_path

PERIOD = ("2025-01-01", "2025-12-31")
# Deliveries of the report table: typed reports (unless named otherwise) and raw lines.
TYPED, LINES = "reports", "lines"
POSITION = ["archive", "member", "line_no"]
REPORT_TABLE_SCHEMA = T.StructType(
    POSITION_REPORT_SCHEMA.fields + [T.StructField("line_no", T.LongType()), T.StructField("archive_day", T.DateType()),
                                     T.StructField("delivery", T.StringType())])
QUARANTINE_SCHEMA = "member string, line_no bigint, line string, archive string"
SOURCES_SCHEMA = "path string, size bigint, modified timestamp, archive_day date"
DAILY_COUNTS_SCHEMA = "lat_idx bigint, lon_idx bigint, op string, n bigint, archive_day date"


def missing_days(listing: DataFrame, start: str, end: str) -> DataFrame:
    """Days in [start, end] with no archive loaded ('hdfs': D.tar.gz) or staged
    ('local': D.tar.gz or D.zip).  Names must match exactly."""
    seg = F.substring_index(F.col("path"), "/", -1)
    day = F.try_to_date(F.substring(seg, 1, 10), "yyyy-MM-dd")
    text = F.date_format(day, "yyyy-MM-dd")
    present = (
        ((F.col("store") == "hdfs") & (seg == F.concat(text, F.lit(".tar.gz"))))
        | ((F.col("store") == "local")
           & ((seg == F.concat(text, F.lit(".tar.gz"))) | (seg == F.concat(text, F.lit(".zip")))))
    )
    have = listing.where(day.isNotNull() & present).select(day.alias("day")).distinct()
    period = listing.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    return period.join(have, "day", "left_anti")


def plan_archive_backfill(spark: SparkSession, data_dir: str, start: str = PERIOD[0],
                          end: str = PERIOD[1]) -> DataFrame:
    """Days of the period with no position archive loaded or staged."""
    return missing_days(archive_listing(spark, data_dir), start, end)


def with_archive_day(reports: DataFrame) -> DataFrame:
    return reports.withColumn("archive_day", pos.archive_day(F.col("archive")))


def of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of the archive days in ``days``.

    The days, at most those of the calendar, become a literal filter, so only their folders are read.
    """
    wanted = [row["archive_day"] for row in days.select("archive_day").distinct().collect()]
    day = F.col("archive_day")
    return rows.where(day.isin([d for d in wanted if d is not None]) | (day.isNull() if None in wanted else F.lit(False)))


def write_report_days(reports: DataFrame, table: str, delivery: str = TYPED) -> None:
    """Store one delivery of typed reports.

    The same delivery loaded again replaces its days; days and deliveries
    that aren't among ``reports`` stay.
    """
    apply_runtime_conf(reports.sparkSession)
    rows = with_archive_day(reports).select(
        *REPORT_COLUMNS, F.lit(None).cast("bigint").alias("line_no"), "archive_day",
        F.lit(delivery).alias("delivery"))
    by_day(rows).write.mode("overwrite").partitionBy("archive_day", "delivery").parquet(table)


def by_day(rows: DataFrame) -> DataFrame:
    """Rows brought together by day in partitions of an even size, so that a day
    gets as many files as it needs, not one from every task."""
    return rows.hint("rebalance", F.col("archive_day"))


def read_report_table(spark: SparkSession, table: str, delivery: str | None = None) -> DataFrame:
    rows = read_stored(spark, table, REPORT_TABLE_SCHEMA)
    return rows.where(F.col("delivery") == delivery) if delivery else rows


def read_report_period(spark: SparkSession, table: str, first: str, last: str) -> DataFrame:
    """Stored reports of the archive days from ``first`` to ``last``, such as one month; only their folders are read."""
    return read_report_table(spark, table).where(F.col("archive_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def ingest_position_reports(spark: SparkSession, data_dir: str, table: str | None = None,
                            delivery: str = TYPED) -> DataFrame:
    """Load typed reports into the day-partitioned report table; reports per day loaded.

    When a day arrives in several deliveries, each needs its own name.
    """
    table = table or default_location(spark, data_dir, "report_table")
    source = position_reports(spark, data_dir)
    write_report_days(source, table, delivery)
    stored = of_days(read_report_table(spark, table, delivery), with_archive_day(source).select("archive_day").distinct())
    return stored.groupBy("archive_day").agg(F.count(F.lit(1)).alias("reports"))


def load_report_lines(lines: DataFrame, table: str, quarantine: str) -> None:
    """Add valid lines to the report table and invalid ones to quarantine.

    Only positions (archive, member, line_no) that aren't stored yet are
    written.  So a day may arrive in any number of deliveries, and a load
    that is repeated, or resumed after a stop, adds what is missing.
    """
    spark = lines.sparkSession
    parsed = rl.parse_report_lines(lines)
    days = materialize(with_archive_day(lines).select("archive_day").distinct())
    known = of_days(read_report_table(spark, table, LINES), days).select(*POSITION)
    valid = with_archive_day(rl.valid_reports(parsed).join(known, POSITION, "left_anti"))
    rows = valid.select(*REPORT_COLUMNS, "line_no", "archive_day", F.lit(LINES).alias("delivery"))
    by_day(rows).write.mode("append").partitionBy("archive_day", "delivery").parquet(table)
    known = read_stored(spark, quarantine, QUARANTINE_SCHEMA).select(*POSITION)
    (rl.invalid_lines(parsed).join(known, POSITION, "left_anti")
     .write.mode("append").partitionBy("archive").parquet(quarantine))


def lines_per_archive(lines: DataFrame) -> DataFrame:
    return lines.groupBy("archive").agg(F.count(F.lit(1)).alias("lines"))


def ingest_report_lines(spark: SparkSession, data_dir: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Parse, quarantine and merge raw lines; per archive: lines, loaded, quarantined."""
    table = table or default_location(spark, data_dir, "report_table")
    quarantine = quarantine or default_location(spark, data_dir, "quarantine")
    lines = report_lines(spark, data_dir)
    load_report_lines(lines, table, quarantine)
    return line_load_summary(spark, lines_per_archive(lines), table, quarantine)


def line_load_summary(spark: SparkSession, per_archive: DataFrame, table: str, quarantine: str) -> DataFrame:
    """``per_archive`` (archive, lines) with the stored and the quarantined lines of each archive."""
    loaded = (read_report_table(spark, table, LINES).groupBy("archive")
              .agg(F.count(F.lit(1)).alias("loaded")))
    quarantined = (read_stored(spark, quarantine, QUARANTINE_SCHEMA).groupBy("archive")
                   .agg(F.count(F.lit(1)).alias("quarantined")))
    return (per_archive.join(loaded, "archive", "left").join(quarantined, "archive", "left")
            .select("archive", "lines",
                    F.coalesce("loaded", F.lit(0)).alias("loaded"),
                    F.coalesce("quarantined", F.lit(0)).alias("quarantined")))


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, size, modified) of a table's data files; none is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                    F.col("_metadata.file_modification_time").alias("modified")))


def day_marks(spark: SparkSession, table: str) -> DataFrame:
    """(archive_day, mark): a number that changes whenever files of a day are written to the report table."""
    day = F.try_to_date(F.regexp_extract("path", "/archive_day=([^/]*)/", 1), "yyyy-MM-dd")
    return (listed_files(spark, table).groupBy(day.alias("archive_day"))
            .agg(F.bit_xor(F.xxhash64("path", "size", "modified")).alias("mark")))


def merge_reports(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Bring a report table up to date with a folder's typed reports and raw lines."""
    merge_typed_reports(spark, table_path(data_dir, POSITION_REPORTS), table, f"{table}_sources")
    load_report_lines(report_lines(spark, data_dir), table, quarantine)


def merge_typed_reports(spark: SparkSession, source: str, table: str, sources: str) -> None:
    """Load typed reports from files that are new or have changed since the last time.

    ``sources`` keeps the files already read, with the archive days in each.  The days of new, changed
    and removed files are written again from just those files that hold them; a day that no file holds
    any more stays as it was.  The list is replaced last, so a load that is stopped starts over.
    """
    file = ["path", "size", "modified"]
    listed = listed_files(spark, source)
    known = read_stored(spark, sources, SOURCES_SCHEMA)
    new = [row["path"] for row in listed.join(known, file, "left_anti").collect()]
    gone = materialize(known.join(listed, file, "left_anti"))
    if not new and gone.isEmpty():
        return
    reports = spark.read.schema(POSITION_REPORT_SCHEMA)
    kept = known.join(listed, file, "left_semi")
    if new:
        found = with_archive_day(reports.parquet(*new).select("archive", F.col("_metadata.file_path").alias("path")))
        kept = kept.unionByName(listed.where(F.col("path").isin(new)).join(found.select("path", "archive_day").distinct(), "path", "left"))
    kept = materialize(kept)
    days = materialize(kept.where(F.col("path").isin(new)).select("archive_day").unionByName(gone.select("archive_day")).distinct())
    holders = [row["path"] for row in of_days(kept, days).select("path").distinct().collect()]
    if holders:
        write_report_days(of_days(with_archive_day(reports.parquet(*holders)), days), table)
    kept.write.mode("overwrite").parquet(sources)


def daily_cell_airline_counts(reports: DataFrame) -> DataFrame:
    """(archive_day, cell, op, n) of clean, airline-named reports."""
    clean = with_archive_day(pos.clean_reports_with_operator(reports))
    return (tr.gridded(clean).groupBy("archive_day", *CELL_KEYS, F.col("Op").alias("op"))
            .agg(F.count(F.lit(1)).alias("n")))


def changed_days(marks: DataFrame, counts_table: str) -> DataFrame:
    """The days of ``marks`` whose stored counts are missing or come from other rows."""
    counted = (read_stored(marks.sparkSession, counts_table, DAILY_COUNTS_SCHEMA)
               .where(F.col("lat_idx").isNull()).select("archive_day", F.col("n").alias("mark")))
    return materialize(marks.join(counted, ["archive_day", "mark"], "left_anti"))


def replace_day_counts(counts: DataFrame, days: DataFrame, counts_table: str) -> None:
    """Replace the stored counts of ``days`` (archive_day, mark).

    Each day also gets one row without a cell that holds its mark.  With it,
    a day for which nothing is left to count loses its old counts too.
    """
    apply_runtime_conf(counts.sparkSession)
    marks = days.select("archive_day", F.lit(None).cast("bigint").alias("lat_idx"),
                        F.lit(None).cast("bigint").alias("lon_idx"),
                        F.lit(None).cast("string").alias("op"), F.col("mark").alias("n"))
    (by_day(counts.unionByName(marks)).write.mode("overwrite")
     .partitionBy("archive_day").parquet(counts_table))


def upsert_daily_counts(spark: SparkSession, report_table: str, counts_table: str) -> None:
    """Recount the archive days of the report table that are new or have changed."""
    days = changed_days(day_marks(spark, report_table), counts_table)
    changed = of_days(read_report_table(spark, report_table), days)
    replace_day_counts(daily_cell_airline_counts(changed), days, counts_table)


def read_daily_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    return read_stored(spark, counts_table, DAILY_COUNTS_SCHEMA).where(F.col("lat_idx").isNotNull())


def upsert_daily_cell_airline_counts(spark: SparkSession, data_dir: str, table: str | None = None,
                                     report_table: str | None = None) -> DataFrame:
    """Stored clean-report counts per archive day, cell and airline.

    Typed archives and raw lines are merged into the report table, and the
    days that this changes are counted anew.
    """
    table = table or default_location(spark, data_dir, "daily_cell_airline_counts")
    report_table = report_table or default_location(spark, data_dir, "report_table")
    merge_reports(spark, data_dir, report_table, default_location(spark, data_dir, "quarantine"))
    upsert_daily_counts(spark, report_table, table)
    return read_daily_counts(spark, table).select("archive_day", *centres(), "op", "n")
