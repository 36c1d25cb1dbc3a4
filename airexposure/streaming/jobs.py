"""Streaming jobs over files landing in a folder.

Progress is kept in a checkpoint folder, so a restart resumes after the
last committed micro-batch.  Two sink patterns keep restarts exact:

* Aggregations keep their state in Spark's state store and emit the
  complete result each micro-batch; the result is written to a folder
  named after the batch id, so a batch that is re-run after a failure
  overwrites its own output instead of adding to it.  Readers take the
  newest batch.  No watermark is set: reports may arrive in any order and
  late ones must still count.
* Loads that merge into stored tables use ``foreachBatch`` and add only
  rows that the tables don't hold yet.

The streams read ``<source_dir>/<glob>``; by default the glob names the
input table.  A table may be one file or a folder of part files; new files
that match or land in the folder are picked up.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airexposure.functions.grid import CELL_KEYS, centres, utc_date
from airexposure.operators import advisories as adv
from airexposure.operators import encounters as enc
from airexposure.operators import exposure as ex
from airexposure.operators import positions as pos
from airexposure.operators import traffic as tr
from airexposure.operators import weather as wx
from airexposure.operators.common import materialize, read_stored
from airexposure.plans import ingest
from airexposure.plans.stages import traffic_counts
from airexposure.schemas import POSITION_REPORT_SCHEMA, REPORT_LINE_SCHEMA, SIGMET_FEATURE_SCHEMA
from airexposure.session import apply_runtime_conf, default_location
from airexposure.sources import report_lines as rl
from airexposure.sources.tables import sigmet_features


MAX_BATCH = 4 << 30  # bytes
# Weather is stored as changes between neighbouring cells, apart from any older store of totals per cell.
CHANGES = "changes"
# Joined streams store reports by day, apart from any older store without days.
BY_DAY = "by_day"
TIME_CHANGES = "lat_idx bigint, lon_idx bigint, ms bigint, n bigint"


def stream_files(spark: SparkSession, source_dir: str, glob: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """New files of a table; a micro-batch takes MAX_BATCH of them, or ``max_files`` if given.

    A stream takes a plain path for a folder and fails on a single file.  In braces the name is a
    pattern, which may match either.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", MAX_BATCH)
    return spark.readStream.schema(schema).option(*limit).parquet(f"{source_dir.rstrip('/')}/{{{glob}}}")


def _location(spark, data_dir, name, store):
    return store or default_location(spark, data_dir, name)


def run_until_caught_up(writer) -> None:
    """Process every file available now, then stop; raise the stream's error if any."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def keep_complete(result: DataFrame, store: str) -> None:
    """Run a streaming aggregation, writing its complete result per batch id."""
    apply_runtime_conf(result.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/result/batch={batch_id:012d}")

    run_until_caught_up(result.writeStream.outputMode("complete")
                        .option("checkpointLocation", f"{store}/checkpoint").foreachBatch(write))


def latest_result(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The newest complete result written by :func:`keep_complete`."""
    all_batches = read_stored(spark, f"{store}/result", f"{schema}, batch string")
    newest = all_batches.agg(F.max("batch")).scalar()
    return all_batches.where(F.col("batch") == newest).drop("batch")


class ThinnedReports:
    """Reports thinned to one per registration and minute, without any state in the stream.

    Each micro-batch is thinned on its own and stored under its id.  As the first report
    of a minute wins whatever came in between, thinning what is stored once more gives the result.
    After every ``merge_every`` batches that is done for good: the result so far is written as one
    table, and the batches in it aren't read again.  A merge counts once it is listed, so after a stop
    in the middle the single batches still do.
    """

    def __init__(self, spark: SparkSession, store: str, merge_every: int):
        self.spark, self.store, self.merge_every = spark, store, merge_every

    def _merged_up_to(self) -> int:
        merges = read_stored(self.spark, f"{self.store}/merges", "batch bigint")
        newest = merges.agg(F.max("batch")).first()[0]
        return -1 if newest is None else newest

    def _rows(self, part: str, batches: Column) -> DataFrame:
        rows = read_stored(self.spark, f"{self.store}/{part}", f"{_REPORT_DDL}, batch bigint")
        return rows.where(batches).drop("batch")

    def _write(self, rows: DataFrame, part: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.store}/{part}/batch={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        apply_runtime_conf(self.spark)
        merged = self._merged_up_to()
        if batch_id <= merged:
            return
        self._write(pos.dedupe_per_minute(batch), "batches", batch_id)
        if batch_id - merged >= self.merge_every:
            self._write(self.result(), "merged", batch_id)
            self.spark.createDataFrame([(batch_id,)], "batch bigint").coalesce(1).write.mode("append").parquet(f"{self.store}/merges")

    def result(self) -> DataFrame:
        merged = self._merged_up_to()
        return pos.dedupe_per_minute(self._rows("merged", F.col("batch") == merged).unionByName(
            self._rows("batches", F.col("batch") > merged)))


def keep_updates(result: DataFrame, store: str) -> None:
    """Run a streaming aggregation in update mode, writing each batch's changed
    groups under its batch id.

    For results as large as their input, where rewriting the complete result
    every batch would not scale.  A re-run batch overwrites its own folder.
    """
    apply_runtime_conf(result.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/updates/batch={batch_id:012d}")

    run_until_caught_up(result.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{store}/updates_checkpoint").foreachBatch(write))


def all_updates(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Every row written by :func:`keep_updates`, batches unioned (none before the first batch)."""
    return read_stored(spark, f"{store}/updates", f"{schema}, batch string").drop("batch")


def _reports(spark, source_dir, glob, max_files):
    return stream_files(spark, source_dir, glob, POSITION_REPORT_SCHEMA, max_files)


def stream_airline_share_by_cell(spark: SparkSession, data_dir: str, glob: str = "position_reports.parquet",
                                 store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Airline shares per cell, kept current as reports stream in."""
    store = _location(spark, data_dir, "stream_airline_share_by_cell", store)
    keep_complete(traffic_counts(_reports(spark, data_dir, glob, max_files)), store)
    counts = latest_result(spark, store, "lat_idx bigint, lon_idx bigint, op string, n bigint")
    return tr.airline_share(counts).select(*centres(), "op", "p")


def stream_daily_traffic_by_cell(spark: SparkSession, data_dir: str, glob: str = "position_reports.parquet",
                                 store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Clean timed reports per UTC day of report time and cell; late reports count in their day.

    The result grows with the days covered, so each batch writes only the
    (day, cell) counts it changed.  A count only grows as reports arrive, so
    the current count of a group is its largest written value.
    """
    store = _location(spark, data_dir, "stream_daily_traffic_by_cell", store)
    clean = pos.clean_reports_timed(_reports(spark, data_dir, glob, max_files))
    daily = (tr.gridded(clean).withColumn("day", utc_date(F.col("PosTime")))
             .groupBy("day", *CELL_KEYS).agg(F.count(F.lit(1)).alias("n")))
    keep_updates(daily, store)
    out = (all_updates(spark, store, "day date, lat_idx bigint, lon_idx bigint, n bigint")
           .groupBy("day", *CELL_KEYS).agg(F.max("n").alias("n")))
    return out.select("day", *centres(), "n")


def stream_dedupe_reports_per_minute(spark: SparkSession, data_dir: str, glob: str = "position_reports.parquet",
                                     store: str | None = None, max_files: int | None = None,
                                     merge_every: int = 50) -> DataFrame:
    """One report per registration and minute; a later-arriving earlier report replaces the kept one."""
    store = f"{_location(spark, data_dir, 'stream_dedupe_reports_per_minute', store)}/thinned"
    thinned = ThinnedReports(spark, store, merge_every)
    run_until_caught_up(pos.clean_reports(_reports(spark, data_dir, glob, max_files)).writeStream
                        .option("checkpointLocation", f"{store}/checkpoint").foreachBatch(thinned.add))
    return thinned.result()


def stream_encounter_counts(spark: SparkSession, data_dir: str, glob: str = "position_reports.parquet",
                            store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Encounters per cell and airline as reports stream in against the advisory table."""
    store = _location(spark, data_dir, "stream_encounter_counts", store)
    reports = pos.clean_reports_timed(_reports(spark, data_dir, glob, max_files))
    prepared = materialize(adv.weather_advisories(sigmet_features(spark, data_dir)))
    pairs = enc.encounter_pairs(reports, adv.encounter_advisories(prepared))
    keep_complete(enc.encounter_counts(pairs), store)
    counts = latest_result(spark, store, "lat_idx bigint, lon_idx bigint, op string, n bigint")
    return counts.select(*centres(), "op", "n")


def stream_weather_frequency_by_cell(spark: SparkSession, data_dir: str, glob: str = "sigmet_features.parquet",
                                     store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Weather frequency per cell as advisory files arrive; repeated deliveries all count."""
    store = f"{_location(spark, data_dir, 'stream_weather_frequency_by_cell', store)}/{CHANGES}"
    features = stream_files(spark, data_dir, glob, SIGMET_FEATURE_SCHEMA, max_files)
    keep_complete(wx.time_changes(adv.weather_advisories(features)), store)
    total = wx.summed_time(latest_result(spark, store, TIME_CHANGES))
    return total.select(*centres(), (F.col("total_ms") / F.lit(float(wx.DEFAULT_PERIOD_MS))).alias("p"))


def stream_report_lines_ingest(spark: SparkSession, data_dir: str, glob: str = "report_lines.parquet",
                               store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest raw lines as files land: quarantine invalid lines, add valid ones once."""
    store = _location(spark, data_dir, "stream_report_lines_ingest", store)
    counted, table, quarantine = f"{store}/lines", f"{store}/report_table", f"{store}/quarantine"
    lines = stream_files(spark, data_dir, glob, REPORT_LINE_SCHEMA, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_runtime_conf(batch.sparkSession)
        ingest.load_report_lines(batch, table, quarantine)
        ingest.lines_per_archive(batch).write.mode("overwrite").parquet(f"{counted}/batch={batch_id:012d}")

    run_until_caught_up(lines.writeStream.option("checkpointLocation", f"{store}/checkpoint")
                        .foreachBatch(merge))
    delivered = (read_stored(spark, counted, "archive string, lines bigint, batch string")
                 .groupBy("archive").agg(F.sum("lines").alias("lines")))
    return ingest.line_load_summary(spark, delivered, table, quarantine)


_ONE_BATCH = threading.Lock()


class DeltaJoin:
    """Results of the encounters between two streams, kept with delta joins.

    A report batch joins the advisories of all finished batches, and an
    advisory batch the reports of all finished ones, so every (report,
    advisory) pair is met exactly once, by the later of its two batches.
    A batch stores its parts under a name of its own and is listed as
    finished only after the last of them.  Parts of an unfinished batch are
    never read: after a restart it runs again under a new name and meets
    whatever has been finished meanwhile.  Batches run one at a time.

    Reports are stored by the day of their time, and an advisory batch reads only the days in which
    its advisories are valid.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store

    def of_encounters(self, reports: DataFrame, advisories: DataFrame) -> DataFrame:
        """What to keep of the encounters between clean timed reports and prepared advisories."""
        raise NotImplementedError

    def of_reports(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Further parts to store of a report batch."""
        return {}

    def of_advisories(self, batch: DataFrame, prepared: DataFrame) -> dict[str, DataFrame]:
        """Further parts to store of an advisory batch."""
        return {}

    def _finished(self) -> DataFrame:
        return read_stored(self.spark, f"{self.store}/finished", "stream string, batch_id bigint, run string")

    def _stored(self, part: str, schema: str) -> DataFrame:
        rows = read_stored(self.spark, f"{self.store}/{part}", f"{schema}, run string")
        return rows.join(self._finished().select("run"), "run", "left_semi").drop("run")

    def _write(self, rows: DataFrame, part: str, run: str, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.store}/{part}/run={run}")

    def _finish(self, stream: str, batch_id: int, run: str) -> None:
        done = self.spark.createDataFrame([(stream, batch_id, run)], "stream string, batch_id bigint, run string")
        done.coalesce(1).write.mode("append").parquet(f"{self.store}/finished")

    def _is_finished(self, stream: str, batch_id: int) -> bool:
        same = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
        return not self._finished().where(same).isEmpty()

    def report_batch(self, batch: DataFrame, batch_id: int) -> None:
        with _ONE_BATCH:
            apply_runtime_conf(self.spark)
            if self._is_finished("reports", batch_id):
                return
            run = f"reports-{batch_id}-{uuid.uuid4().hex}"
            timed = pos.clean_reports_timed(batch).withColumn("day", utc_date(F.col("PosTime")))
            self._write(timed.hint("rebalance", F.col("day")), "reports", run, "day")
            for part, rows in self.of_reports(batch).items():
                self._write(rows, part, run)
            advisories = adv.weather_advisories(self._stored("features", _FEATURE_DDL))
            self._write(self.of_encounters(timed, adv.encounter_advisories(advisories)), "encounters", run)
            self._finish("reports", batch_id, run)

    def advisory_batch(self, batch: DataFrame, batch_id: int) -> None:
        with _ONE_BATCH:
            apply_runtime_conf(self.spark)
            if self._is_finished("features", batch_id):
                return
            run = f"features-{batch_id}-{uuid.uuid4().hex}"
            self._write(batch, "features", run)
            prepared = materialize(adv.weather_advisories(batch))
            for part, rows in self.of_advisories(batch, prepared).items():
                self._write(rows, part, run)
            advisories = adv.encounter_advisories(prepared)
            self._write(self.of_encounters(self.reports_during(advisories), advisories), "encounters", run)
            self._finish("features", batch_id, run)

    def reports_during(self, advisories: DataFrame) -> DataFrame:
        """Stored reports of the days in which any of the advisories is valid; only their folders are read.

        The days, at most those of the calendar, become a literal filter.
        """
        valid = F.explode(F.sequence(utc_date(F.col("from_ms")), utc_date(F.col("to_ms")))).alias("day")
        days = advisories.where(F.col("to_ms") > F.col("from_ms")).select(valid).distinct().collect()
        return self._stored("reports", f"{_REPORT_DDL}, day date").where(F.col("day").isin([row["day"] for row in days]))


class DeltaExposure(DeltaJoin):
    """Exposure per airline, maintained from both streams."""

    def of_encounters(self, reports: DataFrame, advisories: DataFrame) -> DataFrame:
        return enc.encounter_counts(enc.encounter_pairs(reports, advisories))

    def of_reports(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"traffic": traffic_counts(batch)}

    def of_advisories(self, batch: DataFrame, prepared: DataFrame) -> dict[str, DataFrame]:
        return {"weather": wx.time_changes(prepared)}

    def _sum(self, part: str, schema: str, keys: list[str], value: str) -> DataFrame:
        return self._stored(part, schema).groupBy(*keys).agg(F.sum(value).alias(value))

    def exposure(self) -> DataFrame:
        counts = self._sum("traffic", "lat_idx bigint, lon_idx bigint, op string, n bigint",
                           [*CELL_KEYS, "op"], "n")
        wx_counts = self._sum("encounters", "lat_idx bigint, lon_idx bigint, op string, n bigint",
                              [*CELL_KEYS, "op"], "n")
        total = wx.summed_time(self._stored("weather", TIME_CHANGES).groupBy(*CELL_KEYS).agg(F.sum("ms").alias("ms"), F.sum("n").alias("n")))
        weather = total.select(*CELL_KEYS, (F.col("total_ms") / F.lit(float(wx.DEFAULT_PERIOD_MS))).alias("p"))
        return ex.airline_exposure(ex.cell_exposure(ex.exposure_factors(counts, weather, wx_counts)))


class DeltaAlerts(DeltaJoin):
    """When each flight first entered the area of a bulletin, maintained from both streams.

    :meth:`alerts` may be read at any time; it holds what the finished batches have found.
    """

    FLIGHT = {"reg": "Reg", "callsign": "Call"}
    ALERT = ["day", *FLIGHT, "bulletin"]

    def of_encounters(self, reports: DataFrame, advisories: DataFrame) -> DataFrame:
        flights = reports.withColumns({name: F.col(column) for name, column in self.FLIGHT.items()})
        pairs = enc.encounter_pairs(flights, advisories, carry_report=("day", *self.FLIGHT), carry_advisory=("bulletin",))
        return pairs.groupBy(*self.ALERT).agg(F.min("PosTime").alias("entered_ms"))

    def of_advisories(self, batch: DataFrame, prepared: DataFrame) -> dict[str, DataFrame]:
        text = F.col("properties.rawSigmet")
        return {"bulletins": batch.select(F.md5(text).alias("bulletin"), text.alias("text")).distinct()}

    def alerts(self) -> DataFrame:
        found = self._stored("encounters", "day date, reg string, callsign string, bulletin string, entered_ms bigint")
        texts = self._stored("bulletins", "bulletin string, text string").dropDuplicates(["bulletin"])
        return (found.groupBy(*self.ALERT).agg(F.min("entered_ms").alias("entered_ms")).join(texts, "bulletin")
                .select("day", *self.FLIGHT, F.col("text").alias("bulletin"), "entered_ms"))


_REPORT_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in POSITION_REPORT_SCHEMA.fields)
_FEATURE_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SIGMET_FEATURE_SCHEMA.fields)


def _join_streams(state: DeltaJoin, data_dir: str, report_glob: str, feature_glob: str, max_files: int | None) -> None:
    """Process every report and advisory file available now."""
    features = stream_files(state.spark, data_dir, feature_glob, SIGMET_FEATURE_SCHEMA, max_files)
    reports = _reports(state.spark, data_dir, report_glob, max_files)
    adv_query = (features.writeStream.option("checkpointLocation", f"{state.store}/checkpoint_features")
                 .foreachBatch(state.advisory_batch).trigger(availableNow=True).start())
    rep_query = (reports.writeStream.option("checkpointLocation", f"{state.store}/checkpoint_reports")
                 .foreachBatch(state.report_batch).trigger(availableNow=True).start())
    for q in (adv_query, rep_query):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stream_exposure_by_airline(spark: SparkSession, data_dir: str,
                               report_glob: str = "position_reports.parquet",
                               feature_glob: str = "sigmet_features.parquet",
                               store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-airline exposure kept current while reports and advisory files both stream in."""
    state = DeltaExposure(spark, f"{_location(spark, data_dir, 'stream_exposure_by_airline', store)}/{BY_DAY}")
    _join_streams(state, data_dir, report_glob, feature_glob, max_files)
    return state.exposure()


def stream_weather_alerts(spark: SparkSession, data_dir: str,
                          report_glob: str = "position_reports.parquet",
                          feature_glob: str = "sigmet_features.parquet",
                          store: str | None = None, max_files: int | None = None) -> DataFrame:
    """An alert for each flight and bulletin it flew into, while reports and advisory files both stream in."""
    state = DeltaAlerts(spark, f"{_location(spark, data_dir, 'stream_weather_alerts', store)}/{BY_DAY}")
    _join_streams(state, data_dir, report_glob, feature_glob, max_files)
    return state.alerts()
