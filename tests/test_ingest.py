"""Raw report lines: validation and loading checked against a plain-Python
reading of the same lines."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from airexposure.plans import ingest
from tests.test_plans import formatted_plan

INTEGER = {"GAlt", "Alt", "PosTime"}
NUMBER = {"Lat", "Long", "Spd", "Trak"}
BOOLEAN = {"Gnd", "PosStale", "CallSus"}
STRING = {"Icao", "Reg", "Call", "Op", "OpIcao", "Type", "Sqk"}


def _reject_constant(name):
    raise ValueError(name)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(1 << 63) <= v < (1 << 63)


def valid(line: str) -> bool:
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return False
    if not isinstance(obj, dict) or not _is_int(obj.get("Id")):
        return False
    for key, v in obj.items():
        if v is None:
            continue
        if key in INTEGER and not _is_int(v):
            return False
        if key in NUMBER and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
        if key in BOOLEAN and not isinstance(v, bool):
            return False
        if key in STRING and not isinstance(v, str):
            return False
    return True


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_line_counts_match_a_plain_reading(spark, scratch, tables):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = pq.read_table(os.path.join(data_dir, "report_lines.parquet")).to_pylist()
    want = {}
    seen = set()
    for r in rows:
        lines, loaded, quarantined = want.get(r["archive"], (0, 0, 0))
        lines += 1
        position = (r["archive"], r["member"], r["line_no"])
        text = r["line"]
        if text is not None and text.strip() and position not in seen:
            seen.add(position)
            if valid(text):
                loaded += 1
            else:
                quarantined += 1
        want[r["archive"]] = (lines, loaded, quarantined)
    table, quarantine = os.path.join(scratch, "reports"), os.path.join(scratch, "quarantine")
    got = {r.archive: (r.lines, r.loaded, r.quarantined)
           for r in ingest.ingest_report_lines(spark, data_dir, table, quarantine).collect()}
    assert got == want
    again = {r.archive: (r.lines, r.loaded, r.quarantined)
             for r in ingest.ingest_report_lines(spark, data_dir, table, quarantine).collect()}
    assert again == want, "a rerun must add nothing"


@pytest.mark.parametrize("line, status", [
    ('{"Id":1}', "valid"), (' {"Id":1}\t', "valid"), ("\t\r", "blank"), ("", "blank"), (None, "blank"),
    ('{"Id":1} x', "invalid"), ('{"Id":1}{"Id":2}', "invalid"), ('{"Id":1},{"Id":2}', "invalid"), ('{"Id":1},', "invalid"), ("[1]", "invalid"),
    ('{"Id":1}]', "invalid"), ('{"Id":1}] x', "invalid"), ('{"Id":1},1]', "invalid"), ('{"Id":1}}', "invalid")])
def test_a_line_is_exactly_one_object(spark, line, status):
    from airexposure.sources.report_lines import parse_report_lines
    lines = spark.createDataFrame([("2025-12-26.tar.gz", "m", 1, line)], "archive string, member string, line_no long, line string")
    assert parse_report_lines(lines).first()["status"] == status


@pytest.mark.parametrize("text, size", [("[[[1,2],[3,4],[5,6]]]", 3), ("[[[1,2],[3,4],[5,6]]] x", None), ("[[[1,2]]],[[[1,2]]]", None), ("[]", None),
    ("[[[1,2],[3,4],[5,6]]]]", None), ("[[[1,2],[3,4],[5,6]]]] x", None), (None, None)])
def test_coordinates_are_exactly_one_array(spark, text, size):
    from pyspark.sql import functions as F
    from airexposure.functions.geometry import first_ring_candidate
    ring = spark.createDataFrame([(text,)], "c string").select(first_ring_candidate(F.col("c")).alias("r")).first()["r"]
    assert (ring and len(ring)) == size


def _table_rows(spark, table):
    return sorted(map(repr, ingest.read_report_table(spark, table).drop("delivery").collect()))


def test_deliveries_of_one_day_add_up(spark, odd, scratch):
    from pyspark.sql import functions as F
    from airexposure.sources.tables import position_reports, report_lines
    lines = report_lines(spark, odd)
    day = lines.agg(F.min("archive")).first()[0]
    lines = lines.where(F.col("archive") == day)
    typed = position_reports(spark, odd).limit(20).withColumn("archive", F.lit(day))
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    for table, deliveries in ((whole, [lines]), (parts, [lines.where("line_no % 2 = 0"), lines.where("line_no % 2 = 1"), lines])):
        ingest.write_report_days(typed, table)
        for delivery in deliveries:
            ingest.load_report_lines(delivery, table, f"{table}-quarantine")
        ingest.write_report_days(typed, table)
    assert _table_rows(spark, parts) == _table_rows(spark, whole)
    assert ingest.read_report_table(spark, whole, ingest.TYPED).count() == 20
    assert spark.read.parquet(f"{parts}-quarantine").count() == spark.read.parquet(f"{whole}-quarantine").count()


def test_a_day_reloaded_with_nothing_clean_loses_its_counts(spark, odd, scratch):
    from pyspark.sql import functions as F
    from airexposure.sources.tables import position_reports
    table, counts = f"{scratch}/reports", f"{scratch}/counts"
    reports = position_reports(spark, odd)
    ingest.write_report_days(reports, table)
    ingest.upsert_daily_counts(spark, table, counts)
    before = ingest.read_daily_counts(spark, counts)
    day = before.agg(F.min("archive_day")).first()[0]
    kept = sorted(map(repr, before.where(F.col("archive_day") != day).collect()))
    files = {f for f in before.inputFiles() if f"archive_day={day}" not in f}
    grounded = reports.where(F.col("archive").startswith(str(day))).withColumn("GAlt", F.lit(0).cast("bigint"))
    ingest.write_report_days(grounded, table)
    ingest.upsert_daily_counts(spark, table, counts)
    after = ingest.read_daily_counts(spark, counts)
    assert sorted(map(repr, after.collect())) == kept
    assert files <= set(after.inputFiles()), "folders of other days are not rewritten"


def test_a_refresh_reads_new_files_only(spark, odd, scratch):
    """Reports are split into files by archive, as deliveries arrive; then one report is corrected by
    moving a value to the next column, which changes nothing but which field is null."""
    import shutil
    from pyspark.sql import functions as F
    from airexposure.plans import refresh
    from airexposure.sources.tables import position_reports

    data, store, source = f"{scratch}/data", f"{scratch}/store", f"{scratch}/data/position_reports.parquet"
    os.makedirs(source)
    for name in ("sigmet_features", "report_lines"):
        shutil.copyfile(f"{odd}/{name}.parquet", f"{data}/{name}.parquet")
    reports = position_reports(spark, odd)
    archives = [row[0] for row in reports.groupBy("archive").count().orderBy(F.desc("count")).limit(3).collect()]

    def deliver(number, rows):
        pq.write_table(rows.toArrow(), f"{source}/{number}.parquet")

    def spoilt(rows):  # PosStale false and CallSus null: not clean
        return rows.withColumns({"PosStale": F.lit(False), "CallSus": F.lit(None).cast("boolean")})

    def run():
        found = sorted(map(repr, refresh.refresh_exposure_after_new_days(spark, data, store).collect()))
        return found, {f for f in ingest.read_report_table(spark, f"{store}/report_table", ingest.TYPED).inputFiles()}

    for number, archive in enumerate(archives[:2]):
        deliver(number, reports.where(F.col("archive") == archive) if number else spoilt(reports.where(F.col("archive") == archive)))
    _, first = run()
    read = []
    with pytest.MonkeyPatch.context() as patch:
        write = ingest.write_report_days
        patch.setattr(ingest, "write_report_days", lambda rows, *args: (read.append(rows.inputFiles()), write(rows, *args)))
        assert run()[1] == first and not read, "nothing new, so no report file is read or written"
        deliver(2, reports.where(F.col("archive") == archives[2]))
        _, third = run()
        assert first < third and [[os.path.basename(f) for f in files] for files in read] == [["2.parquet"]]
        deliver(0, reports.where(F.col("archive") == archives[0]))
        again, last = run()
        assert len(last & third) == len(third) - 1 and os.path.basename(read[-1][0]) == "0.parquet"
    fresh = refresh.refresh_exposure_after_new_days(spark, data, f"{scratch}/fresh")
    from tests.frames import assert_same_rows, rows_of_spark
    assert_same_rows(rows_of_spark(refresh.refresh_exposure_after_new_days(spark, data, store)), rows_of_spark(fresh))


def test_one_month_of_stored_reports_reads_its_folders_only(spark, odd, scratch):
    from airexposure.sources.tables import position_reports
    ingest.write_report_days(position_reports(spark, odd), scratch)
    march = ingest.read_report_period(spark, scratch, "2025-03-01", "2025-03-31")
    assert march.count() == position_reports(spark, odd).where("archive like '2025-03-%'").count() > 0
    plan = formatted_plan(march)
    filters = re.search(r"PartitionFilters: \[(.*)\]", plan)[1]
    assert "archive_day" in filters and ">= 2025-03-01" in filters and "<= 2025-03-31" in filters
