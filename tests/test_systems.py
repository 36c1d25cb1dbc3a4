"""Weather systems against a plain union of linked advisories."""

from collections import defaultdict

from pyspark.sql import functions as F

from airexposure.operators import systems
from airexposure.plans import encounters
from tests.frames import assert_same_rows, rows_of_spark


def plain_systems(cover, met):
    root = {row["advisory"]: row["advisory"] for row in cover}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    in_cell = defaultdict(list)
    for row in cover:
        in_cell[row["lat_idx"], row["lon_idx"], row["hazard"]].append(row)
    for rows in in_cell.values():
        for a in rows:
            for b in rows:
                if a["from_ms"] <= b["to_ms"] and b["from_ms"] <= a["to_ms"]:
                    root[find(a["advisory"])] = find(b["advisory"])
    members = defaultdict(list)
    for row in cover:
        members[find(row["advisory"])].append(row)
    reports = defaultdict(set)
    for row, advisory in met:
        reports[find(advisory)].add(row)
    return sorted((rows[0]["hazard"], min(r["from_ms"] for r in rows), max(r["to_ms"] for r in rows),
                   len({r["bulletin"] for r in rows}), len({(r["lat_idx"], r["lon_idx"]) for r in rows}), len(reports[k]))
                  for k, rows in members.items())


def test_systems_match_a_plain_union(spark):
    # Made-up advisories on a strip of cells: short ones that chain, touch, or lie alone.
    advisories = spark.range(300).select(
        F.col("id").alias("advisory"), F.when(F.col("id") % 3 == 0, "TS").otherwise("").alias("hazard"),
        F.pmod(F.xxhash64("id"), F.lit(400)).alias("from_ms"), F.concat(F.lit("b"), F.col("id") % 90).alias("bulletin"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(40)).alias("lat_idx"))
    cover = (advisories.withColumn("to_ms", F.col("from_ms") + 1 + F.col("advisory") % 12)
             .withColumn("lon_idx", F.explode(F.sequence(F.lit(0), F.col("advisory") % 3)))
             .withColumn("lat_idx", F.col("lat_idx") + F.col("lon_idx")))
    met = [(k // 3, k * 7 % 300) for k in range(200)]
    found = systems.weather_systems(cover, systems.system_members(cover), spark.createDataFrame(met, "row long, advisory long"))
    want = plain_systems(cover.collect(), met)
    assert 20 < len(want) < 290
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_advisories_change_nothing(spark, odd, scratch):
    features = spark.read.parquet(f"{odd}/sigmet_features.parquet").where("file_name < '20250115'")
    features.write.parquet(f"{scratch}/once/sigmet_features.parquet")
    features.unionByName(features).write.parquet(f"{scratch}/twice/sigmet_features.parquet")
    results = []
    for name in ("once", "twice"):
        spark.read.parquet(f"{odd}/position_reports.parquet").write.parquet(f"{scratch}/{name}/position_reports.parquet")
        results.append(rows_of_spark(encounters.weather_systems(spark, f"{scratch}/{name}")))
    assert results[0]
    assert_same_rows(*results)
