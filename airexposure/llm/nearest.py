"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Each table hashes a vector to a bucket by a few random projections, cut into slots of fixed width.
A neighbour's projections differ from the query's by a normal distance, which gives every bucket
around the query's own an estimated chance to hold it.  Buckets are visited in that order until their
chances add up to a set share.  The candidates of all tables are merged and ranked by their exact
inner products.  A query that has found too few is compared with all vectors.

Vectors of different lengths get one more component that makes them equally long; then the nearest
vector is also the one with the largest inner product.  Equal vectors are searched for once.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil, erf, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed

TABLES, SHARE = 2, 0.9  # tables, and the chance each is searched to
WIDTH = 1.0  # of a slot, with vectors scaled to length 1
BUCKET = 2_000  # vectors in a bucket on average, unless that takes too many probes
PROBES = 100  # buckets that a query visits in a table, about as many at most
BLOCK = 32_000  # vectors that one task handles, twice as many at most
QUERIES = 50_000  # queries that one task handles
SAMPLE = 4_000  # vectors from which the distance of neighbours is estimated
ASKED = 200  # queries compared with a bucket at a time
SPAN = range(-5, 6)  # slots around the query's own
EVERY = -1  # the bucket of all vectors


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (of floats or doubles), without nulls, zero vectors and vectors with components that aren't finite."""
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    vector = F.transform("embedding", lambda x: x.cast(kind))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite)
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))).where("length > 0"))


def distinct_vectors(found: DataFrame, most: int) -> DataFrame:
    """Different vectors, each with its smallest ids, ``most`` of them at most.

    Each input partition first keeps only so many of its own, so a very common vector is no load.
    """
    part = Window.partitionBy("vector", "part").orderBy("vec_id")
    few = found.withColumn("part", F.spark_partition_id()).withColumn("at", F.row_number().over(part)).where(F.col("at") <= most)
    ids = F.slice(F.array_sort(F.collect_set("vec_id")), 1, most)
    return few.groupBy("vector").agg(ids.alias("ids"), F.first("length").alias("length")).withColumn("vec_id", F.col("ids")[0])


class Tables:
    """The projections of all tables, for vectors scaled by the longest one."""

    def __init__(self, size: int, count: int, longest: float, distance: float):
        random = np.random.default_rng(3)
        self.longest, self.distance = longest, distance
        functions, wanted = 1, round(log(max(1, count / BUCKET)) / log(3.5))
        while functions < wanted and len(self.probes(np.full(functions + 1, 0.5))) <= PROBES:
            functions += 1
        self.directions = random.normal(size=(TABLES, functions, size + 1))
        self.shifts = random.uniform(0, WIDTH, (TABLES, functions))

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Projections in slots, by vector, table and function."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            scaled = np.hstack([vectors / lengths, np.zeros_like(lengths)])
        else:
            scaled = np.hstack([vectors, np.sqrt(np.maximum(0, self.longest**2 - lengths**2))]) / self.longest
        return (np.einsum("tfs,vs->vtf", self.directions, scaled) + self.shifts) / WIDTH

    def probes(self, place: np.ndarray) -> list[list[int]]:
        """Buckets of one table in the order of their estimated chance to hold a neighbour."""
        slots = np.floor(place).astype(int)
        options = []
        for slot, inside in zip(slots.tolist(), (place - slots).tolist()):
            edge = [0.5 * erf((step - inside) * WIDTH / (self.distance * sqrt(2))) for step in (*SPAN, SPAN.stop)]
            options.append(sorted(((high - low, slot + step) for step, low, high in zip(SPAN, edge, edge[1:])), reverse=True))
        start = (0,) * len(options)
        agenda, seen, found, share = [(-np.prod([o[0][0] for o in options]), start)], {start}, [], 0.0
        while agenda and share < SHARE:
            chance, ranks = heappop(agenda)
            share -= chance
            found.append([option[rank][1] for option, rank in zip(options, ranks)])
            for k, rank in enumerate(ranks):
                following = (*ranks[:k], rank + 1, *ranks[k + 1:])
                if rank + 1 < len(SPAN) and following not in seen:
                    seen.add(following)
                    heappush(agenda, (-np.prod([o[r][0] for o, r in zip(options, following)]), following))
        return found


def codes(slots: np.ndarray, table: int) -> np.ndarray:
    """Buckets as numbers; slots lie well within -32 and 31, as vectors are scaled to length 1."""
    out = np.full(len(slots), table, np.int64)
    for slot in slots.T:
        out = out * 64 + slot + 32
    return out


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of lists of equal size."""
    return np.concatenate([np.zeros(0), *(chunk.flatten().to_numpy() for chunk in column.chunks)]).reshape(-1, size)


def neighbour_distance(sample: np.ndarray, longest: float) -> float:
    """Typical distance of a unit query to its nearest vector in the sample."""
    if len(sample) < 2:
        return 1.0
    queries = sample[:200] / np.linalg.norm(sample[:200], axis=1, keepdims=True)
    products = queries @ sample.T / longest
    products[np.arange(len(queries)), np.arange(len(queries))] = -1
    return float(np.sqrt(np.maximum(2 - 2 * products.max(axis=1), 0.01)).mean())


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every query row, by inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties
    go to the smaller vec_id.  A query doesn't find itself, but finds equal vectors.  Vectors that
    are null, zero or not finite take no part; of different sizes, only the most common one does.
    vec_id names a row; a repeated one counts once.
    """
    spark = vectors.sparkSession
    all_rows = usable(vectors)
    size = all_rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    all_rows = all_rows.where(F.size("vector") == size)
    found = checkpointed(distinct_vectors(all_rows, k + 1))
    count, longest = found.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(1.0))).first()
    sample = found.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.array(sample.tolist(), float).reshape(len(sample), size)
    tables = spark.sparkContext.broadcast(Tables(size, count, longest, neighbour_distance(sample, longest)))

    asked = all_rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("sought"))
    queries = asked.groupBy("sought").agg(F.min("query_id").alias("first"))

    @F.pandas_udf("array<long>")
    def own_buckets(vector: pd.Series) -> pd.Series:
        slots = np.floor(tables.value.places(np.array(vector.tolist(), float), False)).astype(int)
        return pd.Series([*np.stack([codes(slots[:, table], table) for table in range(TABLES)], axis=1)])

    @F.pandas_udf("array<long>")
    def probed_buckets(vector: pd.Series) -> pd.Series:
        places = tables.value.places(np.array(vector.tolist(), float), True)
        return pd.Series([np.concatenate([codes(np.array(tables.value.probes(place)), table) for table, place in enumerate(row)]) for row in places])

    # A group holds many small buckets, so that a task returns few candidates for each query.
    groups = F.lit(ceil(TABLES * count / BLOCK) or 1)
    indexed = found.select("vec_id", "vector", F.explode(own_buckets("vector")).alias("bucket")).withColumn("group", F.pmod(F.xxhash64("bucket"), groups))
    blocks = indexed.groupBy("group").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("blocks"))
    indexed = indexed.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    queries = checkpointed(queries.repartition(spark.sparkContext.defaultParallelism, "first"))
    probing = queries.select("first", "sought", probed_buckets("sought").alias("probed"))
    probing = probing.withColumn("group", F.explode(F.array_distinct(F.transform("probed", lambda b: F.pmod(F.xxhash64(b), groups)))))
    probing = (probing.withColumn("probed", F.filter("probed", lambda b: F.pmod(F.xxhash64(b), groups) == F.col("group"))).join(blocks, "group")
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))

    def best(asking: pa.Table, held: pa.Table) -> pa.Table:
        left, right, ids = matrix(asking["sought"], size), matrix(held["vector"], size), held["vec_id"].to_numpy()
        # Rough products are of single precision, from vectors of length 1 at most.
        rough_left = (left / np.linalg.norm(left, axis=1, keepdims=True)).astype(np.float32)
        rough_right = (right / longest).astype(np.float32)
        bucket = held["bucket"].to_numpy()
        order = np.argsort(bucket, kind="stable")
        names, begins = np.unique(bucket[order], return_index=True)
        members = dict(zip(names.tolist(), np.split(order, begins[1:])))
        out = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start in range(0, len(left), ASKED):
            visits: dict[int, list[int]] = {}
            for query, buckets in enumerate(asking["probed"].slice(start, ASKED).to_pylist(), start):
                for name in buckets:
                    visits.setdefault(name, []).append(query)
            found = [np.zeros((3, 0))]
            for name in members.keys() & visits.keys():
                query, rows = np.array(visits[name]), members[name]
                few = min(k + 5, len(rows))  # a few more, as rounding may swap close ones
                rough = -(rough_left[query] @ rough_right[rows].T)
                chosen = np.argpartition(rough, few - 1, axis=1)[:, :few]
                found.append(np.stack([np.repeat(query, few), rows[chosen].ravel(), np.take_along_axis(rough, chosen, 1).ravel()]))
            query, row, less = np.concatenate(found, axis=1)
            query, row = query.astype(int), row.astype(int)
            once = np.lexsort((ids[row], query))  # both tables may give a vector
            once = once[np.append(True, (np.diff(query[once]) != 0) | (np.diff(ids[row[once]]) != 0))[:len(once)]]
            order = once[np.lexsort((less[once], query[once]))]
            query, row = query[order], row[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, row = query[place < k + 5], row[place < k + 5]
            exact = np.cumsum(left[query] * right[row], axis=1)[:, -1]  # always summed in the same order
            out.append((query, row, exact))
        query, row, exact = (np.concatenate(parts) for parts in zip(*out))
        return pa.table({"first": asking["first"].to_numpy()[query], "near": ids[row], "score": exact})

    def search(asking: DataFrame, held: DataFrame, n_asking: int) -> DataFrame:
        """(first, found): the best k + 1 ids of each query with their scores, stored."""
        parts = ceil(n_asking / QUERIES) or 1
        asking = asking.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(parts)))
        held = held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        keys = ["group", "block", "part"]
        pairs = (asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(best, "first long, near long, score double")
                 .repartition("first").dropDuplicates(["first", "near"]))
        ranked = Window.partitionBy("first").orderBy(F.desc("score"), "near")
        top = pairs.withColumn("at", F.row_number().over(ranked)).where(F.col("at") <= k + 1)
        # With the ids of equal vectors there may be more again; the best k + 1 hold k besides the query.
        top = (top.join(found.select(F.col("vec_id").alias("near"), "ids"), "near").groupBy("first").agg(F.collect_list(F.struct("score", "ids")).alias("found"))
               .select("first", F.flatten(F.transform("found", lambda x: F.transform(x["ids"], lambda i: F.struct((-x["score"]).alias("less"), i.alias("vec_id"))))).alias("found"))
               .select("first", F.slice(F.array_sort("found"), 1, k + 1).alias("found")))
        return checkpointed(top)

    top = search(probing, indexed, queries.count()).where(F.size("found") > k)
    short = checkpointed(queries.join(top, "first", "left_anti"))
    if n_short := short.count():
        group, blocks = F.lit(0).cast("long").alias("group"), ceil(count / BLOCK)
        asking = (short.select("first", "sought", F.array(F.lit(EVERY).cast("long")).alias("probed"), group)
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
        held = found.select("vec_id", "vector", F.lit(EVERY).cast("long").alias("bucket"), group, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        top = top.unionByName(search(asking, held, n_short))
    firsts = asked.join(queries, "sought").select("query_id", "first").distinct()
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (firsts.join(top, "first").select("query_id", F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.less")).alias("score")))
