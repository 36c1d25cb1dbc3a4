"""Reading the corpus tables and calling Arrow-batched functions on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.session import storage_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_text(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, a null text as the empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def text_digest() -> Column:
    """SHA-256 of the column text, a null text as the empty one."""
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)


def map_texts(docs: DataFrame, schema: str, rows: Callable[[list, list[str]], dict]) -> DataFrame:
    """Run ``rows(doc_ids, texts) -> columns`` over each Arrow batch of (doc_id, text)."""
    arrow = _arrow_schema(docs.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = rows(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return with_text(docs).mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(schema))


def checkpointed(df: DataFrame) -> DataFrame:
    """Store a result in the shared checkpoint folder and go on from there."""
    storage_root(df.sparkSession)  # names a folder for a local session that has none
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir"))
    return df.checkpoint()


def chunks(texts: list[str], characters: int) -> Iterator[list[str]]:
    """Runs of texts of about so many characters; one text may be longer."""
    start = total = 0
    for k, text in enumerate(texts):
        total += len(text)
        if total >= characters:
            yield texts[start:k + 1]
            start, total = k + 1, 0
    if start < len(texts):
        yield texts[start:]


HOT, PARTS = 1_000, 64


def join_spread(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``found``, a stored table with one row for each key and, as n, its number of rows.

    The rows of a key that has more than a thousandth of all are dealt to 64 tasks.  There are fewer
    than 1,000 such keys at any size, so a list of them is sent to every task.
    """
    total = found.agg(F.sum("n")).first()[0] or 0
    hot = found.where(F.col("n") * HOT > total).select(*keys, F.lit(PARTS).alias("_parts"))
    own = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("n") * HOT > total, PARTS - 1).otherwise(0).cast("long")))
    return (rows.join(F.broadcast(hot), keys, "left").withColumn("_part", own).drop("_parts")
            .join(found.select("*", every.alias("_part")), [*keys, "_part"]).drop("_part"))


FILTER_BITS = 1 << 26


def repeated_ids(docs: DataFrame) -> DataFrame:
    """Each doc_id that more than one row of ``docs`` has."""
    return docs.groupBy("doc_id").count().where("count > 1").select("doc_id")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _flagged(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: whether the doc_id may be among ``ids``; false is certain.

    The ids set bits of a map of fixed size (8 MB), which is sent to every executor.  With very many
    ids more rows are flagged than need be.
    """
    at, bucket, bits, likely = (free_name(docs, name) for name in ("_at", "_bucket", "_map", "_likely"))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    maps = (ids.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias(bucket))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias(bits)))
    is_set = F.expr(f"shiftright(cast(conv(hex(substring({bits}, cast({at} div 8 as int) + 1, 1)), 16, 10) as int), "
                    f"cast({at} % 8 as int)) & 1 = 1")
    return (docs.withColumn(at, F.bitmap_bit_position(slot)).withColumn(bucket, F.bitmap_bucket_number(slot))
            .join(F.broadcast(maps), bucket, "left").withColumn(likely, F.coalesce(is_set, F.lit(False)))
            .drop(at, bucket, bits)), likely


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id may be among ``ids``; a join must follow.

    It keeps most texts out of the shuffle of that join.
    """
    return flagged_rows(docs, ids)[1]


def flagged_rows(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id isn't among ``ids``, as far as that is certain, and all others."""
    flagged, likely = _flagged(docs, ids)
    return flagged.where(~F.col(likely)).drop(likely), flagged.where(F.col(likely)).drop(likely)


def without_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't among ``ids``; only likely ones are shuffled."""
    others, likely = flagged_rows(docs, ids)
    name = free_name(docs, "_gone")
    gone = ids.select(F.col("doc_id").alias(name)).distinct()
    return others.unionByName(likely.join(gone, F.col("doc_id") == F.col(name), "left_anti"))


def without_texts(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """One row of each pair of doc_id and text in ``docs``, without the pairs in ``gone`` (doc_id, text_sha256).

    Only rows whose doc_id is likely among ``gone`` or repeated are shuffled.
    """
    others, likely = flagged_rows(docs, gone.select("doc_id").unionByName(repeated_ids(docs)))
    text, gone_id, gone_text = (free_name(docs, name) for name in ("_text", "_gone", "_gone_text"))
    pairs = gone.select(F.col("doc_id").alias(gone_id), F.col("text_sha256").alias(gone_text))
    same = F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.col(text) == F.col(gone_text))
    unsure = likely.withColumn(text, text_digest()).join(pairs, same, "left_anti")
    return others.unionByName(unsure.dropDuplicates(["doc_id", text]).drop(text))
