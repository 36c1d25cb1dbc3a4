"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes.  All different blocks are sorted and numbered,
which gives each its name.  Then the names of neighbouring blocks are paired, the different pairs
sorted and numbered in turn, and so on until each document has one name.  Two documents of the same
size have the same name exactly if their texts are identical; no name rests on a hash alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed, with_text, without_texts

BLOCK = 1024  # bytes; most texts have several blocks
DOCUMENT = ["doc_id", "text_sha256", "n_bytes"]


def named(values: DataFrame, name: str) -> DataFrame:
    """The different rows of ``values``, each with a number: its place in the sorted order of its partition.

    Stored at once, since the numbers depend on how the rows were dealt out.
    """
    return values.distinct().sortWithinPartitions(*values.columns).withColumn(name, F.monotonically_increasing_id())


def blocks(docs: DataFrame) -> DataFrame:
    """The blocks of every document; an empty text is one empty block."""
    whole = with_text(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("bytes"))
    cut = F.expr(f"transform(sequence(0, greatest(0, cast((length(bytes) - 1) div {BLOCK} as int))), "
                 f"i -> substring(bytes, i * {BLOCK} + 1, {BLOCK}))")
    return (whole.select("doc_id", "text_sha256", F.length("bytes").cast("long").alias("n_bytes"), F.posexplode(cut).alias("at", "block"))
            .withColumn("hash", F.xxhash64("block")))


def block_names(found: DataFrame) -> DataFrame:
    """(hash, name) of the different blocks; with the block too if two blocks share a hash."""
    sorted_blocks = named(found.select("hash", "block"), "name")
    names = checkpointed(sorted_blocks.select("hash", "name"))
    if names.groupBy("hash").count().where("count > 1").isEmpty():
        return names
    return checkpointed(sorted_blocks)


def identities(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256, n_bytes and name; the last two are equal exactly for identical texts."""
    found = blocks(docs)
    names = block_names(found)
    keys = [column for column in names.columns if column != "name"]
    left = found.select(*DOCUMENT, "at", *keys).join(names, keys).select(*DOCUMENT, "at", "name")
    short = F.col("n_bytes") <= BLOCK
    done = left.where(short).select(*DOCUMENT, "name").distinct()
    left = checkpointed(left.where(~short))
    size = BLOCK
    longest = left.agg(F.max("n_bytes")).first()[0] or 0
    while size < longest:
        size *= 2
        pairs = left.groupBy(*DOCUMENT, F.expr("at div 2").cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        names = checkpointed(named(pairs.select("first", "second"), "name"))
        left = checkpointed(pairs.join(names, ["first", "second"]).select(*DOCUMENT, "at", "name"))
        done = done.unionByName(left.where((F.col("n_bytes") <= size) & (F.col("n_bytes") > size // 2)).select(*DOCUMENT, "name"))
        left = left.where(F.col("n_bytes") > size)
    return done


def find_copies(docs: DataFrame) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept and text_sha256, one
    row per document.  A null text counts as empty.  A row that repeats both doc_id and text counts
    once.  Further columns are ignored.
    """
    found = identities(docs)
    groups = found.groupBy("n_bytes", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return found.join(groups, ["n_bytes", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts; all columns stay.

    Rows that share a doc_id but not the text are decided on separately.
    """
    return without_texts(docs, checkpointed(find_copies(docs).where(~F.col("kept")).select("doc_id", "text_sha256")))
