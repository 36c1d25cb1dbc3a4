"""Removing lines that recur across documents, all but one occurrence of each.

1. Every long enough line becomes a row of its key's hash (128 bits), its document and its place.
2. The rows are range-partitioned by hash and sorted by hash, document (largest first) and place.
   Streaming over a hash, its first document is the one that keeps the line, and each change of
   document counts one more that holds it.
3. A line with more rows than a partition should hold would go to one task.  There can't be more such
   lines than partitions, so their holders are counted by partial sums and sent to every task instead.
4. What has to go comes back as one bitmap of kept lines for each document that loses any, with runs
   of kept lines as start and length.  Only these documents' texts are shuffled and cut.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed, flagged_rows, with_text

SHORTEST, HOLDERS = 40, 5  # characters of a line's key; documents that hold it
KEY = ["hash", "hash2"]
ROW = ["doc_id", "text_hash"]  # rows that share a doc_id are told apart by their texts
SAMPLE = 32  # one row in so many is looked at to find very common lines
REST = 1 << 30  # length of a run of lines that reaches to the end of the text


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase))


def text_rows(docs: DataFrame) -> DataFrame:
    return with_text(docs).withColumn("text_hash", F.xxhash64("text"))


def long_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """(doc_id, text_hash, at, hash, hash2) of all lines whose key has so many characters."""
    lines = text_rows(docs).where("doc_id is not null").select(*ROW, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return (lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= shortest)
            .select(*ROW, "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2")))


def very_common(lines: DataFrame) -> DataFrame:
    """(hash, hash2, keeper, holders) of lines that would fill a partition, fewer than there are partitions.

    A sample tells which ones; their figures are exact.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = lines.where(F.pmod(F.xxhash64("doc_id", "at"), F.lit(SAMPLE)) == 0)
    chosen = sample.groupBy(*KEY).count().where(F.col("count") * partitions > sample.count()).select(*KEY)
    return (lines.join(F.broadcast(chosen), KEY).groupBy(*KEY)
            .agg(F.max("doc_id").alias("keeper"), F.countDistinct("doc_id").alias("holders")))


def repeated_lines(lines: DataFrame, holders: int) -> DataFrame:
    """(doc_id, text_hash, at) of the lines that have to go."""
    marked = lines.join(F.broadcast(checkpointed(very_common(lines))), KEY, "left")
    goes = (F.col("holders") >= holders) & (F.col("doc_id") != F.col("keeper"))
    in_order = Window.partitionBy(*KEY).orderBy(F.desc("doc_id"), "at")
    new_holder = (~F.lag("doc_id").over(in_order).eqNullSafe(F.col("doc_id"))).cast("int")
    streamed = (marked.where("keeper is null").select(*ROW, "at", *KEY).repartitionByRange(*KEY)
                .withColumns({"keeper": F.first("doc_id").over(in_order), "new_holder": new_holder})
                .withColumn("holders", F.sum("new_holder").over(Window.partitionBy(*KEY))))
    return marked.where(goes).select(*ROW, "at").unionByName(streamed.where(goes).select(*ROW, "at"))


def keep_bitmaps(docs: DataFrame, shortest: int = SHORTEST, holders: int = HOLDERS) -> DataFrame:
    """(doc_id, text_hash, n_dropped, keep) for each text that loses lines.

    ``keep`` is the bitmap of its kept lines, compressed to runs of ones: their starts, counted from
    0, and their lengths.  The last run may reach beyond the text.
    """
    gone = repeated_lines(checkpointed(long_lines(docs, shortest)), holders)
    places = gone.groupBy(*ROW).agg(F.array_sort(F.collect_set("at")).alias("places"))

    def run(before: Column, k: Column) -> Column:
        end = F.coalesce(F.get("places", k), F.lit(REST))
        return F.struct((before + 1).alias("start"), (end - before - 1).alias("length"))

    runs = F.transform(F.concat(F.array(F.lit(-1)), "places"), run)
    return places.select(*ROW, F.size("places").cast("long").alias("n_dropped"), F.filter(runs, lambda r: r["length"] > 0).alias("keep"))


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, holders: int = HOLDERS) -> DataFrame:
    """Texts without the long lines that several documents hold, but for one document each.

    Lines are parted by line feeds and compared without outer white space and the case of A-Z.  One of
    at least ``shortest`` characters that ``holders`` documents hold stays only in that of the largest
    doc_id, there as often as it occurs.  Returns doc_id, n_lines (before), n_dropped and text, one
    row for each row of ``docs``.  A null or empty text is one empty line.  Rows that share a doc_id
    are one document, whatever their texts.  Rows without a doc_id hold no lines and stay whole.
    Further columns are ignored, and an empty table gives none.
    """
    keep = checkpointed(keep_bitmaps(docs, shortest, holders))
    others, likely = flagged_rows(text_rows(docs), keep)
    lines = F.split("text", "\n")
    kept = F.flatten(F.transform("keep", lambda r: F.slice(lines, r["start"] + 1, r["length"])))
    whole = others.select("doc_id", F.size(lines).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), "text")
    return whole.unionByName(likely.join(keep, ROW, "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))
