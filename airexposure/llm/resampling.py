"""Drawing documents that resemble a target, by importance weights of hashed n-grams.

Every run of one to three words falls into one of 10000 buckets.  A bucket's gain is the logarithm of
how much more often it occurs in the target than in the corpus.  A document's weight is the sum of the
gains of its runs.  Adding Gumbel noise to the weights makes the largest ones a weighted draw without
replacement.

The sum over buckets of count times gain is worked out on bits.  Bit j of all counts of a document is
a plane of 10000 bits, and so is bit k of all positive gains, and of all negative ones.  Each bucket
that two planes share counts 2^(j+k) times.  All of it is whole numbers, so weights are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed, chunks, with_text

BUCKETS, LONGEST_RUN = 10_000, 3
SHORTEST, PERCENT, SEED = 20, 5, 42  # words of a drawn document; share drawn; seed of the noise
CHARACTERS, ROWS = 2_000_000, 64  # of texts worked on at once; of documents whose planes are made at once
TABLE_LENGTH = 64  # bytes; longer words are hashed one by one

# A-Z in lower case; all other bytes that aren't 0-9, a-z or beyond ASCII end a word.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@lru_cache(maxsize=1)
def crc_shifts() -> np.ndarray:
    """[n][k][b]: what byte k of a CRC-32, having the value b, adds to it once n further bytes follow."""
    steps = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    shifts = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)]
    out = [np.array(shifts)]
    for _ in range(TABLE_LENGTH):
        out.append((out[-1] >> np.uint32(8)) ^ steps[out[-1] & np.uint32(255)])
    return np.array(out)


def followed(before: np.ndarray, words: list[bytes], crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each text whose CRC is ``before``, with a space and the given word behind it."""
    size = np.minimum(lengths + 1, TABLE_LENGTH)
    tables, space = crc_shifts(), np.uint32(crc32(b" "))
    out = crcs.copy()
    for k in range(4):
        out ^= tables[size, k, (before >> np.uint32(8 * k)) & np.uint32(255)]
        out ^= tables[size - 1, k, (space >> np.uint32(8 * k)) & np.uint32(255)]
    for k in np.flatnonzero(lengths >= TABLE_LENGTH).tolist():
        out[k] = crc32(words[k], crc32(b" ", int(before[k])))
    return out


def text_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and the text and the bucket of every run of words."""
    found = [text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() for text in texts]
    n_words, words = np.fromiter(map(len, found), np.int64, len(found)), [word for text in found for word in text]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    crcs, text = np.fromiter(map(crc32, words), np.uint32, len(words)), np.repeat(np.arange(len(texts)), n_words)
    run, of_text, buckets = crcs, [text], [crcs]
    for more in range(1, LONGEST_RUN):
        run = followed(run[:-1], words[more:], crcs[more:], lengths[more:])
        inside = text[more:] == text[:len(run)]
        of_text.append(text[:len(run)][inside])
        buckets.append(run[inside])
    return n_words, np.concatenate(of_text), np.concatenate(buckets) % np.uint32(BUCKETS)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0).to_pylist(), CHARACTERS):
                total += np.bincount(text_buckets(texts)[2], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target over its share of the corpus, floored."""
    corpus_total, target_total = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * corpus_total / ((s + 1.0) * target_total)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def planes(values: np.ndarray) -> Iterator[np.ndarray]:
    """For each bit of the numbers, lowest first, that bit of all of them; rows become 64-bit words."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), np.bool_)
    for bit in range(int(values.max(initial=0)).bit_length()):
        padded[..., :values.shape[-1]] = (values >> bit) & 1
        yield np.packbits(padded, axis=-1).view(np.uint64)


def signed_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(what a shared bucket counts, plane) for the bits of positive and of negative gains."""
    return [(sign << bit, plane) for sign in (1, -1) for bit, plane in enumerate(planes(np.maximum(sign * gain, 0)))]


def weights(counts: np.ndarray, gain_planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each row of bucket counts, the sum of count times gain."""
    out = np.zeros(len(counts), np.int64)
    for bit, plane in enumerate(planes(counts)):
        for value, gain in gain_planes:
            out += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (value << bit)
    return out


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs of words) and weight of every document."""
    gain_planes = signed_planes(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in chunks(batch.column(1).to_pylist(), CHARACTERS):
                n_words, text, bucket = text_buckets(texts)
                order = np.argsort(text, kind="stable")
                text, bucket = text[order], bucket[order]
                for start in range(0, len(texts), ROWS):
                    size = min(ROWS, len(texts) - start)
                    low, high = np.searchsorted(text, [start, start + size])
                    counts = np.bincount((text[low:high] - start) * BUCKETS + bucket[low:high], minlength=size * BUCKETS).reshape(size, BUCKETS)
                    found.append((n_words[start:start + size], counts.sum(axis=1), weights(counts, gain_planes)))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return with_text(docs).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their place in the given order from 1, without bringing them to one task.

    Sorted ranges are numbered each on its own.  Their sizes, one number for each partition, give the
    places where they begin.
    """
    placed = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()))
    part, before, starts = F.shiftright("place", 33), 0, []
    for number, size in sorted(placed.groupBy(part).count().collect()):
        starts.append((number, before))
        before += size
    begins = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return (placed.withColumn("part", part).join(F.broadcast(begins), "part")
            .withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, shortest: int = SHORTEST, seed: int = SEED) -> DataFrame:
    """Every document's importance weight towards the ``target`` texts, and a weighted draw.

    Of the documents with at least ``shortest`` words, ``percent`` in a hundred are drawn.  Returns
    doc_id, n_features (runs of one to three words), weight, score (weight and noise) and rank (place
    in the draw, null if not drawn), one row for each row of ``docs``.  A null text has no words and
    the weight 0.  Without a doc_id there is no noise, so such a row has no score and comes last.
    Rows that share a doc_id share their noise.  Further columns are ignored, and an empty table
    gives none; an empty target only makes frequent runs weigh less.
    """
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = checkpointed(weigh(docs, gains(bucket_counts(docs), bucket_counts(target))).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))))
    long_enough = F.col("n_words") >= shortest
    drawn = percent * scored.where(long_enough).count() // 100
    placed = ranked(scored.where(long_enough), F.desc_nulls_last("score"), F.col("doc_id")).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
