"""Packing tokenised documents into training sequences of a fixed length with little padding.

Each document is cut into pieces of the window's length; what remains at its end is shorter.  How
many remainders there are of each length is a table of at most one row per length.  From it the
sequences are planned by minimum bin slack: a window starts with the longest length left, and a
subset-sum over bitsets picks the further lengths that fill it closest to its end.  The same filling
is repeated as often as its lengths last.  Pieces are then numbered within their length, by
partition, and look up their place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed, map_texts

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=2)
def tokenizer(file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers file, run by tiktoken, which is several times faster."""
    import json
    with open(file, encoding="utf-8") as f:
        model = json.load(f)
    # Files of this kind write each byte as a printable character.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(os.path.basename(file), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def cut(docs: DataFrame, tokenizer_file: str, end_id: int, window: int) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, each document ending with ``end_id``."""
    def rows(doc_ids: list, texts: list[str]) -> dict:
        encoding, out = tokenizer(tokenizer_file), {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        for doc_id, text in zip(doc_ids, texts):
            ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), window):
                piece = ids[start:start + window]
                for name, value in zip(out, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))):
                    out[name].append(value)
        return out

    return map_texts(docs, PIECES, rows)


def fill(left: dict[int, int], window: int) -> dict[int, int]:
    """Lengths, with their counts, of the window that holds the longest one left.

    Its sum comes closest to the window.  If it falls short, the largest smaller power of two that
    can be met exactly is taken, since such a sequence needs no padding.
    """
    longest = max(left)
    room = window - longest
    within, reached, steps = (1 << room + 1) - 1, 1, []
    for length in sorted(left, reverse=True):
        if length > room:
            continue
        most = min(left[length] - (length == longest), room // length)
        steps.append((length, most, reached))
        part = 1
        while most > 0:  # counts up to ``most`` as sums of doubled parts
            part = min(part, most)
            reached |= reached << part * length & within
            most -= part
            part *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    if total < room:
        exact = [1 << k for k in range(window.bit_length()) if longest <= 1 << k < window and reached >> (1 << k) - longest & 1]
        total = exact[-1] - longest if exact else total
    chosen = {longest: 1}
    for length, most, before in reversed(steps):
        count = next(n for n in range(most + 1) if total >= n * length and before >> total - n * length & 1)
        if count:
            chosen[length] = chosen.get(length, 0) + count
            total -= count * length
    return chosen


def plan(histogram: dict[int, int], window: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go.

    For each length, rows of (number of the first piece, pieces in a sequence, first sequence,
    offset of the first piece in it), sorted by the first.
    """
    left, used = {length: n for length, n in histogram.items() if n}, dict.fromkeys(histogram, 0)
    rows: dict[int, list] = {length: [] for length in histogram}
    sequence = 0
    while left:
        chosen = fill(left, window)
        times, offset = min(left[length] // count for length, count in chosen.items()), 0
        for length, count in chosen.items():
            rows[length].append((used[length], count, sequence, offset))
            used[length] += count * times
            offset += count * length
            left[length] -= count * times
            if not left[length]:
                del left[length]
        sequence += times
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def numbered(pieces: DataFrame) -> DataFrame:
    """Pieces with ``number``, counted from 0 within their length.

    Each input partition counts its own, so no length is gathered in one task.
    """
    keys = ["length", "part"]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy(*keys).count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    own = Window.partitionBy(*keys).orderBy("doc_id", "start", "ids_crc32")
    return (pieces.withColumn("own", F.row_number().over(own) - 1).join(counts.drop("count"), keys)
            .withColumn("number", F.col("first") + F.col("own")).drop("own", "first", "part"))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """One row for each piece of every document, with its place in a training sequence.

    Returns doc_id, start (tokens of the document before the piece), length, ids_crc32 (of the
    piece's little-endian 32-bit ids), doc_tokens, sequence_id and offset.  A null or empty text
    holds just the end token.  Repeated rows are packed each on their own; an empty table gives no
    rows; further columns are ignored.
    """
    part = F.spark_partition_id().alias("part")
    pieces = checkpointed(cut(docs, tokenizer_file, end_id, window).select("*", part))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``window`` rows
    places = docs.sparkSession.sparkContext.broadcast(plan(histogram, window))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for value in np.unique(length):
                mine, table = np.flatnonzero(length == value), places.value[int(value)]
                first, count, at, begins = table[np.searchsorted(table[:, 0], number[mine], side="right") - 1].T
                again, slot = np.divmod(number[mine] - first, count)
                sequence[mine], offset[mine] = at + again, begins + slot * value
            kept = [batch.column(name) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=names)

    schema = PIECES + ", sequence_id long, offset long"
    names = [field.split()[0] for field in schema.split(", ")]
    return numbered(pieces).mapInArrow(placed, schema)
