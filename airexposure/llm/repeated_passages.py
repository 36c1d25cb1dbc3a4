"""Removing long passages that occur more than once in a corpus, by compacting a de Bruijn graph.

Each run of 35 words is an edge of the graph, which leads from its first 34 words to its last 34, and
a text is a path of such edges.  The paths are compacted without a row for every edge:

1. Neighbouring edges that hold the same least 8-word hash at the same place are one stretch, stored
   with its source position, the hash of all its words, and the words before and behind it.  Stretches
   depend on the words alone, so a repeated passage falls into the same ones wherever it occurs.
   Those whose least 8 words occur only once hold no repeated edge, and are dropped.
2. Edges are counted, and their ends are tested for branches: does every occurrence come from the same
   edge, and lead to the same one?  A stretch that shares its least 8 words with no other kind is
   counted as a whole.  Of the others, one of each kind is opened into its edges.
3. A join gives every occurrence the findings of its kind, and those of a text are laid end to end.
   Repeated edges that no branch parts form one path.
4. The words of each path are read at their source positions and compared with its other occurrences.
   Only what is equal word by word is removed, so a false match of hashes does no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed, join_spread, likely_rows, map_texts, with_text
from airexposure.llm.shingles import run_hashes, word_hashes

WINDOW, LEAST = 35, 8  # words
EDGES = np.arange(WINDOW - LEAST + 1)  # a stretch has no more, since all hold the same 8 words
VARIOUS = -1  # in place of a neighbouring word, if occurrences differ in it


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of so many values, the place of its least one, the leftmost if several."""
    place, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        covered += step
    return place


def neighbours(words: np.ndarray, at: np.ndarray, edges: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words before and behind runs of edges; 0 where the text begins or ends."""
    numbers = np.concatenate([[0], (words >> np.uint64(1)).astype(np.int64) | 1, [0]])
    return numbers[at], numbers[at + edges + WINDOW]


def stretches(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word, number of edges, hash of the least 8 words, hash of all words, and neighbours of each stretch."""
    least = run_hashes(words, None, LEAST)
    place = least_places(least, len(EDGES))
    at = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    edges = np.diff(np.append(at, len(place)))
    return (at.astype(np.int32), edges.astype(np.int32), least[place[at]].view(np.int64),
            run_hashes(words, at, edges + WINDOW - 1).view(np.int64), *neighbours(words, at, edges))


def text_stretches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = word_hashes(text)
                if len(words) >= WINDOW:
                    found.append(stretches(words))
                    ids += [doc_id] * len(found[-1][0])
            if found:
                columns = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)],
                                                 names=["doc_id", "at", "edges", "least", "words", "before", "behind"])

    return with_text(docs).mapInArrow(run, "doc_id long, at int, edges int, least long, words long, before long, behind long")


def common(neighbour: str) -> Column:
    """The neighbouring word of a group, or that there are several."""
    return F.when(F.min(neighbour) == F.max(neighbour), F.min(neighbour)).otherwise(VARIOUS).alias(neighbour)


def opened(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The edges of the kinds of stretches, with the neighbours and the number of occurrences of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = word_hashes(text)
                at, edges, least, kind, n, before, behind = np.array([tuple(part.values()) for part in parts], np.int64).T
                owner = np.repeat(np.arange(len(at)), edges)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(edges) - edges, edges)
                fits = at[owner] + number <= len(words) - WINDOW
                owner, number = owner[fits], number[fits]
                place = at[owner] + number
                own_before, own_behind = neighbours(words, place, 1)
                found.append((least[owner], kind[owner], n[owner], number.astype(np.int32), run_hashes(words, place, WINDOW).view(np.int64),
                              np.where(number == 0, before[owner], own_before),
                              np.where(number == edges[owner] - 1, behind[owner], own_behind)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["least", "words", "copies", "number", "edge", "before", "behind"])

    # A text has at most one stretch for each of its words, so its list is no longer than the text.
    parts = F.collect_list(F.struct("one.at", "one.edges", "least", "words", "n", "before", "behind")).alias("parts")
    lists = kinds.groupBy("one.doc_id").agg(parts)
    texts = likely_rows(with_text(docs), lists).dropDuplicates(["doc_id"]).join(lists, "doc_id").select("text", "parts")
    return texts.mapInArrow(run, "least long, words long, copies long, number int, edge long, before long, behind long")


def repeated_edges(docs: DataFrame) -> DataFrame:
    """(doc_id, parts): where a text has stretches with repeated edges, and which edges these are.

    Bit k of ``again`` tells whether edge k of the stretch is repeated, of ``from_one`` and ``to_one``
    whether all its occurrences come from the same edge, and lead to the same one.
    """
    found = text_stretches(docs)
    shared = checkpointed(found.groupBy("least").agg(F.count("*").alias("n")).where("n > 1"))
    found = checkpointed(join_spread(found, shared, ["least"]).withColumnRenamed("n", "in_all"))
    kinds = checkpointed(found.groupBy("least", "words").agg(
        F.count("*").alias("n"), F.max("in_all").alias("in_all"), F.min(F.struct("doc_id", "at", "edges")).alias("one"),
        common("before"), common("behind")))

    every = F.expr("shiftleft(1, one.edges) - 1")
    alone = kinds.where("n = in_all").select(
        "least", "words", "n", every.alias("again"), (every - (F.col("before") == VARIOUS).cast("int")).alias("from_one"),
        F.when(F.col("behind") == VARIOUS, F.expr("shiftleft(1, one.edges - 1) - 1")).otherwise(every).alias("to_one"))

    edges = checkpointed(opened(docs, kinds.where("n < in_all")))
    again = checkpointed(edges.groupBy("least", "edge").agg(
        F.count("*").alias("n"), F.sum("copies").alias("total"), common("before"), common("behind")).where("total > 1"))
    again = again.select("least", "edge", "n", (F.col("before") != VARIOUS).cast("int").alias("one_before"), (F.col("behind") != VARIOUS).cast("int").alias("one_behind"))
    bits = {"again": "1", "from_one": "one_before", "to_one": "one_behind"}
    mixed = join_spread(edges.select("least", "words", "copies", "number", "edge"), again, ["least", "edge"]).groupBy("least", "words").agg(
        F.max("copies").alias("n"), *(F.expr(f"cast(sum(shiftleft({bit}, number)) as int)").alias(name) for name, bit in bits.items()))

    kinds = checkpointed(alone.unionByName(mixed))
    placed = join_spread(found.select("doc_id", "at", "least", "words"), kinds, ["least", "words"])
    return placed.groupBy("doc_id").agg(F.collect_list(F.struct("at", *bits)).alias("parts"))


def paths(n_edges: int, parts: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """First and last edges of the longest paths of repeated edges without branches."""
    at, *masks = np.array([tuple(part.values()) for part in parts], np.int64).T
    flags = np.zeros((3, max(n_edges, 0) + len(EDGES)), bool)
    for flag, mask in zip(flags, masks):
        part, number = np.nonzero(mask[:, None] >> EDGES & 1)
        flag[np.minimum(at[part] + number, n_edges)] = True
    again, from_one, to_one = flags[:, :max(n_edges, 0)]
    joined = again[1:] & again[:-1] & from_one[1:] & to_one[:-1]
    return np.flatnonzero(again & ~np.append(False, joined)[:len(again)]), np.flatnonzero(again & ~np.append(joined, False)[:len(again)])


def without_paths(text: str, parts: list[dict], false: list[int]) -> tuple[list[bytes], int, list[bytes]]:
    """The words outside the paths, how many lay inside, and a digest of each path's words.

    Paths whose numbers are in ``false`` are left in the text.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    first, last = paths(len(words) - WINDOW + 1, parts)
    digests = [hashlib.blake2b(b" ".join(words[a:b + WINDOW]), digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist())]
    change = np.zeros(len(words) + 1, np.int64)
    removed = ~np.isin(np.arange(len(first)), false)
    np.add.at(change, first[removed], 1)
    np.add.at(change, last[removed] + WINDOW, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return [words[k] for k in kept.tolist()], len(words) - len(kept), digests


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def cut(texts: DataFrame) -> DataFrame:
    """(doc_id, n_removed, cut_sha256, digests) of texts (doc_id, text, parts, false)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *columns = (column.to_pylist() for column in batch.columns)
            kept = [without_paths(*row) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([n for _, n, _ in kept], pa.int64()), pa.array([digest(words) for words, _, _ in kept], pa.string()),
                 pa.array([digests for _, _, digests in kept], pa.list_(pa.binary()))], names=["doc_id", "n_removed", "cut_sha256", "digests"])

    return texts.select("doc_id", "text", "parts", "false").mapInArrow(
        run, "doc_id long, n_removed long, cut_sha256 string, digests array<binary>")


def cut_equal(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """``cut`` for the texts that ``parts`` tells of; only paths whose very words occur again are removed."""
    texts = likely_rows(with_text(docs), parts).join(parts, "doc_id")
    found = checkpointed(cut(texts.withColumn("false", F.array().cast("array<int>"))))
    seen = found.select("doc_id", F.posexplode("digests").alias("number", "digest"))
    single = seen.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "number")).alias("one")).where("n = 1")
    false = checkpointed(single.groupBy("one.doc_id").agg(F.collect_list("one.number").alias("false")))
    if not false.isEmpty():
        found = found.join(false, "doc_id", "left_anti").unionByName(cut(texts.join(false, "doc_id")))
    return found.dropDuplicates(["doc_id"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document's words without those that lie in a repeated run of 35 words.

    A run counts as repeated if the same words also start anywhere else, in the same text too; all
    its occurrences are removed.  Returns doc_id, n_words, n_removed and kept_sha256 (digest of the
    kept words joined by one space), one row for each row of ``docs``.  A null text has no words.  A
    row that repeats another one is a second occurrence of its text.  doc_id names a text; rows
    without one are returned whole.  Further columns are ignored.
    """
    def whole(doc_ids: list, texts: list[str]) -> dict:
        words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
        return {"doc_id": doc_ids, "n_words": list(map(len, words)), "whole_sha256": list(map(digest, words))}

    changed = cut_equal(docs, checkpointed(repeated_edges(docs)))
    return map_texts(docs, "doc_id long, n_words long, whole_sha256 string", whole).join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))
