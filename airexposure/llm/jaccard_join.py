"""Groups of documents whose sets of word shingles overlap, found with signature trees.

1. Each text becomes its set of hashed five-word shingles.  Equal sets are one class, compared once.
2. Classes are dealt into cells so that any two that are similar enough share one: a class has 36
   keys, each made of the least values of three hash functions over its set.  Two sets of similarity
   0.75 agree in a key with probability 0.42, so they miss each other in all keys about as seldom as
   once in 10^8.  Classes tied by common keys, directly or through others, form a cell.
3. In a cell, the sets are the leaves of a tree whose nodes hold the OR of their token bitmaps and
   the range of their sizes.  The tree is walked against itself.  Pairs of nodes that can't overlap
   enough are left out with everything below; what remains is compared exactly.  Sets that are
   already connected aren't compared again, so a group of n similar texts gives n - 1 links.
   Large cells are cut into blocks, and pairs of blocks of fitting size are walked in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed, free_name, likely_rows, map_texts, repeated_ids, text_digest, with_text, without_rows
from airexposure.llm.shingles import mixed, run_hashes, word_hashes
from airexposure.operators.components import components

WORDS = 5
KEYS, FUNCTIONS = 36, 3
BLOCK = 500  # sets of a cell's block
LEAF = 16  # sets compared at once

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, KEYS * FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, KEYS * FUNCTIONS, dtype=np.uint32)


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the text's shingles; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text, lower=True)
    return np.unique(run_hashes(words, None, min(WORDS, len(words)))) if len(words) else words


def cell_keys(found: np.ndarray) -> list[int]:
    """Keys of a non-empty set; similar sets are likely to share some."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(KEYS * FUNCTIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        values = np.multiply.outer(FACTORS, short[start:start + 2048])
        values += OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    keys = np.arange(KEYS, dtype=np.uint64)
    for column in least.reshape(KEYS, FUNCTIONS).T:
        keys = mixed(keys + column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64).tolist()


def shingle_classes(docs: DataFrame) -> DataFrame:
    """For every document the size of its set, two hashes that name the set, and its cell keys."""
    def rows(doc_ids: list, texts: list[str]) -> dict:
        out = {"doc_id": doc_ids, "n_shingles": [], "name_1": [], "name_2": [], "keys": []}
        for text in texts:
            found = shingle_set(text)
            names = np.array([found.sum(dtype=np.uint64), mixed(found).sum(dtype=np.uint64)]).view(np.int64).tolist()
            for column, value in zip(list(out)[1:], (len(found), *names, cell_keys(found) if len(found) else [])):
                out[column].append(value)
        return out

    return map_texts(docs, "doc_id long, n_shingles long, name_1 long, name_2 long, keys array<long>", rows)


class Tree:
    """Sets sorted by size, with the bitmaps and sizes of ever larger runs of them."""

    def __init__(self, sets: list[np.ndarray], numbers: np.ndarray, bits: int):
        self.sets, self.numbers = sets, numbers
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, found in zip(maps, sets):
            slot = found % np.uint64(bits)
            np.bitwise_or.at(row, (slot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
        sizes = np.array([len(found) for found in sets])
        #: By level: bitmaps, least and largest sizes, most shingles that share a bit with others.
        self.levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1))]
        width = LEAF
        while len(maps) > 1:
            starts = np.arange(0, len(maps), width)
            below = self.levels[-1]
            self.levels.append(tuple(f.reduceat(x, starts, axis=0) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum), below)))
            maps = self.levels[-1][0]

    def close(self, level: int, node: slice, other: "Tree", other_node: slice, percent: int) -> np.ndarray:
        """Which pairs of two runs of nodes may hold sets that overlap enough."""
        maps, least, most, shared = (x[node] for x in self.levels[level])
        maps_2, least_2, most_2, _ = (x[other_node] for x in other.levels[level])
        overlap = np.bitwise_count(maps[:, None] & maps_2[None]).sum(axis=2, dtype=np.int64) + shared[:, None]
        enough = (100 + percent) * overlap >= percent * (least[:, None] + least_2[None])
        return enough & (100 * most[:, None] >= percent * least_2[None]) & (100 * most_2[None] >= percent * least[:, None])


def tree_links(left: Tree, right: Tree, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two trees (or of one), no more than needed."""
    while len(left.levels) < len(right.levels):
        left.levels.append(left.levels[-1])
    while len(right.levels) < len(left.levels):
        right.levels.append(right.levels[-1])
    root = {int(number): int(number) for tree in (left, right) for number in tree.numbers}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    stack = [(len(left.levels) - 1, 0, 0)]
    first = True
    while stack:
        level, a, b = stack.pop()
        width = 1 if first else LEAF
        first = False
        nodes = slice(a * width, a * width + width), slice(b * width, b * width + width)
        for i, j in np.argwhere(left.close(level, nodes[0], right, nodes[1], percent)).tolist():
            i, j = i + nodes[0].start, j + nodes[1].start
            if left is right and j < i:
                continue
            if level:
                stack.append((level - 1, i, j))
                continue
            x, y = int(left.numbers[i]), int(right.numbers[j])
            if find(x) != find(y):
                one, two = left.sets[i], right.sets[j]
                common = len(np.intersect1d(one, two, assume_unique=True))
                if 100 * common >= percent * (len(one) + len(two) - common):
                    root[find(x)] = find(y)
                    links.append((x, y))
    return links


def cell_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within cells of (cell, left, right, side, doc_id, shingles)."""
    def walk(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(value, np.uint64) for value in table["shingles"].to_pylist()]
        side, numbers = table["side"].to_numpy(), table["doc_id"].to_numpy()
        sizes = np.array([len(found) for found in sets])
        bits = min(1 << 15, max(64, 1 << (4 * int(np.median(sizes))).bit_length()))
        trees = []
        for value in np.unique(side):
            order = np.flatnonzero(side == value)
            order = order[np.lexsort((numbers[order], sizes[order]))]
            trees.append(Tree([sets[k] for k in order], numbers[order], bits))
        alone = len(trees) == 1 and table["left"][0].as_py() != table["right"][0].as_py()
        links = [] if alone else tree_links(trees[0], trees[-1], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy("cell", "left", "right").applyInArrow(walk, "a long, b long")


def dealt(members: DataFrame, percent: int) -> DataFrame:
    """Members (cell, doc_id, n_shingles) with the pairs of blocks they take part in.

    A small cell is one block.  A larger one is cut by size, so that similar sets lie in the same or
    in neighbouring size classes, and within a size class by hash.
    """
    counts = members.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") <= BLOCK).select("cell", F.lit(True).alias("small"))
    members = members.join(counts, "cell", "left")
    small = members.where("small").select("cell", F.lit("").alias("left"), F.lit("").alias("right"), F.lit(0).alias("side"), "doc_id")
    large = members.where("small is null").withColumn("class", F.floor(F.log(F.col("n_shingles").cast("double")) / -log(percent / 100)))
    parts = large.groupBy("cell", "class").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    large = large.join(parts, ["cell", "class"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    own = F.struct("class", "part")
    # Rounding may put two sets just at the limit two classes apart, so those are paired too.
    near = large.select("cell", "doc_id", "class", "part", F.explode(F.array(*map(F.lit, range(-2, 3)))).alias("step"))
    near = near.withColumn("other", F.col("class") + F.col("step")).join(
        parts.select("cell", F.col("class").alias("other"), F.col("parts").alias("others")), ["cell", "other"])
    near = near.withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    own, other = F.struct("class", "part"), F.struct(F.col("other").alias("class"), F.col("other_part").alias("part"))
    written = [F.to_json(F.least(own, other)), F.to_json(F.greatest(own, other))]
    large = near.select("cell", written[0].alias("left"), written[1].alias("right"), (own > other).cast("int").alias("side"), "doc_id")
    return small.unionByName(large)


def find_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Which documents are connected by overlaps of at least ``percent`` of the union of their sets.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id that links
    lead to, itself included, one row for each row of ``docs``.  Words are taken without regard to
    the case of A-Z.  A text of fewer than five words is one shingle.  Null, empty and blank texts
    have no shingles and no links.  Further columns are ignored.
    """
    classes = checkpointed(shingle_classes(docs))
    names = ["name_1", "name_2", "n_shingles"]
    first = classes.where("n_shingles > 0").groupBy(*names).agg(F.min("doc_id").alias("first"))
    owners = classes.join(first.select("first"), F.col("doc_id") == F.col("first"), "left_semi")

    keyed = owners.select("doc_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last")
    ties = keyed.join(hubs, "key").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    cells = checkpointed(components(ties).select(F.col("root").alias("cell"), F.col("node").alias("doc_id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(text).tobytes() for text in batch.column(1).to_pylist()], pa.binary())],
                names=["doc_id", "shingles"])

    texts = likely_rows(with_text(docs), cells).join(cells.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = dealt(cells.join(owners.select("doc_id", "n_shingles"), "doc_id"), percent)
    placed = texts.mapInArrow(sets, "doc_id long, shingles binary").join(members, "doc_id")
    roots = components(cell_links(placed, percent))
    groups = first.join(roots, F.col("first") == F.col("node"), "left").select(*names, F.coalesce("root", "first").alias("root"))
    return classes.join(groups, names, "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each connected group, one with the smallest doc_id; all columns stay.

    If rows share a doc_id, the different pairs of doc_id and text are numbered in order and compared by number.
    """
    if repeated_ids(docs).isEmpty():
        return without_similar(docs, percent)
    text, own_id = free_name(docs, "_text"), free_name(docs, "_own_id")
    pairs = docs.withColumn(text, text_digest()).dropDuplicates(["doc_id", text]).orderBy("doc_id", text)
    numbered = checkpointed(pairs.withColumn(own_id, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()))
    return without_similar(numbered, percent).withColumn("doc_id", F.col(own_id)).select(docs.columns)


def without_similar(docs: DataFrame, percent: int) -> DataFrame:
    """``drop_similar`` for rows that each have their own doc_id."""
    return without_rows(docs, checkpointed(find_similar(docs, percent).where("component_id != doc_id").select("doc_id")))
