"""Phrases whose words stand together more often than chance would have it.

All counts come from the longest windows alone.  Each word leads a window of itself and the four words
behind it, in five columns, padded where its piece of text ends.  The different windows are counted,
and Spark's ROLLUP adds them up to the counts of all shorter phrases that begin them, down to single
words and to all words of a language.

Most windows of a large corpus are unique.  A frequent phrase has only frequent pairs and triples of
neighbours, so windows are padded from the first rare one on as well.  That makes most of them alike
and leaves the counts of frequent phrases and of single words as they are.  Which pairs and triples are
frequent is counted first.  Each task gets that as a bitmap of a fixed size, in which a rare one may
pass for a frequent one.  Such windows are only longer than need be.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airexposure.llm.frames import checkpointed, chunks
from airexposure.llm.shingles import mixed, run_hashes

LONGEST, LEAST, BEST = 5, 100, 2000  # words of a phrase; occurrences; phrases of each language returned
LEADS = [f"w{k + 1}" for k in range(LONGEST)]
CHARACTERS = 1_000_000  # of texts worked on at once
WINDOWS = 500_000  # returned at once, about as many at most
MAP_BITS = 1 << 27
SLICES = 64  # parts of a language that are ranked on their own first
UNKNOWN = "und"

IN_WORD, SPACE, PIECE_END = range(3)
KINDS = np.array([SPACE if b in b" \t" else PIECE_END if b in b".,;:!?\n\v\f\r" else IN_WORD for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
FIRST, NEXT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)  # odd


class Words:
    """The words of some texts of one language: their bytes, numbers (never 0) and pieces."""

    def __init__(self, texts: list[str], lang: str):
        self.data = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)
        kinds = KINDS[self.data]
        edges = np.flatnonzero(np.diff((kinds == IN_WORD).view(np.int8), prepend=0, append=0))
        self.starts, self.lengths = edges[::2], edges[1::2] - edges[::2]
        of_lang = np.uint64(xxh3_64_intdigest(lang))
        self.numbers = mixed(run_hashes(BYTE_VALUES[self.data], self.starts, self.lengths) + of_lang) | np.uint64(1)
        self.piece = np.cumsum(kinds == PIECE_END, dtype=np.int32)[self.starts]

    def longer(self, runs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all runs of ``size`` + 1 words, from those of ``size``, and whether each lies in one piece."""
        return mixed(runs[:-1] * FIRST + self.numbers[size:] * NEXT), self.piece[:-size] == self.piece[size:]

    def text(self, k: int) -> str:
        start = self.starts[k]
        return LOWER[self.data[start:start + self.lengths[k]]].tobytes().decode("utf-8", "replace")


def map_words(docs: DataFrame, schema: str, columns, combine=lambda parts: parts) -> DataFrame:
    """``columns(lang, words)`` of all texts, a few millions of characters at a time.

    ``combine`` may bring together what the texts of one language and Arrow batch gave.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                parts = (Words(part, lang) for part in chunks(texts, CHARACTERS))
                for found in combine(columns(lang, words) for words in parts if len(words.numbers)):
                    yield pa.RecordBatch.from_pydict(found)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(run, schema)


def bitmap(numbers: DataFrame) -> np.ndarray:
    """A map of MAP_BITS bits in which the numbers of the only column are set."""
    slot = F.pmod(F.col(numbers.columns[0]), F.lit(MAP_BITS))
    parts = (numbers.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % 32_768)))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return out


def is_set(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slot = numbers & np.uint64(MAP_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def occurring(docs: DataFrame, least: int, runs) -> np.ndarray:
    """A bitmap of the numbers that ``runs(words)`` gives so often in all texts."""
    def count(lang: str, words: Words) -> dict:
        run, n = np.unique(runs(words), return_counts=True)
        return {"run": run.view(np.int64), "n": n}

    return bitmap(map_words(docs, "run long, n long", count).groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("run"))


def frequent_runs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the pairs and triples of neighbours that occur so often."""
    def all_pairs(words: Words) -> np.ndarray:
        pairs, joined = words.longer(words.numbers, 1)
        return pairs[joined]

    frequent = occurring(docs, least, all_pairs)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def all_triples(words: Words) -> np.ndarray:
        pairs, joined = words.longer(words.numbers, 1)
        able = joined & is_set(shared.value, pairs)
        triples, _ = words.longer(pairs, 2)
        return triples[able[:-1] & able[1:]]

    return frequent | occurring(docs, least, all_triples)


def different(windows: dict) -> dict:
    """Each window of the columns w1 to w5 once, with the sum of its n."""
    number = windows[LEADS[0]]
    for lead in LEADS[1:]:
        number = mixed(number * FIRST + windows[lead])
    order = np.argsort(number)
    begins = np.flatnonzero(np.append(True, np.diff(number[order]) != 0))
    return {**{lead: windows[lead][order[begins]] for lead in LEADS}, "n": np.add.reduceat(windows["n"][order], begins)}


def lead_windows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, w1 to w5, n): how often each window occurs; padding is 0."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(lang: str, words: Words) -> dict:
        numbers, size = words.numbers, len(words.numbers)
        pairs, in_pair = words.longer(numbers, 1)
        triples, in_triple = words.longer(pairs, 2)
        pair, triple = (np.append(joined & is_set(shared.value, runs), np.zeros(LONGEST, np.bool_))
                        for runs, joined in ((pairs, in_pair), (triples, in_triple)))
        leads, inside = [numbers], np.ones(size, np.bool_)
        for k in range(1, LONGEST):  # the first pair, then the triple that ends with each further word
            inside = inside & (pair[:size] if k == 1 else triple[k - 2:k - 2 + size])
            leads.append(np.where(inside, np.append(numbers[k:], np.zeros(min(k, size), np.uint64)), np.uint64(0)))
        return {"lang": lang, **different({**dict(zip(LEADS, leads)), "n": np.ones(size, np.int64)})}

    def combine(parts: Iterator[dict]) -> Iterator[dict]:
        held: list[dict] = []
        for part in chain(parts, [None]):
            if held and (part is None or sum(len(one["n"]) for one in [*held, part]) > WINDOWS):
                found = different({name: np.concatenate([one[name] for one in held]) for name in [*LEADS, "n"]})
                yield {"lang": [held[0]["lang"]] * len(found["n"]), **{name: found[name].view(np.int64) for name in found}}
                held = []
            held.append(part)

    return map_words(docs, f"lang string, {', '.join(f'{w} long' for w in LEADS)}, n long", count, combine)


def phrase_counts(windows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, f) of all phrases that occur so often, and (lang, n) with all words of each language."""
    words = F.filter(F.array(*LEADS), lambda w: w.isNotNull())
    sums = windows.groupBy("lang", *LEADS).agg(F.sum("n").alias("n")).rollup("lang", *LEADS).agg(F.sum("n").alias("f")).where("lang is not null").select("lang", words.alias("words"), "f")
    sums = checkpointed(sums.where((F.size("words") == 0) | ((F.col("f") >= least) & ~F.array_contains("words", F.lit(0).cast("long")))))
    return sums.where(F.size("words") > 0), sums.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, n, score) of all phrases of two and more words, by their weakest cut."""
    size = F.size("words")
    cuts = (counts.where(size > 1).withColumnRenamed("f", "a").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"first": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))}))
    first = counts.select("lang", F.col("words").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("words").alias("rest"), F.col("f").alias("r"))
    # Products of two counts have up to 36 digits, and the score never exceeds 1000 n / a.
    exact = F.expr("(1000bd * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    slices = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))  # so that a large language is no single key
    cuts = cuts.withColumn("part", F.pmod(F.hash("words"), F.lit(SLICES)))
    return (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(slices, ["lang", "part"]).withColumn("score", exact)
            .groupBy("lang", "words", "a", "n").agg(weakest).select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_parts(phrases: DataFrame) -> DataFrame:
    """Without phrases that only ever occur inside one longer phrase.

    If a phrase occurs as seldom as a longer one around it, so does each phrase in between.  It is
    enough to look at those with one word more.
    """
    size = F.size("words") - 1
    parts = phrases.where(size > 1).select("lang", "a", F.explode(F.array(F.slice("words", 1, size), F.slice("words", 2, size))).alias("words"))
    longer = parts.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    return phrases.join(longer, ["lang", "words"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("a")).drop("longer")


def spelled(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """``phrases`` with ``phrase``, their words as text, looked up in the documents."""
    words = phrases.select("lang", "words", F.posexplode("words").alias("at", "word"))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(words.select("word")))

    told: set = set()  # what a task has returned; at most the words of all phrases

    def look_up(lang: str, found: Words) -> dict:
        numbers, one = np.unique(found.numbers, return_index=True)
        wanted = is_set(shared.value, numbers)
        new = [(word, k) for word, k in zip(numbers[wanted].view(np.int64).tolist(), one[wanted].tolist()) if word not in told]
        told.update(word for word, _ in new)
        return {"word": pa.array([word for word, _ in new], pa.int64()), "text": pa.array([found.text(k) for _, k in new], pa.string())}

    texts = map_words(docs, "word long, text string", look_up).dropDuplicates(["word"])
    in_order = F.array_sort(F.collect_list(F.struct("at", "text")))["text"]
    phrase = words.join(texts, "word").groupBy("lang", "words").agg(F.array_join(in_order, " ").alias("phrase"))
    return phrases.join(phrase, ["lang", "words"])


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how much their parts attract each other.

    A phrase has two to five words within one piece of text, and occurs ``least`` times or more.  Pieces
    end at line ends and ``.,;:!?``; words are parted by spaces and tabs, and A-Z are taken as a-z.
    With n words in all, a phrase that occurs a times and whose parts occur l and r times has the score
    1000 a n / (l r), rounded down, of the cut where that is lowest.  Phrases that only occur inside
    one longer phrase are left out.  Returns lang, rank, phrase, a, l, r, n and score.

    A null text has no words, and a null lang is ``und``.  Repeated rows count each time.  Equal scores
    are ranked by a, then by the bytes of the phrase.  An empty table has no phrases.  Further columns
    are ignored.
    """
    counts, totals = phrase_counts(lead_windows(docs, frequent_runs(docs, least)), least)
    found = spelled(checkpointed(without_parts(checkpointed(scored(counts, totals)))), docs)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SLICES))
    leading = (found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
               .where(F.col("rank") <= best))
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
