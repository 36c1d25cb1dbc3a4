"""Scoring texts for toxicity with a linear classifier over averaged subword embeddings.

A word's vector is the mean of the embeddings of its character n-grams, so a misspelling or an
unseen ending shares most of its vector with the words it derives from.  A passage of a few words is
the mean of its words' vectors, and a linear softmax over two classes scores it.  A text scores as
its most toxic passage, so a few words are not lost in a long text.  Embeddings and classifier are
trained together in numpy: first on whole texts, then on each text's most toxic passage.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import chunks, map_texts, with_text

BUCKETS = 1 << 17  # embeddings that the n-grams share by hash
SIZE = 8  # of an embedding
PASSAGE = 4  # words
WHOLE_TEXT_STEPS, PASSAGE_STEPS, RATE = 30, 120, 0.05
SAMPLE = {1: 1_500, 0: 4_000}  # labelled texts of each class to learn from, at most
LONGEST = 8_000  # characters of a text to learn from; longer ones are scored, but not learnt from
KEPT_WORDS = 300_000  # word scores a worker keeps

words_of = re.compile(r"\w+").findall


def ngrams(word: str) -> list[int]:
    """Buckets of a word's character 3- to 5-grams and of the word itself."""
    marked = f"<{word}>"
    parts = [marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS for part in (*parts, marked)]


class Words:
    """The n-grams of some words, laid end to end."""

    def __init__(self, words: list[str]):
        # A word of n letters has n 3-grams with its two marks, n - 1 4-grams and n - 2 5-grams.
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.counts = sizes + np.maximum(sizes - 1, 0) + np.maximum(sizes - 2, 0) + 1
        self.starts = np.cumsum(self.counts) - self.counts
        self.ngrams = np.fromiter(chain.from_iterable(map(ngrams, words)), np.int32, int(self.counts.sum()))

    def means(self, of_ngram: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of_ngram[self.ngrams], self.starts) / self.counts


def passage_means(scores: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean score of the passage that begins at each word, and its length; ``ends``: of each word's text."""
    start = np.arange(len(scores))
    end = np.minimum(start + PASSAGE, ends)
    sums = np.append(0.0, np.cumsum(scores))
    return (sums[end] - sums[start]) / (end - start), end - start


@dataclass
class Model:
    """What scoring needs: each n-gram's share in the odds, and their offset."""

    of_ngram: np.ndarray
    offset: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"of_ngram": self.of_ngram, "offset": self.offset, "known": {}}

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words scores as no evidence."""
        split = [words_of(text.lower()) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        fresh = list({word for words in split for word in words if word not in self.known})
        if fresh:
            self.known.update(zip(fresh, Words(fresh).means(self.of_ngram).tolist()))
        sizes = np.array([len(words) for words in split], np.int64)
        scores = np.fromiter((self.known[word] for words in split for word in words), float, int(sizes.sum()))
        odds = np.zeros(len(texts))
        if len(scores):
            means, _ = passage_means(scores, np.repeat(np.cumsum(sizes), sizes))
            odds[sizes > 0] = np.maximum.reduceat(means, (np.cumsum(sizes) - sizes)[sizes > 0])
        return 1 / (1 + np.exp(-np.clip(odds + self.offset, -30, 30)))


class Adam:
    """Steps of one array of parameters, scaled by the recent size of its gradient."""

    def __init__(self, parameters: np.ndarray):
        self.parameters, self.steps = parameters, 0
        self.mean, self.square = np.zeros_like(parameters), np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        size = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8
        self.parameters -= RATE / (1 - 0.9**self.steps) * self.mean / size


def train(texts: list[str], toxic: list[int]) -> Model:
    """Learn embeddings and classifier from labelled texts.

    Without texts of both classes there is nothing to tell apart: every text then scores near 0, or
    near 1 if all labels are toxic.
    """
    number: dict[str, int] = {}
    tokens = [np.array([number.setdefault(word, len(number)) for word in words_of(text.lower())], np.int32) for text in texts]
    kept = [k for k, found in enumerate(tokens) if len(found)]
    label = np.array([toxic[k] for k in kept], float)
    if not 0 < label.sum() < len(label):
        return Model(np.zeros(BUCKETS, np.float32), 5.0 if label.sum() else -5.0)
    tokens = [tokens[k] for k in kept]
    sizes = np.array([len(found) for found in tokens])
    token, text_of = np.concatenate(tokens), np.repeat(np.arange(len(sizes)), sizes)
    starts, ends = np.cumsum(sizes) - sizes, np.repeat(np.cumsum(sizes), sizes)
    words = Words(list(number))
    weight = np.where(label == 1, 0.3 / label.sum(), 0.7 / (1 - label).sum())

    random = np.random.default_rng(0)
    embedding = Adam(random.normal(0, 0.1, (BUCKETS, SIZE)))
    direction = Adam(random.normal(0, 0.1, SIZE))  # between the two classes' softmax weights
    offset = Adam(np.zeros(1))
    for step in range(WHOLE_TEXT_STEPS + PASSAGE_STEPS):
        scores = words.means((embedding.parameters @ direction.parameters).astype(np.float32))[token]
        if step < WHOLE_TEXT_STEPS:
            odds, used, share = np.bincount(text_of, scores) / sizes, slice(None), (1 / sizes)[text_of]
        else:
            means, lengths = passage_means(scores, ends)
            odds = np.maximum.reduceat(means, starts)
            best = np.flatnonzero(means == odds[text_of])
            best = best[np.unique(text_of[best], return_index=True)[1]]
            used = np.concatenate([best[lengths[best] > k] + k for k in range(PASSAGE)])
            share = (1 / lengths[best])[text_of[used]]
        error = (1 / (1 + np.exp(-odds - offset.parameters)) - label) * weight
        of_word = np.bincount(token[used], error[text_of[used]] * share, len(number))
        of_ngram = np.bincount(words.ngrams, np.repeat(of_word / words.counts, words.counts), BUCKETS)
        to_direction = of_ngram @ embedding.parameters
        embedding.step(np.outer(of_ngram, direction.parameters))
        direction.step(to_direction)
        offset.step(np.array([error.sum()]))
    return Model((embedding.parameters @ direction.parameters).astype(np.float32), float(offset.parameters[0]))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of the documents, by their id; no label of theirs is learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from a bounded sample of the labelled documents that aren't held out.

    At most SAMPLE texts of each class, the first by a hash of their ids.  Labels that are null,
    and labels without a document, are left out.
    """
    own = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    own = own.where(~is_held_out())
    chosen = None
    for toxic, most in SAMPLE.items():
        part = own.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The sample's size is fixed, so it can be broadcast whatever the tables' sizes.
    sample = with_text(docs).where(F.length("text") <= LONGEST).join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "toxic", "text"])
    return train(sample["text"].tolist(), sample["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Score every document, whole.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on), one row for
    each row of ``docs``.  Null and empty texts score by the classifier's offset alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(doc_ids: list, texts: list[str]) -> dict:
        scores = np.concatenate([shared.value.scores(chunk) for chunk in chunks(texts, 1_000_000)])
        return {"doc_id": doc_ids, "score": scores}

    scored = map_texts(docs, "doc_id long, score double", rows)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the toxic ones; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.scores(chunk) for chunk in chunks(texts.fillna("").tolist(), 1_000_000)]))

    return docs.where(score(F.col("text").cast("string")) < threshold)
