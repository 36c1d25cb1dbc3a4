"""Importance weights against a plain sum over n-grams; all texts are made up for the test."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from airexposure.llm import resampling


def buckets(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain(rows: list[tuple], target: list[str]) -> dict:
    corpus, wanted = Counter(b for _, text in rows for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    total, wanted_total, out = corpus.total() + 10_000, wanted.total() + 10_000, {}
    for doc_id, text in rows:
        found = buckets(text)
        weight = sum(floor(1000 * log((wanted[b] + 1) * total / ((corpus[b] + 1) * wanted_total))) for b in found)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k, text in rows if len(buckets(text)) >= 20 * 3 - 3), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(able[:5 * len(able) // 100]):
        out[k][3] = rank + 1
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(3)
    words = ["The", "weather", "in", "ÄRGER", "straße", "42", "x" * 63, "y" * 64, "z" * 200, "Report", "don't", "e-mail", "🤗"]
    rows = [(k, " ".join(random.choice(words, int(n)))) for k, n in enumerate(random.integers(0, 60, 150))]
    return rows + [(200, None), (201, ""), (202, "-- !"), (203, "one"), (204, "Two words"), (205, "the same words " * 40_000), (-3, rows[7][1])]


def test_weights_and_draw(spark, rows):
    target = ["The weather report", None, "weather in weather"]
    docs = spark.createDataFrame([(*row, 1, "w") for row in rows], "doc_id long, text string, rank int, weight string")
    items = spark.createDataFrame([(text,) for text in target], "text string")
    found = {row[0]: list(row[1:]) for row in resampling.resample(docs, items).collect()}
    assert found == plain(rows, target)
    assert sum(row[3] is not None for row in found.values()) > 3
    assert resampling.resample(docs.where("false"), items).count() == 0
    assert {row["weight"] for row in resampling.resample(docs.limit(3), items.where("false")).collect()}


def test_rows_without_an_id_come_last(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    found = sorted(resampling.resample(docs, docs, percent=100).collect(), key=lambda row: row["rank"])
    assert [(row["doc_id"], row["rank"]) for row in found] == [(1, 1), (1, 2), (None, 3)] and found[2]["score"] is None


def test_planes_give_exact_sums():
    random = np.random.default_rng(1)
    counts, gain = random.integers(0, 100_000, (5, 10_000)), random.integers(-9_000, 9_000, 10_000)
    assert (resampling.weights(counts, resampling.signed_planes(gain)) == counts @ gain).all()
