"""Collocations against a plain count of all phrases; all texts are made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest

from airexposure.llm import phrases


def plain(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts: dict = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        n = sum(f for phrase, f in count.items() if len(phrase) == 1)
        able = {phrase: f for phrase, f in count.items() if f >= least and len(phrase) > 1}
        inner = {p[i:j] for p in able for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and able[p] >= able[p[i:j]]}
        found = []
        for phrase, a in able.items():
            if phrase not in inner:
                score, k = min((1000 * a * n // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank + 1, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(8)
    words = ["in", "the", "cold", "front", "ÄRGER", "ärger", "New\tYork", "stays,", "here.", "now\n", "\x00", "über", "a"]
    rows = [(str(random.choice(["en", "de"])), " ".join(random.choice(words, int(n), p=random.dirichlet(np.full(len(words), .4)))))
            for n in random.integers(0, 80, 300)]
    rows += [("en", "As soon as possible, we hope")] * 30 + [(None, "no language here at all today")] * 12 + [("und", "no language")]
    return rows + [("en", None), ("fr", ""), ("es", "una vez"), ("en", "cold front " * 30_000)]


@pytest.mark.parametrize("least, best", [(10, 2000), (3, 7)])
def test_collocations(spark, rows, least, best):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    found = phrases.collocations(docs, least, best)
    assert sorted(map(tuple, found.collect())) == plain(rows, least, best)
    assert phrases.collocations(docs.where("false"), least, best).count() == 0


def test_products_beyond_64_bits(spark):
    big = 10**14
    counts = spark.createDataFrame([("en", [1], big), ("en", [3], 3 * big), ("en", [1, 3], big - 1)], "lang string, words array<long>, f long")
    (row,) = phrases.scored(counts, spark.createDataFrame([("en", 7 * big)], "lang string, n long")).collect()
    assert row["score"] == 1000 * (big - 1) * 7 * big // (3 * big * big)


def test_windows_are_returned_in_batches_of_limited_size(spark, monkeypatch):
    taken: dict = {}
    monkeypatch.setattr(phrases, "map_words", lambda docs, schema, columns, combine: taken.update(combine=combine))
    phrases.lead_windows(spark.range(1), np.zeros(8, np.uint8))
    parts = ({"lang": "en", **{lead: np.arange(k, k + 200_000, dtype=np.uint64) for lead in phrases.LEADS}, "n": np.ones(200_000, np.int64)}
             for k in range(0, 1_200_000, 200_000))
    sizes = [len(found["n"]) for found in taken["combine"](parts)]
    assert sum(sizes) == 1_200_000 and max(sizes) <= 500_000
