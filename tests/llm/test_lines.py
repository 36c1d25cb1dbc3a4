"""Repeated lines against a plain loop; all texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from airexposure.llm import line_dedup
from airexposure.llm.frames import checkpointed


def plain(rows: list[tuple]) -> list[tuple]:
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    held: dict = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                held.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(held.get(key(line), [])) < 5 or doc_id == max(held[key(line)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    common, accents = "This line stands in a great many documents", "ÄÖÜ straße, a line with letters beyond ASCII"
    rows = [(k, f"text {k}\n{common if k % 2 else common.upper()}  \n\nown line {k} " + "x" * 40) for k in range(60)]
    rows += [(100 + k, f"\t{accents}\n{accents.lower() if k == 3 else accents}\r\n{common}\n{common}") for k in range(6)]
    rows += [(200 + k, "held by four documents only, so it stays here") for k in range(4)]
    rows += [(300 + k, "é" * 39 + "\n" + "é" * 40) for k in range(5)]
    rows += [(400, None), (401, ""), (402, "\n\n"), (403, common + "\n" + "a very long text\n" * 20_000 + common), (None, common)]
    return rows + [(5, rows[5][1]), (5, "another text of document 5\n" + common), (404, "\n".join([common, "mine", common]))]


@pytest.mark.parametrize("sample", [1, line_dedup.SAMPLE])
def test_repeated_lines(spark, monkeypatch, rows, sample):
    monkeypatch.setattr(line_dedup, "SAMPLE", sample)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, hash string, keep int")
    found = line_dedup.drop_repeated_lines(docs)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(rows)
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def test_a_very_common_line_is_not_streamed(spark, rows):
    lines = checkpointed(line_dedup.long_lines(spark.createDataFrame(rows, "doc_id long, text string"), 40))
    common = line_dedup.very_common(lines).where("holders > 60").collect()
    assert [row["keeper"] for row in common] == [404]
    assert line_dedup.very_common(lines).count() < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_bitmaps_name_runs_of_kept_lines(spark):
    line = "a line of more than forty characters, held by two"
    docs = spark.createDataFrame([(1, f"a\nb\n{line}\nc\n{line}"), (2, line)], "doc_id long, text string")
    (row,) = line_dedup.keep_bitmaps(docs, holders=2).withColumn("keep", F.to_json("keep")).collect()
    assert (row["doc_id"], row["n_dropped"]) == (1, 2)
    assert row["keep"].startswith('[{"start":0,"length":2},{"start":3,"length":1},{"start":5,')
