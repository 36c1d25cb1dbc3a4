"""The chain from raw documents to packed sequences, the classifier's held-out labels, and clashing column names."""

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airexposure.llm import exact_dedup, jaccard_join, toxicity
from airexposure.llm.frames import read_table

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_each_stage_acts_on_what_the_one_before_kept(spark, odd, scratch):
    docs, kept = read_table(spark, odd, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd).write.parquet(f"{scratch}/{name}")
        after = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert after.columns == docs.columns
        kept[name], docs = after.collect(), after
    texts = {name: [row["text"] or "" for row in rows] for name, rows in kept.items() if name != "packing"}
    ids = {name: {row["doc_id"] for row in rows} for name, rows in kept.items()}
    assert set(texts["exact copies"]) == set(texts["toxicity"])
    assert len(set(texts["exact copies"])) == len(texts["exact copies"]) < len(texts["toxicity"])
    sets = [found for found in map(shingles, texts["near copies"]) if found]
    assert 0 < len(texts["near copies"]) < len(texts["exact copies"])
    assert not any(100 * len(a & b) >= 75 * len(a | b) for k, a in enumerate(sets) for b in sets[:k])
    assert any(re.search(EMAIL, text) for text in texts["near copies"])
    assert not any(re.search(EMAIL, text) for text in texts["personal data"])
    assert ids["near copies"] == ids["personal data"] == ids["packing"]
    whole = corpus_pipeline.run(spark, odd)
    assert whole.columns == docs.columns and whole.select("doc_id").distinct().count() == len(ids["packing"])


def test_held_out_labels_are_not_learnt_but_predicted(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = toxicity.fit(docs, labels)
    hidden = labels.withColumn("toxic", F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert (toxicity.fit(docs, hidden).of_ngram == model.of_ngram).all()
    scored = toxicity.score_toxicity(docs, model).where("held_out").join(labels.where("toxic is not null"), "doc_id").collect()
    toxic = [row["score"] for row in scored if row["toxic"] == 1]
    clean = [row["score"] for row in scored if row["toxic"] == 0]
    assert toxic and clean
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert above > 0.9


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, jaccard_join.drop_similar])
@pytest.mark.parametrize("ids", [(1, 2, 3), (1, 1, 3)])
def test_dropping_keeps_columns_of_any_name(spark, drop, ids):
    names = ["_at", "_bucket", "_map", "_likely", "_text", "_Gone", "_gone_text", "_own_id"]
    text = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(k, t, *names) for k, t in zip(ids, (text, text, "other"))], ["doc_id", "text", *names])
    found = drop(docs)
    assert found.columns == docs.columns
    assert sorted(row["text"] for row in found.collect()) == ["other", text]
    assert all(tuple(row)[2:] == tuple(names) for row in found.collect())
