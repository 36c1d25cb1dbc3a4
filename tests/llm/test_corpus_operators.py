"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, the personal data in them too.
"""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airexposure.llm import (exact_dedup, jaccard_join, license_scan, nearest, packing, personal_data, piece_codec,
                             repeated_passages, toxicity, url_filter)
from airexposure.llm.jobs import tokenizer_file

RANDOM = np.random.default_rng(5)
WORDS = [f"w{k}" for k in range(60)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS, words))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict:
    """Copies, near copies, shared passages, periodic, empty, null and odd texts."""
    base, passage = prose(300), prose(50)
    near = base.split()
    near[150] = "changed"
    out = [base, base, " ".join(near), None, "", " \n\t", "one", "One", "Two words", "a " * 80,
           prose(40) + " " + passage + " " + prose(30), passage + "\n" + prose(20), "é ｆｕｌｌ 🤗\x00 ▁x", "x" * 300, prose(3000)]
    return dict(enumerate(out + [prose(int(n)) for n in RANDOM.integers(1, 90, 60)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns, one of them named like a result."""
    return spark.createDataFrame([(k, text, "x", None) for k, text in texts.items()],
                                 "doc_id long, text string, kept string, n_chars long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def test_pieces_equal_the_library(docs, texts, empty):
    file = tokenizer_file("piece_bpe_32k.model")
    library, found = sentencepiece.SentencePieceProcessor(model_file=file), by_id(piece_codec.encode_and_decode(docs, file))
    for k, text in texts.items():
        ids = library.encode(text or "")
        assert found[k]["n_tokens"] == len(ids)
        assert found[k]["ids_sha256"] == sha(",".join(map(str, ids)))
        assert found[k]["decoded_sha256"] == sha(library.decode(ids))
        assert found[k]["n_corrected"] == 0
    assert piece_codec.encode_and_decode(empty, file).count() == 0


def test_wrong_pieces_fail(monkeypatch):
    codec = piece_codec.MergeCodec(tokenizer_file("piece_bpe_32k.model"))
    monkeypatch.setattr(codec, "merge", lambda words: [(5,) for _ in words])
    with pytest.raises(ValueError, match="weather"):
        codec.encode(["weather"])


def test_shared_parts_are_merged_once(monkeypatch):
    codec, merged = piece_codec.MergeCodec(tokenizer_file("piece_bpe_32k.model")), []
    merge = codec.merge
    monkeypatch.setattr(codec, "merge", lambda parts: merged.extend(parts) or merge(parts))
    texts = ["weather\nstorm rain\nstorm", "", "hail\nstorm rain\nstorm"]  # no piece holds a line break
    assert list(map(list, codec.encode(texts))) == codec.library.encode(texts)
    assert codec.encode([]) == []
    assert merged.count("storm") == 1 and len(merged) == len(set(merged))


@pytest.mark.parametrize("block", [7, exact_dedup.BLOCK])
def test_copies(monkeypatch, docs, texts, empty, block):
    monkeypatch.setattr(exact_dedup, "BLOCK", block)
    groups: dict = {}
    for k, text in texts.items():
        groups.setdefault(text or "", []).append(k)
    found = by_id(exact_dedup.find_copies(docs))
    assert found == {k: {"doc_id": k, "keep_id": max(group), "group_size": len(group), "kept": k == max(group), "text_sha256": sha(text)}
                     for text, group in groups.items() for k in group}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(by_id(kept)) == sorted(map(max, groups.values()))
    assert exact_dedup.find_copies(empty).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, jaccard_join.drop_similar])
def test_rows_that_share_an_id(spark, drop):
    one, two = prose(80), prose(80)
    rows = [(1, one), (1, one), (2, two), (2, "another text"), (3, two), (4, None), (4, None)]
    kept = [tuple(row) for row in drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted((text or "") for _, text in kept) == sorted([one, two, "another text", ""])
    assert {(1, one), (2, "another text"), (4, None)} <= set(kept)


def test_personal_data():
    text = "a.b@mail.example.com 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112 +1 (203) 555-0100."
    plain, disguised = personal_data.find(text)
    assert {kind: [text[a:b] for a, b in spans] for kind, spans in plain.items()} == {
        "email": ["a.b@mail.example.com"], "ip": ["10.0.0.255"], "card": [], "phone": ["+1 (203) 555-0100"]}
    assert not any(disguised.values())
    text = "Write to jo (at) mail (dot) example (dot) com or jo＠mail.example.com, call +one two zero three five five five zero one zero zero"
    plain, disguised = personal_data.find(text)
    assert not any(plain.values())
    assert [text[a:b] for a, b in disguised["email"]] == ["jo (at) mail (dot) example (dot) com", "jo＠mail.example.com"]
    assert [text[a:b] for a, b in disguised["phone"]] == ["+one two zero three five five five zero one zero zero"]
    assert personal_data.mask_text("x a@b.cd y") == "x <EMAIL> y"


@pytest.mark.parametrize("text, kind", [
    ("𝐣𝐨@mail.example.com", "EMAIL"), ("jo﹫mail.example.com", "EMAIL"), ("१०.०.०.१", "IP"), ("10.0.zero.1", "IP"),
    ("one nine two dot one six eight dot one dot one", "IP")])
def test_each_disguise_counts_alone(text, kind):
    assert personal_data.mask_text(f"x {text} y") == f"x <{kind}> y"


@pytest.mark.parametrize("text", ["mаria.lopez@example.com", "ana@mail.exаmple.com"])  # a Cyrillic letter in each
def test_longer_disguised_spans_are_masked_whole(text):
    assert personal_data.mask_text(f"x {text} y") == "x <EMAIL> y"


def test_emails_equal_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(RANDOM.choice(list("ab.@- "), 25))
        assert personal_data.emails(text) == [m.span() for m in pattern.finditer(text)]


def test_personal_data_rows(docs, texts, empty):
    found = by_id(personal_data.find_personal_data(docs))
    assert len(found) == len(texts) and found[3]["spans"] == "" and found[3]["base_sha256"] == sha("")
    assert personal_data.mask_personal_data(docs).where("text is null").count() == 1
    assert personal_data.find_personal_data(empty).count() == 0


def test_licenses(spark):
    mit = open(license_scan.KNOWN_TEXTS, encoding="utf-8").read().split("=== ")[1].split("\n", 1)[1]
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", "\n  ")), (2, mit + " and more"),
            (3, "Text.\n* released under the MIT Licence *\nLicensed under the Apache License, version 2.0"), (4, None)]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.known_licenses(spark)))
    assert [found[k]["license"] for k in (1, 2, 3, 4)] == ["MIT", None, None, None]
    assert found[3]["notices"] == ["Apache-2.0", "MIT"] and found[4]["notices"] == []


def test_ordinary_license_files(spark):
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
             "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    rows = [(name, open(f"{folder}/{file}", encoding="utf-8").read()) for file, name in names.items() if os.path.exists(f"{folder}/{file}")]
    known = open(license_scan.KNOWN_TEXTS, encoding="utf-8").read().split("=== ")
    mit, bsd = (next(part for part in known if part.startswith(name)).split("\n", 1)[1] for name in ("MIT", "BSD-3-Clause"))
    rows += [("MIT", "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit), ("MIT", "The MIT License (MIT)\n\nCopyright Some One\n\n" + mit),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + bsd.replace("the University", "Some One").replace("THE REGENTS", "THE COPYRIGHT HOLDERS"))]
    notices = [("Apache-2.0", '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance'),
               ("GPL-3.0", " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n")]
    texts = [text for _, text in rows + notices]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), license_scan.known_licenses(spark)))
    assert [found[k]["license"] for k in range(len(rows))] == [name for name, _ in rows]
    assert [found[len(rows) + k]["notices"] for k in range(2)] == [[name] for name, _ in notices]


def test_packing(docs, texts, empty):
    file, window = tokenizer_file("byte_bpe_50k.json"), 64
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(docs, file, window=window).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    for k, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for row in sorted(pieces[k], key=lambda row: row["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            assert row["ids_crc32"] == zlib.crc32(ids[at:at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for row in sorted(held, key=lambda row: row["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= window
    assert packing.pack(empty, file).count() == 0


def test_urls(spark, empty):
    urls = ["https://Example.NET/en/1", "http://a.example.net", "http://example.com/de/?x", "http://x.org/fr/1#a", "http://cheappills.example.com/en/",
            "no address", None] + ["http://cheap-pills.example.com/en/"] * 20 + ["http://good-news.example.com/en/"] * 60
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row["page_id"]: row for row in url_filter.judge_urls(pages).collect()}
    assert [(found[k]["host"], found[k]["path"], found[k]["rule"], found[k]["verdict"]) for k in range(7)] == [
        ("example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "", None, "allow"), ("example.com", "/de/", "example.com/de/", "block"),
        ("x.org", "/fr/1", "org/fr/", "allow"), ("cheappills.example.com", "/en/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_joined_host_with_many_pages(spark):
    urls = [f"http://{sub}cheapcasino.example.com/p/{k}" for k in range(3000) for sub in ("", "www.")]
    urls += [f"http://{word}-{k % 7}.site{chr(97 + k)}.org/" for k in range(20) for word in ("cheap", "casino", "news", "garden")] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = pages.select(url_filter.address(F.col("url"))[0].alias("host")).select("host", F.explode(F.split("host", "[^a-z]+")).alias("name")).where("name != ''")
    words = {row["name"]: row["words"] for row in url_filter.split_names(listed).collect()}
    assert words["cheapcasino"] == ["cheap", "casino"] and words["garden"] == ["garden"]
    assert url_filter.judge_urls(pages, []).where("host like '%cheapcasino%' and verdict = 'allow'").count() == 0


def test_rare_words_have_weights(spark):
    # Made-up addresses: 110,000 more frequent words, and a rare one that comes only with an unwanted word.
    letters = "translate(lpad(cast({} as string), 6, '0'), '0123456789', 'qxzjkvwyhg')"
    common = spark.range(110_000).selectExpr(f"concat('http://n.org/', {letters.format('id')}) as url").withColumn("url", F.explode(F.array_repeat("url", 4)))
    rare = spark.createDataFrame([("http://a.org/casino/zebra",), ("http://b.org/casino/zebra",), ("http://c.org/zebra",), ("http://c.org/",)], "url string")
    pages = common.unionByName(rare).withColumn("page_id", F.monotonically_increasing_id())
    score = {row["host"] + row["path"]: row["score"] for row in url_filter.judge_urls(pages, []).where("host = 'c.org'").collect()}
    assert score["c.org/zebra"] > score["c.org/"] + 1


def test_toxicity_learns_unseen_endings():
    endings = ["ing", "ed", "ly", "ous", "ment", "er"]
    texts = [prose(40) + (f" vile{endings[k % 5]} " if k % 2 else " ") + prose(40) for k in range(200)]
    model = toxicity.train(texts, [k % 2 for k in range(200)])
    scores = model.scores([prose(200) + " vileer " + prose(200), prose(400), ""])
    assert scores[0] > 0.5 > 0.3 > scores[1] and 0 <= scores[2] <= 1
    assert toxicity.train(["a"], [0]).scores(["a", ""]).max() < 0.3


def test_nearest_equals_brute_force(spark):
    vectors = RANDOM.normal(size=(400, 16)).astype(np.float32) * RANDOM.uniform(0.5, 2, (400, 1)).astype(np.float32)
    vectors[100:140] = vectors[0]  # equal vectors: ties go to the smaller id
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16)]
    found: dict = {}
    for row in nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = row["vec_id"]
    hits = 0
    for query in range(0, 400, 20):
        scores = np.round(vectors.astype(float) @ vectors[query].astype(float), 12)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(400), -scores))[:5].tolist()
        hits += len({*want} & {*found[query].values()})
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 100


def test_a_query_visits_few_buckets_in_a_large_table():
    tables = nearest.Tables(64, 10**7, 1.0, 1.04)  # the distance of random vectors' neighbours
    places = tables.places(RANDOM.normal(size=(20, 64)), True)
    assert max(len(tables.probes(place)) for row in places for place in row) <= 2 * nearest.PROBES
    assert nearest.Tables(64, 10**7, 1.0, 0.1).directions.shape[1] > tables.directions.shape[1]


@pytest.mark.parametrize("count, longest", [(15, 1), (6000, 1000)])
def test_nearest_finds_enough(spark, count, longest):
    vectors = RANDOM.normal(size=(count, 8))
    vectors[7] *= longest
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    found: dict = {}
    for row in nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % (count // 15) == 0).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    assert len(found) == 15 and {len(ids) for ids in found.values()} == {min(20, count - 1)}


@pytest.mark.parametrize("block", [3, jaccard_join.BLOCK])
def test_similar(monkeypatch, docs, texts, empty, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(jaccard_join.find_similar(docs))
    assert found == {k: {"doc_id": k, "n_shingles": len(sets[k]), "component_id": component[k]} for k in sets}
    assert sorted(by_id(jaccard_join.drop_similar(docs))) == sorted({*component.values()})
    assert jaccard_join.find_similar(empty).count() == 0


def test_repeats(docs, texts, empty):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text in texts.items()}
    count = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = by_id(repeated_passages.remove_repeats(docs))
    for k, own in words.items():
        gone = {i + j for i in range(len(own) - 34) if count[tuple(own[i:i + 35])] > 1 for j in range(35)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        assert found[k] == {"doc_id": k, "n_words": len(own), "n_removed": len(gone), "kept_sha256": sha(kept)}
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_branches_part_paths():
    parts = [{"at": 2, "again": 0b111, "from_one": 0b110, "to_one": 0b111}, {"at": 5, "again": 0b11, "from_one": 0b01, "to_one": 0b11}]
    first, last = repeated_passages.paths(9, parts)
    assert list(zip(first.tolist(), last.tolist())) == [(2, 5), (6, 6)]
    assert repeated_passages.paths(4, parts)[1].tolist() == [3]  # a text shorter than its stretches


def test_only_equal_words_are_removed(spark):
    """Hashes are made to match here where the words differ: in texts 1 and 2, but not in 3 and 4."""
    passage = prose(40)
    texts = {1: prose(40), 2: prose(40), 3: passage, 4: "more " + passage}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    parts = spark.createDataFrame([(k, [(int(k == 4), 63, 62, 31)]) for k in texts],
                                  "doc_id long, parts array<struct<at: int, again: int, from_one: int, to_one: int>>")
    found = by_id(repeated_passages.cut_equal(docs, parts))
    assert {k: row["n_removed"] for k, row in found.items()} == {1: 0, 2: 0, 3: 40, 4: 40}
    assert found[1]["cut_sha256"] == sha(texts[1]) and found[4]["cut_sha256"] == sha("more")
