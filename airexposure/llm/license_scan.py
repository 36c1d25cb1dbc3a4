"""Recognising licence texts by the digest of their canonical form, and licence notices inside texts.

Two copies of a licence differ in case, punctuation, line breaks, spelling, the copyright line and the
names of its holders.  The canonical form drops those differences, and its digest is looked up among
those of known texts.  Notices are looked for in the canonical form too, so comment marks and line
breaks inside them don't matter.  The known table is small and fixed, so it is joined where the texts
are read, and no text is shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.llm.frames import with_text

KNOWN_TEXTS = os.path.join(os.path.dirname(__file__), "licenses.txt")

# Spellings that mean the same, after lower-casing: what to replace, and by what.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("organisation", "organization"), ("favour", "favor"), ("merchantibility", "merchantability"),
             ("http ", "https "), ("per cent", "percent"), ("copyright holder ", "copyright owner ")]
# Names of holders inside a text, and addresses that have changed between copies of one licence.
NAMES = [(r"neither the names? of .{1,150}? may be used", "neither the name of the owner may be used"),
         (r"provided by .{1,150}? as is", "provided by the owner as is"),
         (r"in no event shall .{1,150}? be liable", "in no event shall the owner be liable"),
         (r" (?:51 franklin st(?:reet)?|59 temple place|675 mass ave)[a-z0-9 ]{1,40}? 02[0-9]{3}(?: [0-9]{4})?(?: usa)?\b", "")]
END = "END OF TERMS AND CONDITIONS"  # what follows it in a licence is advice, often left out


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, words parted by one space, one spelling, no holders' names."""
    out = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\b[^\n]*(?:\(c\)|©|[0-9]{4}|[\[{<]y)|(?-i:Copyright (?!Licen[sc]e|Holder|Owner|Law|Notice|Act)[A-Z])|©|\(c\))[^\n]*$|^[^\p{L}\p{N}\n]*all rights reserved\W*$", " ")
    out = F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    for names, usual in NAMES:
        out = F.regexp_replace(out, names, usual)
    return F.trim(out)


def known_licenses(spark: SparkSession, file: str = KNOWN_TEXTS) -> DataFrame:
    """(license, digest, notice) of the known texts; notice is the canonical text of a notice, else null.

    The file holds texts parted by lines of the form ``=== name | title | title``, with the titles that
    may stand before the text, and notices parted by ``=== notice name``.  A name may have several texts.
    """
    with open(file, encoding="utf-8") as f:
        parts = [part.split("\n", 1) for part in f.read().split("=== ")[1:]]
    rows = []
    for head, text in parts:
        name, *titles = head.split(" | ")
        is_notice = name.startswith("notice ")
        endings = {text, text.split(END)[0], text.split(END)[0] + END} if END in text else {text}
        rows += [(name.removeprefix("notice "), f"{title}\n\n{body}", is_notice) for title in ("", *titles) for body in sorted(endings)]
    known = spark.createDataFrame(rows, "license string, text string, is_notice boolean").withColumn("text", canonical(F.col("text")))
    return known.select("license", F.sha2("text", 256).alias("digest"), F.when(F.col("is_notice"), F.col("text")).alias("notice")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of every document.

    Returns doc_id, digest (of the canonical whole text), license (the known text that the document
    is, or null) and notices (licences that notices in it state, sorted; empty if none), one row for
    each row of ``docs``.  A null text counts as empty and is no licence.  ``known`` is the fixed
    table of licence texts; it is sent to every executor.
    """
    table = F.broadcast(known.groupBy("digest").agg(F.min("license").alias("license")))
    stated = known.where("notice is not null").agg(F.collect_set(F.struct("license", "notice")).alias("stated"))
    texts = with_text(docs).select("doc_id", canonical(F.col("text")).alias("text")).crossJoin(F.broadcast(stated))
    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    found = F.filter("stated", lambda one: F.contains(padded, F.concat(F.lit(" "), one["notice"], F.lit(" "))))
    notices = F.when(F.col("text").rlike("licens|public domain"), F.array_sort(F.array_distinct(F.transform(found, lambda one: one["license"]))))
    return (texts.select("doc_id", F.sha2("text", 256).alias("digest"), F.coalesce(notices, F.array().cast("array<string>")).alias("notices"))
            .join(table, "digest", "left").select("doc_id", "digest", "license", "notices"))
