"""Deciding which web pages to keep from their URLs alone.

Rules on host and path decide first.  For all other URLs, names written together ("cheappills") are
split into words: a unigram model, counted over all sites, gives the likeliest split by the Viterbi
algorithm.  A multinomial naive Bayes over the words of host and path then decides.  It is trained on
all URLs, taking those with a word of a short list as unwanted, and so learns the words that come
with them.  The counts of all names and words stay in tables, so rare words have their weight too.
"""

from __future__ import annotations

from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import checkpointed

# (verdict, host, path): a rule holds for its host and subdomains, where the path starts with its path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
# Words of hosts and paths that mark unwanted pages to learn from.
UNWANTED = ["adult", "ads", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "spam", "viagra", "xxx"]
LONGEST_WORD = 24


def address(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host and path, as (rule, verdict); null if none does."""
    found = []
    for verdict, host, path in sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found.append(F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest split of a name into words, by the number of sites that have each.

    One site is the name's own and doesn't count for the name as a whole, else each name would be a word.
    """
    def cost(word: str) -> float:
        count = counts.get(word, 0) - (word == name)
        return log(total / count) if count > 0 else log(total) + 2.5 * len(word)  # unknown: more with each letter

    best, last = [0.0], [0]
    for end in range(1, len(name) + 1):
        least, start = min((best[start] + cost(name[start:end]), start) for start in range(max(0, end - LONGEST_WORD), end))
        best.append(least)
        last.append(start)
    parts, end = [], len(name)
    while end:
        parts.append(name[last[end]:end])
        end = last[end]
    if len(parts) == 1:
        return parts
    return [word for part in reversed(parts) for word in split(part, counts, total)]  # a part may be a joined name itself


def split_names(listed: DataFrame) -> DataFrame:
    """(name, words) of the different names in ``listed`` (host, name)."""
    # Subdomains of a site named so are one site; a top-level domain is on as many sites as it has hosts.
    at = F.instr("host", F.col("name"))
    own = (at > 0) & ~F.endswith("host", F.concat(F.lit("."), "name"))
    site = F.when(own, F.expr("substring(host, instr(host, name))")).otherwise(F.col("host"))
    counts = checkpointed(listed.select("name", site.alias("site")).distinct().groupBy("name").agg(F.count("*").alias("sites")))
    total = (counts.agg(F.sum("sites")).first()[0] or 0) + 1
    parts = F.expr(f"""array_distinct(flatten(transform(sequence(1, length(name) - 1), i ->
        transform(sequence(2, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n)))))""")
    held = (counts.where("length(name) > 1").select("name", F.explode(parts).alias("part"))
            .join(counts.select(F.col("name").alias("part"), "sites"), "part")
            .groupBy("name").agg(F.collect_list("part").alias("parts"), F.collect_list("sites").alias("sites")))

    @F.pandas_udf("array<string>")
    def words(name: pd.Series, parts: pd.Series, sites: pd.Series) -> pd.Series:
        return pd.Series([split(n, {} if p is None else dict(zip(p, c)), total) for n, p, c in zip(name, parts, sites)])

    return counts.select("name").join(held, "name", "left").select("name", words("name", "parts", "sites").alias("words"))


def address_scores(pages: DataFrame) -> DataFrame:
    """(host, path, score) of the different addresses of ``pages``, by a naive Bayes trained on all pages."""
    addresses = checkpointed(pages.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("address", F.monotonically_increasing_id()))
    names = F.filter(F.split(F.lower(F.concat_ws(" ", "host", "path")), r"[^\p{L}]+"), lambda name: name != "")
    listed = addresses.select("address", "host", "n", F.explode(names).alias("name"))
    words = checkpointed(split_names(listed))

    unwanted = words.where(F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))).select("name")
    bad = checkpointed(listed.join(unwanted, "name", "left_semi").select("address").distinct().withColumn("bad", F.lit(1)))
    flagged = listed.join(bad, "address", "left").select("name", "n", (F.col("n") * F.coalesce("bad", F.lit(0))).alias("bad"))
    by_name = flagged.groupBy("name").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    counts = checkpointed(by_name.join(words, "name").select(F.explode("words").alias("word"), "n", "bad")
                          .groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    size, n_words, bad_words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    n_pages = addresses.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_bad = addresses.join(bad, "address", "left_semi").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    weight = F.log((F.col("bad") + 1) / (bad_words + size + 1)) - F.log((F.col("n") - F.col("bad") + 1) / (n_words - bad_words + size + 1))
    weights = checkpointed(words.select("name", F.explode("words").alias("word")).join(counts.select("word", weight.alias("weight")), "word")
                           .groupBy("name").agg(F.sum("weight").alias("weight")))
    sums = listed.select("address", "name").join(weights, "name").groupBy("address").agg(F.sum("weight").alias("weight"))
    prior = log((n_bad + 1) / (n_pages - n_bad + 1))
    # Rounded, as the order of summing varies.
    score = F.round(F.lit(prior) + F.coalesce("weight", F.lit(0.0)), 9)
    return checkpointed(addresses.join(sums, "address", "left").select("host", "path", score.alias("score")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict on every page.

    Returns page_id, host, path, rule (the rule that decided, else null), verdict (allow or block)
    and score (above 0: likelier unwanted), one row for each row of ``pages``.  A null URL and one
    without ``://`` have an empty host and path; they are judged by how common unwanted pages are.
    """
    host, path = address(F.col("url"))
    found = (pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"))
             .select("page_id", host.alias("host"), path.alias("path")))
    judged = found.join(address_scores(found), ["host", "path"]).withColumn("found", fitting_rule(rules))
    by_score = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_score).alias("verdict"), "score")
