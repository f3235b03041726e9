"""URL filters: address rules found through their rarest word.

A rule names a host and a path; it fits that host and all its subdomains where
the path starts with the rule's. Each rule is a regular expression, indexed by
the one of its literal words that is rarest in the addresses to be judged. The
words of an address fetch the few rules that can fit, and only their expressions
run; the longest fitting rule decides.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.lookup import constant_table, evaluated_once, held_at

MAX_RULES = 200_000
_BREAKS = r"[^\p{L}\p{N}]+"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _words(address: Column) -> Column:
    """Distinct words of an address; the empty word belongs to all."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(address, _BREAKS)))


def _pattern(host: str, path: str) -> str:
    """Regular expression of a rule for a host followed by its path; no host stands for any."""
    text = re.sub(r"([^\w/])", r"\\\1", host + path)
    return (r"\A(?:[^/]*\.)?" if host else r"\A[^/]*") + text + (r"(?:/|\z)" if host and not path else "")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are ``(verdict, host, path)``; an empty host or path fits all. ``rule`` is the host and path of the
    longest rule that fits, else null, and the verdict is then ``default``. Equally
    long rules are decided by text order. Urls that are null or hold no ``://``
    have an empty host and path, which no rule with a host fits. Rows are judged
    one by one, so repeated rows stay.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be sent out with the tasks")
    spark = pages.sparkSession
    listed = spark.createDataFrame(
        [(host + path, _pattern(host, path), verdict) for verdict, host, path in rules],
        "rule string, pattern string, verdict string")
    # The last word of a rule may be cut short, so only words with an end can index it.
    whole = F.regexp_replace("rule", r"[\p{L}\p{N}]+\z", "")
    by_word = listed.withColumn("word", F.explode(_words(whole)))
    located = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    address = F.concat("host", "path")
    seen = (located.select(F.explode(_words(address)).alias("word"))
            .join(F.broadcast(by_word.select("word").distinct()), "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # The empty word stands in every address and indexes only rules without another.
    rarity = F.struct(F.col("word") == "", F.coalesce("n", F.lit(0)), F.col("word"))
    index = (by_word.join(F.broadcast(seen), "word", "left")
             .groupBy("rule", "pattern", "verdict").agg(F.min_by("word", rarity).alias("word"))
             .select("word", F.struct("word", "rule", "pattern", "verdict").alias("entry")))
    table = constant_table(index, "word", "entry")

    def best(full: Column) -> Column:
        fetched = F.flatten(F.transform(_words(full), lambda w: F.filter(
            held_at(table, w), lambda r: r["word"] == w)))
        fitting = F.filter(fetched, lambda r: F.rlike(full, r["pattern"]))
        return F.array_max(F.transform(fitting, lambda r: F.struct(
            F.length(r["rule"]).alias("length"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))

    return (located.withColumn("_best", evaluated_once(address, best))
            .withColumns({"rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best"))
