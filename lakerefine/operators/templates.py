"""Error messages that differ only in ids, numbers or names, brought back to their template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.operators.incidents import failures
from lakerefine.operators.linking import splittable
from lakerefine.session import checkpoint_root

ANY = "*"
LEAST_VARIANTS = 10


def _varying_places(sequences: DataFrame, least: int) -> DataFrame:
    """``words, places``: where at least ``least`` sequences differ in that one place only.

    Sequences meet by the hash of what is left without the place, and are only counted there, so a
    message with a million variants is no large group.
    """
    rest = F.transform("words", lambda w, i: F.when(i == F.col("place"), "").otherwise(w))
    places = (sequences.where(F.size("words") > 1).select("words", F.posexplode("words").alias("place", "word"))
              .where(~F.col("word").contains("Error"))
              .select("words", "place", F.struct("place", F.xxhash64(F.lit(1), rest).alias("a"),
                                                 F.xxhash64(F.lit(2), rest).alias("b")).alias("rest")))
    varying = places.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("rest")
    return places.join(splittable(varying), "rest").groupBy("words").agg(F.collect_list("place").alias("places"))


def find_templates(sequences: DataFrame, least: int = LEAST_VARIANTS) -> DataFrame:
    """``words, template`` (arrays) for each of the distinct ``words``.

    In every round the places where many sequences vary become ``*``, judged on the sequences
    that the round starts with. Sequences that become equal go on as one, so rounds get smaller.
    """
    checkpoint_root(sequences.sparkSession)
    found = sequences.select("words", F.col("words").alias("template")).checkpoint(eager=True)
    while True:
        varying = _varying_places(found.select(F.col("template").alias("words")).distinct(), least).checkpoint(eager=True)
        if varying.isEmpty():
            return found
        starred = F.transform("now", lambda w, i: F.when(F.array_contains("places", i), ANY).otherwise(w))
        now = varying.select(F.col("words").alias("now"), "places").select(F.col("now").alias("template"), starred.alias("next"))
        found = (found.join(splittable(now), "template", "left")
                 .select("words", F.coalesce("next", "template").alias("template")).checkpoint(eager=True))


def error_templates(runs: DataFrame, activities: DataFrame, least: int = LEAST_VARIANTS) -> DataFrame:
    """Failures of both logs per template of their message, with counts and first and last time.

    Words with a digit always count as variable. Others do where at least ``least`` messages differ
    in nothing else; names of error types never do. Messages without a word are left out.
    """
    checkpoint_root(runs.sparkSession)
    words = F.filter(F.split("message", r"(?U)\s+"), lambda w: w != "")
    masked = F.transform(words, lambda w: F.when(w.rlike(r"\p{Nd}"), ANY).otherwise(w))
    messages = (failures(runs, activities).where("message is not null").withColumn("words", masked)
                .where(F.size("words") > 0).groupBy("words", "message", "pipeline_name")
                .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
                .checkpoint(eager=True))
    templates = find_templates(messages.select("words").distinct(), least)
    return (messages.join(splittable(templates), "words").groupBy(F.array_join("template", " ").alias("template"))
            .agg(F.sum("n").alias("failure_count"), F.countDistinct("message").alias("message_count"),
                 F.countDistinct("pipeline_name").alias("pipeline_count"), F.min("first").alias("first_seen"),
                 F.max("last").alias("last_seen")))
