"""Benchmark decontamination: find test passages in training documents.

Benchmark items are normalised to words and cut into windows (13 words, or the
whole item when it has fewer). Their hash set goes out to the tasks as one constant;
documents are scanned against it in place, so no document text is ever shuffled and a
passage copied into a third of all documents costs no more than any other.

The scan has two steps. A window of L words always covers an aligned run of
(L+1)/2 words that starts at a multiple of that length, so looking up every
such aligned run, one seventh of all positions, finds every document that may
hold a window. Only those documents are then compared window by window, on the
words themselves.

A benchmark is small next to a corpus. One with more than ``MAX_WINDOWS`` windows
is dealt into parts of about that size at most. The documents are scanned against one
part after the other, so tasks hold one part at a time, and the passages found are
put together before they are counted.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.columns import neutral_names
from lakerefine.llm.lookup import constant_table, evaluated_once, held_at, slots_for
from lakerefine.session import remove_scratch, scratch_path

WINDOW_WORDS = 13
MAX_WINDOWS = 200_000
_SECTION = 1000  # windows of a long item that stay together when a benchmark is dealt into parts
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and lower-case letters


def _words(lowered: Column) -> Column:
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _BREAKS), lambda w: w != "")


def _merged_case(text: Column) -> Column:
    """Lower case, the same for a word alone and within a text: a sigma's form depends on what follows."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _exact_words(text: Column) -> Column:
    """Words after lower-casing A-Z and nothing else."""
    return _words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _starts(words: Column, length: int, step: int = 1) -> Column:
    """Positions (from 0) of the runs of ``length`` words that start ``step`` apart."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def _run(words: Column, start: Column, length: int) -> list[Column]:
    """The words of one run. Single elements are read in place; ``slice`` would
    copy the whole document's array for every run."""
    return [F.get(words, start + k) for k in range(length)]


def _parts(items: DataFrame, window_words: int) -> tuple[list[DataFrame], int]:
    """The items, in parts of about ``MAX_WINDOWS`` windows at most, and about how many windows a part has.

    Every window lies in one of the parts.
    """
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    count = items.agg(F.sum(last + 1)).first()[0] or 0
    if count <= MAX_WINDOWS:
        return [items], count
    sections = items.select("item", F.explode(F.transform(
        F.sequence(F.lit(0), last, F.lit(_SECTION)),
        lambda i: F.slice("words", i + 1, F.lit(_SECTION + window_words - 1)))).alias("words"))
    n = 1 + count * 5 // (MAX_WINDOWS * 4)  # hashes fill parts unevenly
    return [sections.where(F.pmod(F.xxhash64("words"), F.lit(n)) == k) for k in range(n)], MAX_WINDOWS


def _locate(docs: DataFrame, items: DataFrame, text_col: str, window_words: int, slots: int) -> DataFrame:
    """``docs`` plus ``_n``, the number of words, and ``_hits``, the places of the items' windows in order."""
    lengths = [r["n"] for r in items.select(
        F.least(F.size("words"), F.lit(window_words)).alias("n")).distinct().collect()]
    windows = grams = None
    for n in lengths:
        full = n == window_words
        of_length = items.where(F.size("words") >= n if full else F.size("words") == n)
        texts = of_length.select("item", F.explode(F.transform(
            _starts(F.col("words"), n), lambda i: F.concat_ws(" ", *_run(F.col("words"), i, n)))).alias("window"))
        run = (n + 1) // 2
        hashes = of_length.select(F.transform("words", _merged_case).alias("words")).select(F.explode(F.transform(
            _starts(F.col("words"), run), lambda i: F.xxhash64(*_run(F.col("words"), i, run)))).alias("h"))
        windows = texts if windows is None else windows.union(texts)
        grams = hashes if grams is None else grams.union(hashes)
    if windows is None:  # nothing to look for
        windows, grams = items.select("item", F.lit("").alias("window")), items.select(F.lit(0).cast("long").alias("h"))
    windows = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    known_runs = constant_table(grams.distinct(), "h", "h", slots)
    known_windows = constant_table(
        windows.select("window", F.struct(F.col("window").alias("words"), "items").alias("entry")),
        "window", "entry", slots)

    def may_hold(words: Column) -> Column:
        def any_known(run: int) -> Column:
            return F.exists(_starts(words, run, run), lambda i: evaluated_once(
                F.xxhash64(*_run(words, i, run)),
                lambda h: F.array_contains(held_at(known_runs, h, slots), h)))

        found = F.lit(False)
        for run in {(n + 1) // 2 for n in lengths}:
            found = found | any_known(run)
        return found

    # Full lower-casing is fast and only ever merges words, so it misses nothing.
    scanned = docs.select(*docs.columns, evaluated_once(
        _words(_merged_case(F.col(text_col))),
        lambda w: F.struct(F.size(w).alias("n_words"), may_hold(w).alias("suspect"))).alias("_scan"))

    nothing = F.array().cast("array<struct<start:int,end:int,items:array<string>>>")

    def occurrences(words: Column) -> Column:
        def of_length(n: int) -> Column:
            return F.filter(F.transform(_starts(words, n), lambda i: evaluated_once(
                F.concat_ws(" ", *_run(words, i, n)),
                lambda w: F.struct(i.alias("start"), (i + n).alias("end"), F.get(F.filter(
                    held_at(known_windows, w, slots),
                    lambda e: e["words"] == w), F.lit(0))["items"].alias("items")))),
                lambda o: o["items"].isNotNull())

        return F.array_sort(F.concat(nothing, *[of_length(n) for n in lengths]))

    return scanned.select(
        *docs.columns, F.col("_scan.n_words").alias("_n"),
        F.when(F.col("_scan.suspect"), evaluated_once(_exact_words(F.col(text_col)), occurrences))
        .otherwise(nothing).alias("_hits"))


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` plus a struct column ``found``; a column of that name is replaced.

    Its fields: ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window, each counted once) and ``items`` (ids, as sorted text, of
    the benchmark items with an occurring window). Every input row gives one
    output row with its columns unchanged, repeated and null ids included. Null
    and wordless texts have no words and no hits; items without words have no
    window; an item without an id marks words but is not listed.
    """
    plain, names = neutral_names(docs)
    found = _found(plain, names[text_col], benchmark, item_id_col, item_text_col, window_words)
    return found.select(*[F.col(new).alias(old) for old, new in names.items() if old != "found"], "found")


def _found(docs: DataFrame, text_col: str, benchmark: DataFrame, item_id_col: str = "item_id",
           item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"),
                             _exact_words(F.col(item_text_col)).alias("words")).where("size(words) > 0")
    parts, windows = _parts(items, window_words)
    spark, slots, path = docs.sparkSession, slots_for(windows), None
    located = _locate(docs, parts[0], text_col, window_words, slots)
    for part in parts[1:]:
        before, path = path, scratch_path(spark, "passages")
        located.write.parquet(path)
        if before:
            remove_scratch(spark, before)
        earlier = spark.read.parquet(path).drop("_n").withColumnRenamed("_hits", "_earlier")
        located = _locate(earlier, part, text_col, window_words, slots).select(
            *docs.columns, "_n", F.array_sort(F.concat("_earlier", "_hits")).alias("_hits"))
    covered = F.aggregate(
        "_hits", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words")),
        lambda a, o: F.struct(F.greatest(a["upto"], o["end"]).alias("upto"),
                              (a["words"] + F.greatest(F.lit(0), o["end"] - F.greatest(o["start"], a["upto"])))
                              .alias("words")))["words"]
    return located.select(*docs.columns, F.struct(
        F.col("_n").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.transform("_hits", lambda o: o["items"])))).alias("items"))
        .alias("found"))


def is_contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    plain, names = neutral_names(docs)
    return (_found(plain, names[text_col], benchmark).where(~is_contaminated(F.col("found"))).drop("found")
            .toDF(*docs.columns))
