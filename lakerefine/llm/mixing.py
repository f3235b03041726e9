"""Mixing sources to target weights.

Each document gets a random key from the hash of its id. Within a source the
documents are laid out by that key, their sizes are summed along the layout, and
the source is cut where the running sum reaches its budget. A budget above the
source's size goes through the source again (an epoch), at most
``MAX_EPOCHS`` times; what the cap frees goes to the other sources by weight.

The running sums are distributed. The key space is split into ranges of which
one small table holds the totals; hash keys are uniform, so a source that holds most
documents is spread over all of its ranges. Only the range in which a budget ends is
sorted and summed row by row. That gives every source the key at which its budget ends, and
each document is then judged where it lies: no text is ever sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm.columns import neutral_names
from lakerefine.operators.ordering import join_null_safe
from lakerefine.session import checkpoint_root

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
_RANGE_BITS = 16
_MAX_BROADCAST_BYTES = 64 << 20
_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, _SPACE))).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code point order, null last, take the weights in turn. All share
    ``total_share`` of all sizes by weight, but none gets more than
    ``max_epochs`` times its size. In order of size per unit of weight, capped
    sources come first; the first source whose share of the rest fits under its
    cap sets the level that it and all later ones get per unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cap = F.col("source_size") * float(max_epochs)
    weighed = (sizes.withColumn("place", place)
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights)))
               .withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight")))
    every = Window.partitionBy()
    order = Window.orderBy("ratio", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * total_share - capped) / left
    return (weighed.withColumn("level", level).withColumn("at", F.row_number().over(order))
            .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("ratio"), F.col("level")),
                                          F.when(F.col("level") <= F.col("ratio"), F.col("at"))).over(every))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")).alias("target")))


def _cuts(sizes: DataFrame, **shares) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, last, within, part``.

    A source is taken whole ``epochs`` times, and once more up to the key ``last``. Of the
    documents with that key the budget covers ``part`` of their size ``within``.
    ``sizes``: one row per document with ``source``, ``key`` and ``size``.
    """
    at = F.shiftright("key", 63 - _RANGE_BITS).alias("range")
    ranges = sizes.groupBy("source", at).agg(F.sum("size").alias("size")).checkpoint(eager=True)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    budgets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")).checkpoint(eager=True))

    def before(order: str) -> Column:
        earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(earlier), F.lit(0))

    cut = (join_null_safe(ranges.withColumn("before", before("range")), budgets, ["source"])
           .where(F.col("before") <= F.col("rest")).groupBy("source")
           .agg(F.max(F.struct("range", "before", "rest")).alias("cut")))
    inside = join_null_safe(sizes.withColumn("range", at), cut, ["source"]).where("range = cut.range")
    last = (inside.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("cut").alias("cut"))
            .withColumn("part", F.col("cut.rest") - F.col("cut.before") - before("key")).where("part >= 0")
            .groupBy("source").agg(F.max(F.struct("key", "size", "part")).alias("end")))
    return join_null_safe(budgets.drop("rest"), last, ["source"], "left").select(
        "source", "source_size", "target", "epochs", F.col("end.key").alias("last"),
        F.col("end.size").alias("within"), F.least("end.part", "end.size").alias("part")).checkpoint(eager=True)


def _with_cuts(docs: DataFrame, size: str, id_col: str, source_col: str, seed: int, **shares) -> DataFrame:
    """``docs`` plus ``key`` and the columns of its source's row in ``_cuts``."""
    checkpoint_root(docs.sparkSession)
    keyed = docs.withColumn("key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(size)), 1))
    cuts = _cuts(keyed.select(F.col(source_col).alias("source"), "key", F.col(size).alias("size")), **shares)
    weight = cuts.agg(F.sum(F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0)) + 100)).first()[0]
    cuts = cuts.withColumnRenamed("source", source_col)
    return join_null_safe(keyed, F.broadcast(cuts) if (weight or 0) <= _MAX_BROADCAST_BYTES else cuts, [source_col])


def mix_sources(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 17, **shares) -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` and ``taken``; columns with these names are replaced.

    ``taken`` is what the mix takes of a document, repeats counted: whole epochs,
    and in the last one the words up to the budget, so a source's taken words
    equal its target rounded down. Every row keeps its columns; rows that repeat both id
    and size are taken alike. Documents of size 0 are taken 0 times. An empty table
    gives an empty result.
    """
    plain, names = neutral_names(docs)
    size = F.col(names[size_col])
    again = (F.when(F.col("key") < F.col("last"), size)
             .when((F.col("key") == F.col("last")) & (size > 0), F.floor(F.col("part") * size / F.col("within")))
             .otherwise(0))
    added = {"source_size": F.col("source_size"), "target": F.col("target"),
             "taken": (F.col("epochs") * size + again).cast("long")}
    return _with_cuts(plain, names[size_col], names[id_col], names[source_col], seed, **shares).select(
        *[F.col(new).alias(old) for old, new in names.items() if old not in added],
        *[value.alias(name) for name, value in added.items()])


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
                    seed: int = 17, **shares) -> DataFrame:
    """The mix itself: each document, whole, as often as it is taken; columns unchanged.

    The document in which a source's budget ends is taken once more if at least half of it fits, so
    a source misses its target by half a document at most. Texts without words are not taken.
    """
    plain, names = neutral_names(docs)
    sized = plain.withColumn("size", word_count(F.col(names[text_col])))
    again = (F.col("key") < F.col("last")) | (
        (F.col("key") == F.col("last")) & (F.col("part") > 0) & (2 * F.col("part") >= F.col("within")))
    copies = F.when(F.col("size") > 0, F.col("epochs") + again.cast("int")).otherwise(0).cast("int")
    return (_with_cuts(sized, "size", names[id_col], names[source_col], seed, **shares)
            .withColumn("copies", copies).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(new).alias(old) for old, new in names.items()]))
