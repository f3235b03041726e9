"""Hard negatives: rows of another label that score close to an anchor's positives.

Candidates lie along a Hilbert curve, which keeps near vectors together, and are cut
into blocks that are written as Parquet with a zone map each: the least and greatest value in
every dimension. Interval arithmetic on a zone map bounds the score that any vector of
the block can have with an anchor. An anchor asks for the best rows within a window of
scores, and reads only blocks whose bounds reach into it.

The most promising blocks are read first. The scores found there narrow the windows, so
that fewer of the other blocks are left to read. No row that belongs to the result is missed:
a block is only skipped when its bounds prove that it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm import vectors as vx
from lakerefine.operators.linking import splittable
from lakerefine.operators.ordering import number_rows
from lakerefine.session import checkpoint_root, scratch_path

SCALE = 256
BLOCK_ROWS = 1000
_CURVE_BITS = 4
_FIRST_BLOCKS = 4    # blocks read first for every group of anchors
_ZONES_TOGETHER = 1000


def hilbert_keys(points: np.ndarray, bits: int = _CURVE_BITS) -> list[bytes]:
    """Place of each point on the Hilbert curve, as bytes that sort like it.

    ``points``: whole numbers below ``2 ** bits``, one point a line. The coordinates are
    turned into the curve's own, one bit level after the other, for all points at once.
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    levels = np.stack([axes >> level & 1 for level in range(bits - 1, -1, -1)])  # level, axis, point
    return [row.tobytes() for row in np.packbits(levels.reshape(-1, axes.shape[1]).T.astype(np.uint8), axis=1)]


def _curve_place(low: float, high: float) -> Column:
    """Hilbert key of a vector whose components lie between two values."""
    cells = 1 << _CURVE_BITS

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        keys = pd.Series([b""] * len(vectors), dtype=object)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            points = np.stack(vectors.iloc[at].to_list())
            keys.iloc[at] = hilbert_keys(np.clip((points - low) / (high - low or 1) * cells, 0, cells - 1).astype(int))
        return keys

    return place("vector")


def _with_zones(blocks: DataFrame) -> DataFrame:
    """Adds ``low`` and ``high``, the least and greatest value in every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [vx.matrix(v, len(k)) for v, k in zip(batch["values"], batch["key"])]
            for name, edge in (("low", np.min), ("high", np.max)):
                batch = batch.append_column(name, pa.array([edge(m, axis=0) for m in held], pa.list_(pa.float64())))
            yield batch

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)
    return blocks.mapInArrow(add, f"{fields}, low array<double>, high array<double>")


def _windows(lists: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """Line of the anchor, mark, least and greatest score of all windows of a group."""
    counts = lists.values.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.values.flatten()
    return (np.repeat(np.arange(len(counts)), counts),
            *(flat.field(i).to_numpy(zero_copy_only=False) for i in range(3)))


def _worth_reading(groups: DataFrame, zones: DataFrame, same_label: bool) -> DataFrame:
    """``group, block, promise``: blocks that may hold a row for some window of the group."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, label, length, values, windows, block, labels, lows, highs in zip(*batch.columns):
                anchors = vx.matrix(values, len(windows))
                line, _, least, greatest = _windows(windows)
                fits = ((vx.numbers(labels) == label.as_py()) == same_label) & (
                    lows.values.value_lengths().to_numpy(zero_copy_only=False) == length.as_py())
                at = np.flatnonzero(fits)
                if not len(at):
                    continue
                low, high = (np.stack([edge.values[int(i)].values.to_numpy() for i in at]) for edge in (lows, highs))
                up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
                most, fewest = (up @ high.T + down @ low.T)[line], (up @ low.T + down @ high.T)[line]
                reaches = (most >= least[:, None]) & (fewest <= greatest[:, None])
                promise = np.where(reaches, most, -np.inf).max(axis=0)
                read = promise > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(read.sum(), group.as_py())), pa.array(vx.numbers(block)[at[read]]),
                     pa.array(promise[read])], ["group", "block", "promise"])

    parts = -(-zones.count() // _ZONES_TOGETHER)
    together = zones.groupBy(F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("block", "label", "low", "high")).alias("z"))
    dealt = groups.select("group", "label", "length", "values", "windows",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    return (dealt.join(together, "part")
            .select("group", "label", "length", "values", "windows", "z.block", F.col("z.label").alias("labels"),
                    "z.low", "z.high")
            .mapInArrow(bound, "group long, block long, promise double"))


def _best_in(groups: DataFrame, blocks: DataFrame, chosen: DataFrame, count: int) -> DataFrame:
    """``key, mark, id, score, rank``: the best rows of every window in the chosen blocks."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, values, windows, ids, held in zip(*batch.columns):
                line, mark, least, greatest = _windows(windows)
                copies, owner = vx.every_copy(ids)
                scores = (vx.matrix(values, len(keys)) @ vx.matrix(held, len(ids)).T)[line][:, owner]
                scores[(scores < least[:, None]) | (scores > greatest[:, None])] = -np.inf
                row, col = vx.at_least_the_best(scores, count)
                score = scores[row, col]
                best = vx.first_of_each(row, np.lexsort((copies[col], -score, row)), count)
                row, col = row[best], col[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(vx.numbers(keys)[line[row]]), pa.array(mark[row]), pa.array(copies[col]),
                     pa.array(score[best].astype(np.int64))], ["key", "mark", "id", "score"])

    asked = groups.select("group", "key", "values", "windows")
    held = blocks.select("block", "ids", F.col("values").alias("held"))
    found = (chosen.select("group", "block").join(splittable(asked), "group").join(held, "block")
             .select("key", "values", "windows", "ids", "held")
             .mapInArrow(compare, "key long, mark long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("key", "mark").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def best_in_windows(anchors: DataFrame, windows: DataFrame, blocks: DataFrame, count: int,
                    same_label: bool) -> DataFrame:
    """``key, mark, id, score, rank``: the ``count`` best rows with a score inside each window.

    ``anchors``: ``key, label, length, vector, group``, of which near ones share a group of bounded size.
    ``windows``: ``key, mark, low, high``; ``blocks``: as written by ``write_blocks``.
    """
    def grouped(asked: DataFrame) -> DataFrame:
        lists = asked.groupBy("key").agg(F.collect_list(F.struct(
            "mark", F.col("low").cast("double"), F.col("high").cast("double"))).alias("windows"))
        return vx.gathered(anchors.join(lists, "key"), ["group", "label", "length"], "key", "windows")

    zones = blocks.select("block", "label", "low", "high")  # reads no vectors
    promise = Window.partitionBy("group").orderBy(F.desc("promise"), "block")
    groups = grouped(windows)
    first = (_worth_reading(groups, zones, same_label).withColumn("_place", F.row_number().over(promise))
             .where(F.col("_place") <= _FIRST_BLOCKS))
    reached = _best_in(groups, blocks, first, count).where(F.col("rank") == count).select(
        "key", "mark", F.col("score").alias("reached"))
    narrowed = (windows.join(reached, ["key", "mark"], "left")
                .withColumn("low", F.greatest("low", "reached")).drop("reached").checkpoint(eager=True))
    groups = grouped(narrowed)
    return _best_in(groups, blocks, _worth_reading(groups, zones, same_label), count)


def write_blocks(known: DataFrame, path: str) -> DataFrame:
    """Write ``key, label, length, ids, vector`` as blocks along the Hilbert curve; returns each key's ``block``."""
    span = known.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    along = number_rows(known.withColumn("_place", _curve_place(span["low"] or 0.0, span["high"] or 1.0)),
                        ["_place", "key"], "_n", group_by=["label", "length"])
    # The smallest key in a block is the block's number.
    cut = along.withColumn("_cut", F.floor((F.col("_n") - 1) / BLOCK_ROWS)).drop("_place", "_n")
    blocks = vx.gathered(cut, ["label", "length", "_cut"], "key", "ids").withColumn("block", F.array_min("key"))
    _with_zones(blocks).write.parquet(path)
    written = known.sparkSession.read.parquet(path)
    return written.select(F.explode("key").alias("key"), F.col("block").alias("group"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as ``floor(256 * x)``, and a row's score is its inner product with the anchor, a whole
    number (exact up to 2 ** 53). Higher scores come first, ties go to the smaller id. An anchor's
    positives are its best other rows of the same label. For each of them the best rows
    of other labels follow whose score is between ``least_percent`` and ``most_percent`` of
    the positive's; a positive without any has no row here.

    Rows without an id or a label, and vectors that are null, empty, or hold a null or non-finite component,
    take no part. Rows with the anchor's own id are never its positives; other repeated rows count
    each. Vectors of different lengths never meet. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = (vectors.where(vx.is_finite(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .withColumn("same", vx.same_values("label", "vector")))
    known = (vx.without_copies(rows, ["label", "vector"], max(positives + 1, negatives))
             .withColumn("length", F.size("vector")))
    path = scratch_path(spark, "blocks")
    group = write_blocks(known.select("key", "label", "length", "ids", "vector"), path)
    blocks = spark.read.parquet(path)

    asking = rows.where("asks").join(known.select("same", "key"), "same").select(
        F.col("id").alias("anchor_id"), "key").checkpoint(eager=True)
    anchors = (known.select("key", "label", "length", "vector").join(group, "key")
               .join(splittable(asking.select("key").distinct()), "key", "left_semi").checkpoint(eager=True))
    every = anchors.select("key", F.lit(0).cast("long").alias("mark"), F.lit(float("-inf")).alias("low"),
                           F.lit(float("inf")).alias("high"))
    same = best_in_windows(anchors, every, blocks, positives + 1, same_label=True).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("anchor_id")), 1, positives)
    pairs = (asking.join(same, "key").select("anchor_id", "key", F.explode(others).alias("p"))
             .select("anchor_id", "key", F.col("p.id").alias("positive_id"), F.col("p.score").alias("mark"))
             .checkpoint(eager=True))
    windows = pairs.select("key", "mark").distinct().select(
        "key", "mark", F.ceil(F.col("mark") * least_percent / 100).alias("low"),
        F.floor(F.col("mark") * most_percent / 100).alias("high"))
    found = best_in_windows(anchors, windows, blocks, negatives, same_label=False)
    return pairs.join(found, ["key", "mark"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("mark").alias("positive_score"), F.col("score").alias("negative_score"))
