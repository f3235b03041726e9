"""Embedding near-duplicates by counting collisions on random projections.

Every vector is projected on many random directions. Along each one the vectors
are sorted by value, and only the thin ends are looked at: out there few
strangers are near, while two similar vectors land there together. A window
around each value collects the collisions, collisions are counted per pair, and
pairs that reach a count calibrated for ``RECALL`` are verified by their exact
cosine. For any one pair the two projections are jointly normal with the cosine
as correlation, so the calibration holds whatever the data look like.

Vectors lie in blocks sorted by label. Two blocks that share a label meet in one task,
which counts collisions and links there: no pair is ever written or sent, so
what goes to disk grows with the vectors and not with their pairs. The time still grows
with the square of a label. Beyond ``USUAL`` vectors with one label the ends get thinner and the
directions more, both with about the root of the label's size, so that fewer strangers collide.

Equal vectors collapse to one before they are projected and count with their
number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, comb, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.llm import vectors as vx
from lakerefine.operators.linking import connected_labels, splittable
from lakerefine.session import checkpoint_root

DIRECTIONS = 1024
FAR_END = 2.5  # standard deviations from the middle
USUAL = 1_000_000  # vectors with one label
RECALL = 0.99
BLOCK_ROWS = 4096
_PART_ROWS = 20_000  # vectors in a task's share of the blocks
_MOST_PARTS = 128
_SPAN = 64.0  # room for the values at one end


@dataclass(frozen=True)
class Directions:
    """How many directions there are, and where their ends begin, in standard deviations."""
    number: int = DIRECTIONS
    far_end: float = FAR_END


def directions_for(min_cosine: float, vectors: int) -> Directions:
    """Directions for labels of up to that many different vectors; similar ones collide as often whatever the number."""
    thinner = sqrt(max(1.0, vectors / USUAL))
    far_end = -NormalDist().inv_cdf(NormalDist().cdf(-FAR_END) / thinner)
    return Directions(ceil(DIRECTIONS * _together(min_cosine, FAR_END) / _together(min_cosine, far_end)), far_end)


def _together(min_cosine: float, far_end: float) -> float:
    """Chance that two vectors at that cosine lie beyond the same end of one direction, and inside the window."""
    normal, step = NormalDist(), 0.002
    spread, width = sqrt(1 - min_cosine ** 2), window_width(min_cosine)
    chance = 0.0
    for x in np.arange(far_end, far_end + 5, step) + step / 2:
        low, high = max(far_end, x - width), x + width
        chance += 2 * step * normal.pdf(x) * (normal.cdf((high - min_cosine * x) / spread)
                                              - normal.cdf((low - min_cosine * x) / spread))
    return chance


def least_collisions(min_cosine: float, lines: Directions = Directions(), recall: float = RECALL) -> int:
    """The highest count that a pair at ``min_cosine`` reaches with probability ``recall``."""
    together = _together(min_cosine, lines.far_end)
    count, fewer = 0, 0.0
    while True:
        fewer += comb(lines.number, count) * together ** count * (1 - together) ** (lines.number - count)
        if 1 - fewer < recall:
            return max(count, 1)
        count += 1


def window_width(min_cosine: float) -> float:
    """Three standard deviations of the difference of two projections at that cosine."""
    return 3 * sqrt(2 - 2 * min_cosine)


class _Block:
    """Vectors of a block with the ends at which they lie, sorted by vector."""

    def __init__(self, number: int, kind: np.ndarray, copies: np.ndarray, values: np.ndarray, lines: Directions,
                 seed: int) -> None:
        self.number, self.kind, self.copies, self.values = number, kind, copies, values
        self.norms = np.sqrt((values * values).sum(axis=1))
        directions = np.random.default_rng(seed).standard_normal((values.shape[1], lines.number))
        found, size = [], max(1, 2_000_000 // lines.number)
        for start in range(0, len(values), size):
            at = values[start:start + size] / self.norms[start:start + size, None] @ directions
            row, direction = np.nonzero(np.abs(at) >= lines.far_end)
            value = at[row, direction]
            found.append((row + start, 2 * direction + (value < 0), np.minimum(np.abs(value), _SPAN - 8)))
        self.row, self.end, self.value = (np.concatenate(part) for part in zip(*found))


def _collisions(one: _Block, other: _Block, lines: Directions, width: float, least: int) -> Iterator[tuple]:
    """Rows of both blocks whose vectors collide at ``least`` ends or more, some rows of ``one`` at a time."""
    _, kinds = np.unique(np.concatenate([one.kind, other.kind]), return_inverse=True)
    places = [(kind[b.row] * (2.0 * lines.number) + b.end) * _SPAN + b.value
              for b, kind in ((one, kinds[:len(one.kind)]), (other, kinds[len(one.kind):]))]
    order = np.argsort(places[1])
    along, rows = places[1][order], other.row[order]
    first = np.searchsorted(along, places[0] - width)
    near = np.searchsorted(along, places[0] + width, side="right") - first
    size = int(min(256, max(1, 4_000_000 * len(one.kind) // max(1, near.sum()))))
    for start in range(0, len(one.kind), size):
        low, high = np.searchsorted(one.row, [start, start + size])
        count = near[low:high]
        at = np.repeat(first[low:high] - np.cumsum(count) + count, count) + np.arange(count.sum())
        pair = np.repeat((one.row[low:high] - start) * len(other.kind), count) + rows[at]
        i, j = np.divmod(np.flatnonzero(np.bincount(pair) >= least), len(other.kind))
        yield i + start, j


def _dots(one: _Block, other: _Block, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the pairs; ``i`` ascends."""
    if not len(i):
        return np.zeros(0)
    if 20 * len(i) > (i[-1] - i[0] + 1) * len(other.values):
        return (one.values[i[0]:i[-1] + 1] @ other.values.T)[i - i[0], j]
    return np.einsum("ij,ij->i", one.values[i], other.values[j])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` of every vector after the groups of each ``a`` and ``b`` have become one."""
    while True:
        ends = np.unique(np.sort(np.stack([root[a], root[b]]), axis=0), axis=1)
        a, b = ends[:, ends[0] != ends[1]]
        if not len(a):
            return root
        np.minimum.at(root, b, a)
        while (root[root] != root).any():
            root = root[root]


def _cut(rows: DataFrame) -> DataFrame:
    """Blocks of sorted ``kind, length, ..., vector``: lists of all columns, and all vectors in ``values``."""
    held = [c for c in rows.columns if c not in ("length", "vector")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        for batch in batches:
            length = batch["length"].to_numpy()
            new = np.flatnonzero(np.diff(length)) + 1
            starts = np.union1d(np.arange(0, len(length), BLOCK_ROWS), new).astype(np.int64)
            edges = np.append(starts, len(length))
            kind = batch["kind"].to_numpy()
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), batch[c]) for c in held]
            ends = np.concatenate([[0], np.cumsum(length)])[edges]
            values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), batch["vector"].flatten())
            yield pa.RecordBatch.from_arrays(
                [pa.array(made + starts), pa.array(length[starts], pa.int32()),
                 pa.array(np.minimum.reduceat(kind, starts)), pa.array(np.maximum.reduceat(kind, starts)), *lists, values],
                ["number", "length", "low", "high", *held, "values"])
            made += len(length)

    fields = ", ".join(f"{c} array<{rows.schema[c].dataType.simpleString()}>" for c in held)
    return rows.mapInArrow(cut, f"number long, length int, low long, high long, {fields}, "
                                f"values {rows.schema['vector'].dataType.simpleString()}")


def _linked(blocks: DataFrame, lines: Directions, min_cosine: float, seed: int) -> DataFrame:
    """``node, n, root``: linked vectors (their block's number plus their place), links, and one of their group.

    A vector has a row for each task in which it has links. Blocks are read again for each task
    that needs them, and not shuffled.
    """
    width, least = window_width(min_cosine), least_collisions(min_cosine, lines)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[_Block, int]] = {}
        root, links, nodes = (np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            for row in zip(*batch.columns):
                sides = []
                for number, kind, copies, values in (row[:4], row[4:]):
                    number = number.as_py()
                    if number not in known:
                        block = _Block(number, vx.numbers(kind), vx.numbers(copies), vx.matrix(values, len(kind)), lines, seed)
                        known[number] = block, len(root)
                        root = np.append(root, len(root) + np.arange(len(kind)))
                        links = np.append(links, np.zeros(len(kind), np.int64))
                        nodes = np.append(nodes, number + np.arange(len(kind)))
                    sides.append(known[number])
                (one, from_one), (other, from_other) = sides
                for i, j in _collisions(one, other, lines, width, least):
                    if one is other:
                        i, j = i[i < j], j[i < j]
                    near = _dots(one, other, i, j) / (one.norms[i] * other.norms[j]) >= min_cosine
                    i, j = i[near], j[near]
                    np.add.at(links, from_one + i, other.copies[j])
                    np.add.at(links, from_other + j, one.copies[i])
                    root = _join(root, from_one + i, from_other + j)
        at = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array(links[at]), pa.array(nodes[root[at]])],
                                         ["node", "n", "root"])

    side = blocks.select("number", "kind", "copies", "values", "length", "low", "high")
    other = side.select(*[F.col(c).alias(f"other_{c}") for c in side.columns])
    meet = ((F.col("number") <= F.col("other_number")) & (F.col("length") == F.col("other_length"))
            & (F.col("low") <= F.col("other_high")) & (F.col("high") >= F.col("other_low")))
    return (side.join(other.hint("shuffle_replicate_nl"), meet)
            .select(*side.columns[:4], *other.columns[:4]).mapInArrow(link, "node long, n long, root long"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def link_embeddings(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label", seed: int = 29) -> DataFrame:
    """``id_col, n_links, component_id, kept``: one row per input row.

    Vectors link when their labels are equal and not null and their cosine, in
    double precision, is at least ``min_cosine``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the row that carries it. Vectors that are null, empty, zero, or
    hold a null or non-finite component link with nothing, nor do rows without an
    id; vectors of different lengths never link. Repeated rows count as other
    vectors. An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    exact = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))  # no negative zero
    floats = vectors.schema[vector_col].dataType.elementType == T.FloatType()
    norm = F.sqrt(_dot(F.col("exact"), F.col("exact")))
    bad = F.exists("exact", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & ~bad & (F.col("norm") > 0), F.lit(False))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), exact.alias("exact"),
                           (F.col(vector_col) if floats else exact).alias("vector"))
            .withColumn("norm", norm).withColumn("usable", usable)
            .withColumn("same", F.when(F.col("usable"), F.struct(
                F.xxhash64(F.lit(1), "label", "exact").alias("a"), F.xxhash64(F.lit(2), "label", "exact").alias("b")))))
    first = (rows.where("usable").groupBy("same")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                  F.first("vector").alias("vector"))
             .withColumn("length", F.size("vector")).withColumn("kind", F.xxhash64("label", "length")))
    sizes = rows.where("usable").groupBy("label").agg(F.count_distinct("same").alias("n")).agg(
        F.max("n").alias("largest"), F.sum("n").alias("all")).first()
    lines = directions_for(min_cosine, sizes["largest"] or 0)
    parts = min(_MOST_PARTS, ceil((sizes["all"] or 1) / _PART_ROWS))
    blocks = _cut(first.repartitionByRange(parts, "length", "kind", "same").sortWithinPartitions("length", "kind")
                  .select("kind", "length", "same", "id", "copies", "vector")).checkpoint(eager=True)
    links = _linked(blocks.coalesce(parts), lines, min_cosine, seed).checkpoint(eager=True)

    each = blocks.select("number", F.posexplode(F.arrays_zip("same", "id", "copies")).alias("place", "v")).select(
        (F.col("number") + F.col("place")).alias("node"), "v.*")
    linked = links.groupBy("node").agg(F.sum("n").alias("linked"))
    members = links.select("node", F.col("root").alias("key")).unionByName(
        links.select(F.col("root").alias("node"), F.col("root").alias("key")))
    labels = connected_labels(linked.select("node"), members)
    found = each.join(linked, "node", "left").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    smallest = found.groupBy("label").agg(F.min("id").alias("component_id"))
    groups = found.join(splittable(smallest), "label").select(
        "same", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "same").join(splittable(groups), "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
