"""Vector searches against comparing every pair. All vectors are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakerefine.llm import negatives, neighbours

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Clusters, a large group of copies, and rows that must take no part; two columns clash with inner names."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 8))
    made = [(centres[i % 6] + 0.3 * rng.standard_normal(8)).tolist() for i in range(500)]
    made += [made[50]] * 300 + [[-x for x in made[50]]] * 3 + [[0.0] * 8, [-0.0] * 8]
    odd = [None, [], [1.0, None], [NAN] + [1.0] * 7, [INF] + [1.0] * 7, [1.0, 2.0, 3.0], [1.0, 2.0, 4.0]]
    rows = [(i, v, i % 3 if i % 11 else None, i, "x") for i, v in enumerate(made + odd)]
    return rows + [rows[100], rows[100], (None, made[3], 1, 0, "")]


SCHEMA = "vec_id long, embedding array<double>, label int, key int, same string"


def usable(vector, zero=False):
    return bool(vector) and None not in vector and np.isfinite(vector).all() and (zero or any(vector))


def test_nearest_neighbours(spark, rows):
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, count=7)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ok = [(r[0], np.array(r[1])) for r in rows if r[0] is not None and usable(r[1])]
    asked = [(i, v) for i, v in ok if i % 10 == 0]
    hits = total = 0
    for i, v in asked:
        near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in ok if j != i and len(w) == len(v))[:7]
        mine = got.get(i, [])[:7]
        assert len(mine) == len(near)
        hits += len({j for _, j in near} & {j for j, _ in mine})
        total += len(near)
        scores = [s for _, s in mine]
        assert scores == sorted(scores) and i not in {j for j, _ in mine}
    assert hits >= 0.9 * total
    copies = [i for i, v in ok if v.tolist() == rows[50][1]]
    assert [j for j, _ in got[510]] == [j for j in copies if j != 510][:7]  # ties go to the smaller id


def test_visiting_all_leaves_finds_every_vector(rows):
    points = np.array([r[1] for r in rows if usable(r[1]) and len(r[1]) == 8])
    tree = neighbours.fit_tree(points, 20)
    leaves = tree.leaf_of(points)
    assert len(tree.leaf) > 10 and set(leaves) <= set(range(len(tree.leaf)))
    for point, leaf in zip(points[::50], leaves[::50]):
        order = tree.visits(point, len(tree.leaf))
        assert order[0] == leaf and sorted(order) == list(range(len(tree.leaf)))


def test_vectors_of_nobody(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    odd = spark.createDataFrame([r for r in rows if not usable(r[1])], SCHEMA)
    assert neighbours.nearest_neighbours(odd, F.lit(True)).count() == 0


@pytest.mark.parametrize("block_rows", [1000, 16])
def test_hard_negatives(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "_ZONES_TOGETHER", 5)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    ok = [(r[0], r[2], np.floor(256 * np.array(r[1]))) for r in rows
          if r[0] is not None and r[2] is not None and usable(r[1], zero=True)]
    expected = []
    for i, label, v in ok:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in ok if len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            near = [(n, k) for n, k, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            expected += [(i, j, at, k, -p, -n) for at, (n, k) in enumerate(near, 1)]
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hilbert_curve_takes_one_step_at_a_time():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = negatives.hilbert_keys(points, bits)
        along = points[sorted(range(len(points)), key=keys.__getitem__)]
        assert len(set(keys)) == len(points)
        assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_not_read(spark, workdir, monkeypatch):
    """Tight clusters: each anchor's window of scores lies within few blocks."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = 200 * rng.standard_normal((8, 4))
    known = spark.createDataFrame(
        [(i, 0, 4, [i], (centres[i % 8] + rng.integers(-2, 3, 4)).round().tolist()) for i in range(800)],
        "key long, label long, length int, ids array<long>, vector array<double>")
    group = negatives.write_blocks(known, workdir + "/blocks")
    blocks = spark.read.parquet(workdir + "/blocks")
    anchors = known.where("key < 8").join(group, "key").withColumn("windows", F.expr(
        "array(named_struct('mark', 0L, 'low', aggregate(vector, 0D, (s, x) -> s + x * x) * 0.99D,"
        "                   'high', double('infinity')))"))
    groups = negatives.vx.gathered(anchors, ["group", "label", "length"], "key", "windows")
    read = negatives._worth_reading(groups, blocks, True)
    assert 0 < read.count() < 0.5 * groups.count() * blocks.count()
