"""Exact repeated passages, removed from all places but the first.

A passage repeats when ``LEAST`` bytes of it also start earlier in the corpus. The
repeats are found with enhanced suffix arrays: suffixes are sorted, the lengths
they share with their neighbours form a tree of intervals, and a stack scan lists
every interval whose occurrences are preceded by different bytes. Those are the
maximal repeats, each with all of its occurrences.

One suffix array over the whole corpus would not spread over machines, so text
is first dealt out such that equal passages meet:

1. In every window of ``LEAST`` bytes the run of ``GRAM`` bytes with the smallest hash
   is its anchor. Equal windows have equal anchors. The windows that share an
   anchor make up a block.
2. Equal blocks repeat as a whole: all but the first go. Those inside one batch
   of documents are settled before the shuffle, so a passage in a third of all
   documents sends one row per batch.
3. Different blocks around an equal anchor may still share windows. Only their
   bytes are shuffled, by anchor, and a suffix array is built over them.
4. An anchor with more than ``CROWD`` different blocks (a short common line among
   unrelated neighbours) is too much for one array. Its windows are compared by
   hash in a grouped minimum instead, which finds the same repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.operators.linking import splittable
from lakerefine.operators.ordering import number_rows
from lakerefine.session import checkpoint_root, scratch_path

LEAST = 100
GRAM = 32
CROWD = 10_000
_CHUNK = 2_000_000    # bytes of text hashed at once
_ARRAY = 2_000_000    # bytes of text in one suffix array
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_SPAN = "anchor long, doc long, start int, stop int"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class RunHashes:
    """64-bit hashes of any run of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _FACTOR, np.uint64)
        powers[0] = 1
        inverse = np.full(len(data) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self._inverse = np.cumprod(inverse)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_HASH[data] * np.cumprod(powers)[:-1])])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[stop] - self._sums[start]) * self._inverse[start])


def find_blocks(texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """``text number, start, stop, anchor hash, block hash`` of the blocks of some texts, together under 16 MiB."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    empty = np.zeros(0, np.int64)
    if lengths.max(initial=0) < LEAST:
        return empty, empty, empty, empty, empty
    hashes, ends = RunHashes(data), np.cumsum(lengths)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The place in the low bits makes every value unique: the leftmost of equal runs wins.
    low = (grams >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)
    span = 1
    width = LEAST - GRAM + 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    anchor = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)[:len(low)]
    inside = np.arange(len(low)) + LEAST <= ends[owner]
    new = np.ones(len(low), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    stop, owner = last + LEAST, owner[first]
    begin = ends[owner] - lengths[owner]
    # The anchor's place in the block belongs to the block.
    block = _mixed(hashes.of(first, stop) + (anchor[first] - first).astype(np.uint64))
    return owner, first - begin, stop - begin, grams[anchor[first]].view(np.int64), block.view(np.int64)


def _rows(schema_names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names=schema_names.split())


def _chunks(batch: pa.RecordBatch):
    """``documents, offsets, pieces`` of about ``_CHUNK`` bytes of text.

    Longer texts come in pieces. These overlap by ``LEAST - 1`` bytes, so every window lies in one of them.
    """
    held, size = [], 0
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
        for at in range(0, max(1, len(text) - LEAST + 1), _CHUNK):
            piece = text[at:at + _CHUNK + LEAST - 1]
            held.append((doc, at, piece))
            size += len(piece)
            if size >= _CHUNK:
                yield zip(*held)
                held, size = [], 0
    if held:
        yield zip(*held)


def _list_blocks(batches):
    """Blocks of documents; those that repeat an earlier one of the same chunk come without a block hash."""
    for batch in batches:
        for docs, offsets, pieces in _chunks(batch):
            owner, start, stop, anchor, block = find_blocks(pieces)
            doc, offset = np.array(docs, np.int64)[owner], np.array(offsets, np.int64)[owner]
            start, stop = start + offset, stop + offset
            order = np.lexsort((start, doc, block, anchor))
            repeat = np.zeros(len(order), bool)
            repeat[order[1:]] = ((anchor[order[1:]] == anchor[order[:-1]]) & (block[order[1:]] == block[order[:-1]]))
            yield _rows("anchor block doc start stop", anchor, pa.array(block, mask=repeat), doc,
                        start.astype(np.int32), stop.astype(np.int32))


def _settle_blocks(batches):
    """From rows sorted by anchor, block and place: spans to remove, with no anchor, and the first block of each kind."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, start, stop = (batch.column(i).to_numpy() for i in (0, 2, 3, 4))
        repeat = batch.column(1).is_null().to_numpy(zero_copy_only=False)  # settled when they were listed
        block = batch.column(1).fill_null(0).to_numpy()
        later = np.append(before == (anchor[0], block[0]),
                          (anchor[1:] == anchor[:-1]) & (block[1:] == block[:-1]) & ~repeat[:-1])
        before = None if repeat[-1] else (anchor[-1], block[-1])
        yield _rows("anchor doc start stop", pa.array(anchor, mask=repeat | later), doc, start, stop)


@dataclass(frozen=True)
class Repeats:
    """Suffixes in order, and the maximal repeats as ``first, stop, length`` ranges of them.

    A range lists all occurrences of its repeat, ranges within it come earlier, and
    ``place`` numbers the occurrences in corpus order.
    """

    piece: np.ndarray
    offset: np.ndarray
    place: np.ndarray
    ranges: list[tuple[int, int, int]]


def maximal_repeats(pieces: list[bytes], order: np.ndarray, least: int = LEAST) -> Repeats:
    """Maximal repeats of at least ``least`` bytes in some pieces of text.

    ``order`` numbers the pieces in corpus order. Repeats never run across pieces.
    Only suffixes whose first ``least`` bytes occur after different bytes can start
    a maximal repeat, so only those are sorted in full.
    """
    lengths = np.array([len(p) for p in pieces], np.int64)
    begin, whole = np.cumsum(lengths) - lengths, b"".join(pieces)
    text = np.frombuffer(whole, np.uint8)
    left = np.repeat(begin + lengths, lengths) - np.arange(len(text))
    starts = np.flatnonzero(left >= least)
    heads = RunHashes(text).of(starts, starts + least)
    by_head = np.argsort(heads)
    starts, heads = starts[by_head], heads[by_head]
    piece = np.searchsorted(begin, starts, "right") - 1
    offset = starts - begin[piece]
    # What precedes each suffix; a piece's start differs from everything.
    preceding = np.where(offset == 0, -1 - np.arange(len(starts)), text[starts - 1].astype(np.int64))
    edges = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if len(heads) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(edges, len(heads)))
    diverse = (np.minimum.reduceat(preceding, edges) != np.maximum.reduceat(preceding, edges)) if len(edges) else edges
    kept = np.flatnonzero(np.repeat(diverse & (sizes > 1), sizes))
    group = np.repeat(np.arange(len(edges)), sizes)[kept]
    tails = [whole[a:b] for a, b in zip(starts[kept] + least, starts[kept] + left[starts[kept]])]
    rank = np.array(sorted(range(len(kept)), key=lambda i: (group[i], tails[i])), np.int64)
    kept, group = kept[rank], group[rank]
    starts, piece, offset, preceding = starts[kept], piece[kept], offset[kept], preceding[kept]

    # Length shared by neighbours: nothing between groups, else the head and what follows.
    shared = np.where(np.append(group[1:] == group[:-1], False), least, 0)
    alive = np.flatnonzero(shared)
    while len(alive):
        here, there, depth = starts[alive], starts[alive + 1], shared[alive]
        alive = alive[np.minimum(left[here], left[there]) > depth]
        alive = alive[text[starts[alive] + shared[alive]] == text[starts[alive + 1] + shared[alive]]]
        shared[alive] += 1
    place = np.empty(len(starts), np.int64)
    place[np.lexsort((offset, order[piece]))] = np.arange(len(starts))

    ranges = []
    open_: list[list] = []  # start, length, and the one preceding byte, or None if there are several
    for i, (depth, byte) in enumerate(zip(shared.tolist(), preceding.tolist())):
        start = i
        while open_ and open_[-1][1] > depth:
            start, length, own = open_.pop()
            byte = own if own == byte else None
            if byte is None:
                ranges.append((start, i + 1, length))
        if open_ and open_[-1][1] == depth:
            if open_[-1][2] != byte:
                open_[-1][2] = None
        elif depth:
            open_.append([start, depth, byte])
    return Repeats(piece, offset, place, ranges)


def later_occurrences(repeats: Repeats) -> np.ndarray:
    """For every suffix the longest maximal repeat that it starts but is not the first to start, else 0."""
    longest = np.zeros(len(repeats.place), np.int64)
    for first, stop, length in repeats.ranges:
        earliest = first + int(repeats.place[first:stop].argmin())
        own = longest[earliest]
        np.maximum(longest[first:stop], length, out=longest[first:stop])
        longest[earliest] = own
    return longest


def _joined(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans with those that touch in one document made one."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    number = np.cumsum(np.append(False, doc[1:] != doc[:-1]))
    reach = np.maximum.accumulate(number * (1 << 32) + stop)
    new = np.flatnonzero(np.append(True, number[1:] * (1 << 32) + start[1:] > reach[:-1]))
    return doc[new], start[new], np.maximum.reduceat(stop, new)


def _compare_blocks(batches):
    """Spans to remove among blocks that share an anchor; rows come sorted by anchor."""
    docs, starts, pieces, size, last = [], [], [], 0, None

    def compare():
        doc, start = np.array(docs), np.array(starts)
        order = np.empty(len(docs), np.int64)
        order[np.lexsort((start, doc))] = np.arange(len(docs))
        found = maximal_repeats(pieces, order)
        length = later_occurrences(found)
        at = np.flatnonzero(length)
        if len(at):
            begin = start[found.piece[at]] + found.offset[at]
            d, a, b = _joined(doc[found.piece[at]], begin, begin + length[at])
            yield _rows("anchor doc start stop", pa.nulls(len(d), pa.int64()), d, a.astype(np.int32),
                        b.astype(np.int32))

    for batch in batches:
        for anchor, doc, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if size > _ARRAY and anchor != last:
                yield from compare()
                docs, starts, pieces, size = [], [], [], 0
            last = anchor
            docs.append(doc)
            starts.append(start)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield from compare()


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, doc``: ``doc`` orders the rows, each with its own; it is the id where that is a unique number."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    unclear = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or id is null")
    if dict(rows.dtypes)["id"] in ("bigint", "int") and unclear.isEmpty():
        return rows.withColumn("doc", F.col("id").cast("long"))
    # Equal rows are places of their own; their place in the input lets them spread over tasks.
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn("at", F.monotonically_increasing_id())
    return number_rows(rows, ["id", "digest", "at"], out="doc").select("id", "text", "doc")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc, start, stop``: byte spans to remove from rows ``doc, text``. Spans may overlap."""
    spark = docs.sparkSession
    path = scratch_path(spark, "repeats")
    (docs.select("doc", "text")
     .mapInArrow(_list_blocks, "anchor long, block long, doc long, start int, stop int")
     # Rows without a block hash are settled already and may lie anywhere. No task gets all blocks of an anchor.
     .repartition("anchor", F.coalesce("block", "doc"))
     .sortWithinPartitions("anchor", F.asc_nulls_last("block"), "doc", "start")
     .mapInArrow(_settle_blocks, _SPAN).write.parquet(path))
    settled = spark.read.parquet(path)
    kinds = settled.where("anchor is not null")
    several = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .select("anchor", (F.col("n") > CROWD).alias("crowded")))
    wanted = (kinds.join(splittable(several), "anchor").groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "start", "stop", "crowded")).alias("blocks")))

    def cut(batches):
        for batch in batches:
            out = [(b["anchor"], doc, b["start"], data[b["start"]:b["stop"]], b["crowded"])
                   for doc, data, blocks in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                                batch.column(2).to_pylist()) for b in blocks]
            for i in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_pylist([dict(zip(("anchor", "doc", "start", "piece", "crowded"), row))
                                                  for row in out[i:i + 20_000]], pa.schema([
                    ("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("piece", pa.binary()),
                    ("crowded", pa.bool_())]))

    pieces_path = scratch_path(spark, "blocks")
    (docs.join(wanted, "doc").select("doc", "text", "blocks")
     .mapInArrow(cut, "anchor long, doc long, start int, piece binary, crowded boolean").write.parquet(pieces_path))
    pieces = spark.read.parquet(pieces_path)
    compared = (pieces.where("not crowded").select("anchor", "doc", "start", "piece")
                .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_blocks, _SPAN))

    windows = (pieces.where("crowded").select("doc", "start", "piece", F.explode(
        F.sequence(F.lit(0), F.length("piece") - LEAST)).alias("shift"))
        .select(F.struct("doc", (F.col("start") + F.col("shift")).alias("start")).alias("at"),
                F.sha2(F.substring("piece", F.col("shift") + 1, F.lit(LEAST)), 256).alias("window")))
    earliest = windows.groupBy("window").agg(F.min("at").alias("first"))
    later = (windows.join(splittable(earliest), "window").where("at != first")
             .select("at.doc", "at.start", (F.col("at.start") + LEAST).alias("stop")))
    spans = settled.where("anchor is null").unionByName(compared).select("doc", "start", "stop")
    return spans.unionByName(later)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, spans, kept``: what is left of every document as UTF-8 bytes.

    Every byte goes that lies in ``LEAST`` bytes which also start earlier, in a
    smaller id or further up in the same document; repeats are judged on the
    input. ``spans`` are the removed runs, apart from each other. Null and empty
    texts have no bytes. Among rows with one id the text's digest decides which
    comes first; of rows equal in both, one keeps the text and the others repeat it.
    """
    checkpoint_root(docs.sparkSession)
    numbered = _numbered(docs, id_col, text_col)
    spans = repeated_spans(numbered).groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("found"))
    kind = dict(numbered.dtypes)["id"]

    def remove(batches):
        for batch in batches:
            kept, merged, sizes = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                runs: list[list[int]] = []
                for start, stop in sorted((s["start"], s["stop"]) for s in found or []):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([start, stop])
                ends = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                merged.append([{"start": a, "stop": b} for a, b in runs])
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "spans", "kept"])

    return (numbered.join(spans, "doc", "left").select("id", "text", "found")
            .mapInArrow(remove, f"`{id_col}` {kind}, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary"))
