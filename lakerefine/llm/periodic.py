"""Periodic runs: stretches of words that repeat themselves with a fixed period.

Generated and scraped texts get stuck: a phrase, a table row or a menu comes again and
again. A run is a longest stretch in which words ``period`` apart are equal.

Short periods are found directly, by comparing the text with itself a few words on.
These regions are also what the search for long periods leaves out. For it, string
synchronising sets are built at scales of 8, 16, 32, ... words: a position belongs to
the set if the window of that many words there, or the one a window further, has the
smallest hash around. Whether it does depends only on the words near it, so equal
passages are marked at equal places, and a run of a period between the scale and its
double is marked at the same place in every period. Two successive marks with equal
surroundings propose their distance as a period, and comparing words from there on in both
directions gives the whole run. Windows inside a region of short period would all tie,
so they cannot be chosen.

Texts are searched many at a time, joined with a separator of its own after each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4  # a run holds its period at least this often
LEAST_WORDS = 6
_FIRST_SCALE = 8
_BYTES_AT_ONCE = 4_000_000
_EXCLUDED = np.uint64(2**64 - 1)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes, element by element."""
    h = left * np.uint64(0x9E3779B97F4A7C15) + right
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, in time independent of the width."""
    filled = np.concatenate([values, np.full(-len(values) % width, _EXCLUDED)]).reshape(-1, width)
    ahead = np.minimum.accumulate(filled, axis=1).ravel()
    behind = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements agree."""
    at, step, end = 0, 64, min(len(left), len(right))
    while at < end:
        upto = min(at + step, end)
        differs = left[at:upto] != right[at:upto]
        if differs.any():
            return at + int(differs.argmax())
        at, step = upto, step * 2
    return end


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(_FIRST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        turns = np.flatnonzero(np.diff(same))
        start, length = turns[::2], turns[1::2] - turns[::2] + period
        long = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
        for s, n in zip(start[long].tolist(), length[long].tolist()):
            yield s, n, period


def _synchronised(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions of the synchronising set of a scale, in order."""
    rank = np.where(periodic, _EXCLUDED, hashes)
    least = _least_of(rank, scale + 1)
    return np.flatnonzero((least != _EXCLUDED) & ((least == rank[:len(least)]) | (least == rank[scale:])))


def _proposed(marks: np.ndarray, surroundings: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """``position, period`` of successive marks with equal surroundings, by position."""
    order = np.argsort(surroundings, kind="stable")
    here, there = order[:-1], order[1:]
    gap = marks[there] - marks[here]
    fits = (surroundings[here] == surroundings[there]) & (gap >= scale) & (gap < 2 * scale)
    return sorted(zip(marks[here[fits]].tolist(), gap[fits].tolist()))


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period.

    ``words``: numbers, equal for equal words; texts follow each other, each with a number
    that occurs nowhere else after it. ``sizes``: words of each text, without that one.
    """
    found: dict[tuple[int, int], int] = {}  # periods come in rising order, so the smallest is kept
    for start, length, period in _short_periods(words):
        found.setdefault((start, length), period)

    place = np.arange(len(words))
    room = np.repeat(sizes, sizes + 1)  # words of the text around each position
    hashes = _mixed(words.astype(np.uint64), np.uint64(0))
    width, scale = 1, _FIRST_SCALE
    while width < scale:
        hashes, width = _mixed(hashes, np.roll(hashes, -width)), width * 2
    while (room >= LEAST_REPEATS * scale).any():
        fits = room >= LEAST_REPEATS * scale
        if not fits.all():
            words, place, room, hashes = words[fits], place[fits], room[fits], hashes[fits]
        periodic = np.zeros(len(words), bool)
        for (start, length), period in found.items():
            if length >= scale >= LEAST_REPEATS * period:
                at = int(np.searchsorted(place, start))
                periodic[at:at + length - scale + 1] = True
        wider = _mixed(hashes, np.roll(hashes, -scale))
        marks = _synchronised(hashes, scale, periodic)
        reached: dict[int, int] = {}
        for at, period in _proposed(marks, wider[marks], scale):
            if at < reached.get(period, 0):
                continue  # inside a run that is known by now
            after = _equal_ahead(words[at:], words[at + period:])
            before = _equal_ahead(words[:at][::-1], words[:at + period][::-1])
            reached[period] = at + after
            length = before + after + period
            if length >= LEAST_REPEATS * period:
                found.setdefault((int(place[at - before]), length), period)
        hashes, scale = wider, scale * 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _together(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, some at a time; a very long one is by itself."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        if held and size + len(text) > _BYTES_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def runs_and_rest(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and its words without the repeats, joined by single spaces."""
    for some in _together(texts):
        split = [text.split() for text in some]
        sizes = np.array([len(words) for words in split])
        codes, known = pd.factorize(np.array([w for words in split for w in words], object))
        ends = np.cumsum(sizes)
        joined = np.insert(codes, ends, len(known) + np.arange(len(some)))
        first = ends - sizes + np.arange(len(some))
        runs: list[list[tuple[int, int, int]]] = [[] for _ in some]
        for start, length, period in find_runs(joined, sizes):
            text = int(np.searchsorted(first, start, side="right")) - 1
            runs[text].append((start - int(first[text]), length, period))
        for words, mine in zip(split, runs):
            if mine:
                keep = np.ones(len(words), bool)
                for start, length, period in mine:
                    keep[start + period:start + length] = False
                words = [w for w, kept in zip(words, keep.tolist()) if kept]
            yield mine, b" ".join(words)


def mark_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus a struct column ``periodic`` with ``runs`` and ``collapsed``.

    ``runs`` lists ``start, length, period`` in words (the first is word 0), by start, then
    period, of every longest stretch with that smallest period that holds it at least four times
    and has six words or more. ``collapsed`` is the text with only the first
    period of every run, words joined by single spaces.

    Words lie between ASCII white space. Null and blank texts have no runs and
    an empty rest. Every input row gives one output row with its columns
    unchanged, repeated rows and ids included; a column called ``periodic`` is
    replaced. Texts are searched whole; a task holds one text, or a few megabytes of
    short ones, at about 200 bytes a word.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = runs_and_rest([(text or "").encode("utf-8", "surrogatepass") for text in texts])
        rows = [([{"start": s, "length": n, "period": p} for s, n, p in runs], rest.decode("utf-8", "replace"))
                for runs, rest in found]
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    # Called nondeterministic, so that the planner never repeats the search for each field that is used.
    return docs.withColumn("periodic", search.asNondeterministic()(F.col(text_col)))
