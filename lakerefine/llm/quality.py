"""Quality classifier: gradient-boosted trees over document statistics.

A text becomes a short row of numbers (lengths, character classes, repetition),
never its words, so the score judges form and not topic, language or source.
Trees are grown on value histograms and flattened into arrays; scoring walks all
documents of a batch down a tree at once.

The model is fitted on the driver from at most ``SAMPLE_ROWS`` labelled documents,
chosen by the hash of their id; every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digits": b"0123456789",
    "stops": b".,;:", "shouts": b"!?", "bars": b"|", "quotes": b"'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~", "lines": b"\n", "beyond ascii": bytes(range(128, 256)),
}
_MEMBER = np.array([[b in chars for chars in _CLASSES.values()] for b in range(256)], np.float64)
FEATURES = [*_CLASSES, "log words", "bytes a word", "distinct words", "most frequent word", "word repeats its neighbour",
            "words in capitals", "words without letters at the end", "distinct lines", "words a line"]


def statistics(text: str | None) -> list[float]:
    """The numbers a text is judged by, in the order of ``FEATURES``; an empty text gives zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _MEMBER / len(data)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = data.split(b"\n")
    return [*shares, np.log1p(n), len(data) / n, len(counts) / n, max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, sum(map(bytes.isupper, words)) / n,
            sum(not (w[-1:].isalpha() or w[-1] > 127) for w in words) / n, len(set(lines)) / len(lines), n / len(lines)]


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth in flat arrays; node k has children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray      # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Boost log-loss trees on histograms. Without rows, or with one label only, there are no trees
    and the smoothed share of label 1 is everybody's score."""
    inner, positive = 2 ** depth - 1, (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(positive / (1 - positive)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return Trees(base, feature[:0], threshold[:0], value[:0])
    width = rows.shape[1]
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    slots = binned + np.arange(width) * bins
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + slots).ravel()
            shape = (many, width, bins)
            g = np.bincount(at, np.repeat(gradient, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, np.repeat(weight, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
            best = gain[:, :, :-1].reshape(many, -1).argmax(axis=1)
            f, cut = best // (bins - 1), best % (bins - 1)
            feature[t, first:first + many], threshold[t, first:first + many] = f, edges[cut, f]
            mine = node - first
            node = 2 * node + 1 + (rows[np.arange(len(rows)), f[mine]] > edges[cut, f][mine])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        total += value[t][leaf]
    return Trees(base, feature, threshold, value)


def fit_on_labels(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on the labelled documents, or on ``sample_rows`` of them by hash order if there are more.

    Rows without an id or a label teach nothing.
    """
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))
    known = (docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
             .select("_id", "_label", measure(text_col).alias("row"))
             .orderBy("_id", "_label").limit(sample_rows).toPandas())
    rows = np.array(known["row"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return fit_trees(rows, known["_label"].to_numpy(np.float64))


def quality_score(text: Column, model: Trees) -> Column:
    """Score of every text, 0 to 1; higher means label 1 is likelier. Null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(t) for t in texts], np.float64).reshape(-1, len(FEATURES))
        return pd.Series(model.score(rows))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text_col: str = "text",
                     **options) -> DataFrame:
    """The documents that score at least ``threshold``, columns unchanged."""
    return docs.where(quality_score(F.col(text_col), fit_on_labels(docs, labels, text_col=text_col, **options))
                      >= threshold)
