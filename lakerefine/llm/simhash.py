"""SimHash near-duplicates: fingerprints linked at two or fewer differing bits.

Candidates come from an inverted index over byte positions. Two fingerprints
that differ in at most two bits differ in at most two of their eight bytes, so
they share six positional bytes or more. A posting list per single byte would
hold a 256th of the corpus; an index term is therefore a pair of two-byte
blocks. Two changed bytes spoil at most two of the four blocks, so every true
pair still meets under a term. A pair that meets is tallied: its equal
positional bytes are counted, it is kept from six on, and then verified by
its exact bit distance.

Copies collapse to one fingerprint before anything is indexed. A term shared by
very many different fingerprints (thousands of light edits of one text) would
still pair up its whole list. Such fingerprints meet through single-bit
neighbours instead: two 64-bit values differ in at most two bits exactly when
some value lies within one bit of both. That costs 65 rows per fingerprint,
no neighbour has more than 65 members, and no link is lost.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.operators.linking import connected_labels, splittable
from lakerefine.session import checkpoint_root

MAX_BITS = 2
LONG_LIST = 64  # posting lists above this length meet through neighbours, not pairs
_BYTES = 8
_BLOCKS = ((0, 1), (2, 3), (4, 5), (6, 7))
_BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of one text; 0 without words.

    Only ASCII letters are lower-cased and only ASCII white space separates
    words, which is what ``bytes.lower`` and ``bytes.split`` do. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    runs = zip(*(words[i:] for i in range(size)))
    count = len(words) - size + 1
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), np.uint64, count)
    # One histogram of (byte position, byte value) gives every bit's count.
    slots = hashes.astype("<u8").view(np.uint8).reshape(-1, _BYTES) + np.arange(0, 2048, 256)
    seen = np.bincount(slots.ravel(), minlength=2048).reshape(_BYTES, 256)
    set_bits = (seen @ _BIT_TABLE).ravel() * 2 > count
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Signed 64-bit SimHash column of a text column (null: no words)."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return compute(text)


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(255)


def _terms(value: Column) -> Column:
    """Index terms: the bytes of two blocks, and which blocks they are."""
    terms = []
    for number, (a, b) in enumerate(combinations(_BLOCKS, 2)):
        mask = sum(0xFF << (8 * p) for p in a + b)
        signed = mask - (1 << 64) if mask >> 63 else mask
        terms.append(F.struct(F.lit(number).alias("blocks"),
                              value.bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.array(*terms)


def _neighbours(value: Column) -> Column:
    """The fingerprint and the 64 values one bit away."""
    flips = [0] + [(1 << b) - (1 << 64) if b == 63 else 1 << b for b in range(64)]
    return F.array(*[value.bitwiseXOR(F.lit(f).cast("long")) for f in flips])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``node, key`` rows that connect fingerprints within two bits.

    ``prints``: distinct values in column ``fp``. Fingerprints sharing a key are
    connected, directly or through the key itself.
    """
    postings = prints.select("fp", F.explode(_terms(F.col("fp"))).alias("term"))
    lists = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posted = postings.join(splittable(lists), "term").checkpoint(eager=True)

    short = posted.where(F.col("n") <= LONG_LIST)
    other = short.select("term", F.col("fp").alias("low"))
    xor = F.col("fp").bitwiseXOR(F.col("low"))
    shared_bytes = sum((_byte(xor, p) == 0).cast("int") for p in range(_BYTES))
    pairs = (short.join(other, "term").where(F.col("low") < F.col("fp"))
             .where(shared_bytes >= _BYTES - MAX_BITS)
             .where(F.bit_count(xor) <= MAX_BITS)
             .select(F.explode(F.array(F.struct(F.col("fp").alias("node"), F.col("low").alias("key")),
                                       F.struct(F.col("low").alias("node"), F.col("low").alias("key"))))
                     .alias("m")).select("m.*"))
    crowded = posted.where(F.col("n") > LONG_LIST).select("fp").distinct()
    near = crowded.select(F.col("fp").alias("node"), F.explode(_neighbours(F.col("fp"))).alias("key"))
    return pairs.unionByName(near)


def simhash_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   shingle_words: int = 3) -> DataFrame:
    """``id_col, fingerprint, component_id``: one row per input row.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest
    id reachable through links, the row's own included. Null and blank texts have
    fingerprint zero and link like any other; repeated ids each keep their row; a
    null id takes part in links but never names a component (a component of
    null ids only has a null name). An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"),
                         fingerprint(F.col(text_col), shingle_words).alias("fp")
                         ).checkpoint(eager=True)
    first = marked.groupBy("fp").agg(F.min("id").alias("first")).checkpoint(eager=True)
    labels = connected_labels(first.select(F.col("fp").alias("node")),
                              link_fingerprints(first.select("fp"))).checkpoint(eager=True)
    named = labels.join(first, F.col("node") == F.col("fp")).select("fp", "label", "first")
    names = named.groupBy("label").agg(F.min("first").alias("component_id"))
    by_print = named.join(splittable(names), "label").select("fp", "component_id")
    return marked.join(splittable(by_print), "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     shingle_words: int = 3) -> DataFrame:
    """The input without near-copies: of each group the row with the smallest id
    stays, with its columns unchanged. Rows repeated under that same id and
    fingerprint count as copies of it; rows without an id are kept only if no
    row of their group has one.
    """
    groups = simhash_groups(docs, text_col, id_col, shingle_words)
    kept = (groups.where(F.col("component_id").eqNullSafe(F.col(id_col)))
            .select(F.col(id_col).alias("_kept_id")).distinct())
    kept_docs = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")), "left_semi")
    repeated = (groups.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.col(id_col).alias("_again")).checkpoint(eager=True))
    if repeated.isEmpty():
        return kept_docs
    again = F.col(id_col).eqNullSafe(F.col("_again"))
    return kept_docs.join(repeated, again, "left_anti").unionByName(
        kept_docs.join(repeated, again, "left_semi")
        .dropDuplicates([id_col, text_col]))
