"""Token ids in ORC files.

Documents are range-sorted by id, encoded, and written as ORC: integer
run-length encoding keeps the ids small, each stripe can be read by its own
task, and row indexes with a Bloom filter on the document id let a lookup skip
the stripes that cannot hold it. Each file also knows its place in the order, so
the position of a document in the whole token stream needs only the files'
totals, never a sort of the ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1
_END = np.array([END_ID], "<i4").tobytes()
_MEMO = 300_000  # pieces
_ENDING = "!#$%&*,.:;?"
# Byte-level vocabularies write most bytes above 127 as the character of that number, but not these.
_SHIFTED = {**{byte: byte + 162 for byte in range(128, 161)}, 173: 323}


def _vocabulary_form(word: str) -> str | None:
    """Lower-cased word in the letters of a byte-level vocabulary; None unless it is all plain letters."""
    lowered = word.lower()
    if not lowered.isalpha():
        return None
    if lowered.isascii():
        return lowered
    # Python lower-cases a last sigma in its own way.
    if "\u03c2" in lowered or not is_normalized("NFC", word):
        return None
    return lowered.encode().decode("latin-1").translate(_SHIFTED)


class _PieceIds(dict):
    """Ids of pieces of text as bytes, found when a piece is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        form = _vocabulary_form(piece)
        if form is None:
            word = piece.rstrip(_ENDING)
            # Other letters may turn into marks that join the punctuation.
            if len(word) < len(piece) and word[-1:].isascii() and word[-1:].isalnum():
                found = self[word] + self[piece[len(word):]]
            else:
                ids = self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
                found = struct.pack(f"<{len(ids)}i", *ids)
        elif form != piece and form.isascii():
            found = self[form]
        else:
            ids = [token.id for token in self._model.tokenize(form)]
            found = struct.pack(f"<{len(ids)}i", *ids)
        self[piece] = found
        return found


class Encoder:
    """Encodes texts through a memo of their pieces between blanks.

    For byte-level tokenizers that lower-case, drop white space, never join across
    it, and part a word from punctuation after it. A text's ids are then those of
    its pieces, and each distinct word is encoded once: words of letters alone by
    the tokenizer's model, all others by the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self._known = _PieceIds(Tokenizer.from_str(tokenizer_json))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, the end id last."""
        if len(self._known) > _MEMO:
            self._known.clear()
        return [b"".join(map(self._known.__getitem__, (text or "").replace("\n", " ").split(" "))) + _END
                for text in texts]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``id_col, part, place, n_tokens, ids`` in ascending id order, null ids first.

    ``tokenizer_file`` is read here and travels with the tasks. ``place`` counts
    the ids before a document in its file. Null and empty texts are their end id
    alone. Rows with one id follow each other in an order fixed by their text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches):
        encoder, part, place = Encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                some = batch.slice(start, 250)
                ids = encoder.encode(some.column(1).to_pylist())
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(ends[:-1] + place), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)],
                    names=[id_col, "part", "place", "n_tokens", "ids"])
                place += int(ends[-1])

    rows = docs.select(id_col, text_col)
    tie = F.xxhash64(text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    (rows.repartitionByRange(F.col(id_col), tie).sortWithinPartitions(F.col(id_col), tie)
     .mapInArrow(encode, f"`{id_col}` {kind}, part int, place long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", id_col)
     .orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids before each document in the whole stream."""
    rows = spark.read.orc(path)
    # One row per file that was written.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("before") + F.col("place")).drop("part", "place", "before"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    at = tokens.columns.index("ids")
    kept = [c for c in tokens.columns if c != "ids"]

    def check(batches):
        for batch in batches:
            lists = batch.column(at)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ids = memoryview(np.ascontiguousarray(lists.flatten().to_numpy().astype("<i4"))).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in range(batch.num_columns) if c != at] + [pa.array(sums, pa.int64())],
                names=kept + ["ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInArrow(check, f"{schema}, ids_crc32 long")
