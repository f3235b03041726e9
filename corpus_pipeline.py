"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept
and the folder with the labels and the benchmark. Its result is written as
Parquet and read again as the next stage's documents. All but the last stage
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakerefine.llm import decontaminate, jobs, mixing, quality, simhash, tokens
from lakerefine.session import scratch_path, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and ids of every document, read back from the token files."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(docs, path, jobs.default_tokenizer())
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_by_source),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of ``sf_dir`` to their tokens."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
