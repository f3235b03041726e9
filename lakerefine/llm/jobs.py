"""The corpus operators applied to the tables of a data folder.

Each job is a function of ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``. It runs its operator over the whole table and returns one row
per document, page, vector or conversation, with counts and digests in place of
long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import (
    chat, decontaminate, embeddings, mixing, neighbours, pages, periodic, quality, repeats, simhash, tokens, urls,
)
from lakerefine.session import checkpoint_root, scratch_path, table_path

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.simhash_groups(_read(spark, root, "documents"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-copy group of every embedding."""
    return embeddings.link_embeddings(_read(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    found = pages.main_text(_read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    addresses = _read(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(addresses, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in which items'."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _read(spark, root, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("found")).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    checkpoint_root(spark)
    docs = _read(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint(eager=True)
    return mixing.mix_sources(docs, "size").select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(_read(spark, root, "documents"), path, tokenizer_file or default_tokenizer())
    return tokens.with_checksums(tokens.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from the formatted texts."""
    said = chat.read_turns(F.col("formatted"))
    learned = chat.read_learned(F.col("segments"))
    return (chat.format_conversations(turns)
            .select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                    said.alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of all ids is held out from fitting."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality.fit_on_labels(docs, _read(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def repeat_free_texts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and runs removed from every document as repeats, and a digest of the rest."""
    left = repeats.remove_repeats(_read(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, its strongest one, and digests of all runs and of the collapsed text."""
    found = periodic.mark_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    strongest = F.reduce(
        "runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r)
        .otherwise(best))
    return (found.withColumn("best", strongest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest rows found for every hundredth embedding."""
    return neighbours.nearest_neighbours(_read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
