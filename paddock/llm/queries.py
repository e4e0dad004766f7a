"""The operators applied to the corpus tables, one function per query.

Each takes ``(spark, data_dir)``, reads the whole tables it names and returns
every result row with flat columns that are easy to compare or join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import find_leaks
from paddock.llm.language_id import language_column, train_languages
from paddock.llm.language_model import score_documents
from paddock.llm.license_scan import find_notices
from paddock.llm.near_duplicates import near_duplicate_groups
from paddock.llm.packing import pack_documents
from paddock.llm.personal_data import FOUND_BY_CONTEXT, PATTERNS, find_personal_data
from paddock.llm.sharding import row_size, shuffle_into_shards
from paddock.llm.toxicity import toxicity_column, train_toxicity
from paddock.llm.vector_search import search


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents outside a held-out third."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the words they cover."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from labelled documents outside a held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_languages(docs.where(~held_out), vocabulary_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_notices(_table(spark, data_dir, "documents"))
    exact, fuzzy = F.col("exact"), F.col("fuzzy")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    best = F.array_max(F.transform("fuzzy", lambda x: 1 / (1 + x["errors"])))
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        joined(exact["label"]).alias("base_labels"), joined(F.concat(exact["label"], fuzzy["label"])).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts."""
    placed = shuffle_into_shards(_table(spark, data_dir, "documents"))
    flat = placed.select("row.doc_id", row_size("row.text").alias("size"), F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot")
    return flat.withColumn("grown_shard", F.lit(None).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, as ``kind:start:end`` lists and counts."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    ordered = F.transform(F.array_sort(F.transform(F.concat("spans", "more"), lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, [*PATTERNS, FOUND_BY_CONTEXT])), s["kind"]), s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(ordered).alias("spans"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, learnt from documents outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(_table(spark, data_dir, "documents"), held_out)
