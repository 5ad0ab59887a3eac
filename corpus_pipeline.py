"""From raw documents to a clean, tokenised training corpus.

Each stage takes the documents that the stage before it kept, with their
columns doc_id, text, lang, source and n_chars, and returns them in the same
form; the last one returns token ids. Stages are written as Parquet in between,
so a failed stage can be run again from its input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.decontamination import leaked_items, word_count
from kennel.llm.quality_model import judge_quality
from kennel.llm.sentencepiece_codec import encoder
from kennel.llm.simhash_dedup import near_duplicates
from kennel.llm.substring_dedup import remove_shared_passages
from kennel.session import scratch_path

#: Words from which a benchmark item counts as leaked; shorter ones stand in ordinary text too.
LEAST_ITEM_WORDS = 8


def _row_key() -> Column:
    """What tells a row from all others but exact repeats: rows may share an id, or have none. Sorts by id, rows without one last."""
    unnamed = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(unnamed, F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("doc_id", "text").alias("content"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as well predicted by a model of trusted text as trusted documents are, without those labelled toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    return judge_quality(docs, labels).where("keep").join(toxic, "doc_id", "left_anti").select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id.

    Repeated rows are near-duplicates as well, with or without an id. Of rows
    with one id and different texts, each is judged on its own text.
    """
    path = scratch_path(spark, "near-duplicates")
    near_duplicates(docs.select(_row_key().alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_key"), (F.col("doc_id") == F.col("component_id")).alias("_first")
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    repeated = rows.where("_first").groupBy("_key").count().where("count > 1").select("_key")
    others = rows.where("NOT _first").select("_key").distinct()
    keyed = docs.withColumn("_key", _row_key())
    single = keyed.join(others.unionByName(repeated), "_key", "left_anti")
    one_of_each = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(one_of_each).select(*docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of fifty words or more that an earlier document has; emptied ones go."""
    cut = remove_shared_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    changed = F.col("n_removed") > 0
    return cut.withColumns(
        {
            "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
            "n_chars": F.when(changed, F.length("kept_text").cast("bigint")).otherwise(F.col("n_chars")),
        }
    ).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of LEAST_ITEM_WORDS words or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(word_count("text") >= LEAST_ITEM_WORDS)
    leaks = leaked_items(docs.select(_row_key().alias("doc_id"), "text"), items)
    found = leaks.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", _row_key()).join(found, "_key", "left_anti").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the vocabulary in $TOKENIZER_DIR."""
    encode = encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = docs.select("doc_id", "lang", "source", encode("text").alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("simhash near-dedup", keep_one_near_duplicate),
    ("substring dedup", cut_shared_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the tokenised corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
