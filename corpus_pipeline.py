"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage works on all that the one before kept.  Its result is written as Parquet in the shared folder that
the cluster names for checkpoints, and the next stage reads it from there, so a lost executor costs
one stage's tasks at most.  All stages but the last return the columns of the documents they got.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.lineage import cut, delete_folder, ensure_checkpoint_dir, new_folder
from basketlens.llm import byte_bpe, decontamination, language_id, line_rules, simhash
from basketlens.llm.text import packed, read


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those without text or letters.

    Ambiguous ones stay, as short and mixed texts are often sound.  The classifiers learn from the documents' own
    labels; where nothing is labelled, nothing is dropped.
    """
    model = language_id.learn_languages(docs) if "lang" in docs.columns else None
    if model is None:
        return docs
    return language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


#: Letters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove navigation, notices and fragments line by line, and drop documents of low quality.

    A document that is too short by its blanks stays if it is long enough with each letter of an unspaced script as a word.
    """
    row = F.col("row")
    lost = F.aggregate("removed_lines", F.lit(0), lambda n, line: n + F.length(line["line"]))
    repeats = 100 * F.col("n_repeat_words") > line_rules.MAX_REPEAT_PERCENT * F.col("n_words")
    unspaced = F.when(
        (F.col("n_words") < line_rules.MIN_WORDS) & ~repeats,
        (F.col("n_words") + F.regexp_count(row["text"], F.lit(UNSPACED)) >= line_rules.MIN_WORDS)
        & (lost <= line_rules.MAX_REMOVED_SHARE * F.length(row["text"])),
    )
    judged = line_rules.judge_lines(docs).filter(F.col("kept") | F.coalesce(unspaced, F.lit(False)))
    changed = F.size("removed_lines") > 0
    row = row.withField("text", F.when(changed, F.col("clean_text")).otherwise(row["text"]))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(changed, F.length("clean_text").cast("long")).otherwise(row["n_chars"]))
    return judged.select(row.alias("row")).select("row.*")


#: Share of the documents from which a short benchmark item is a common phrase.
COMMON_SHARE = 0.001


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``row`` beside its own ``key``.  They are written together, so that no later read changes a key."""
    path = new_folder(docs.sparkSession, "keyed")
    packed(docs).withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id, or any if none has one.

    Only texts decide what a group is; rows may share a doc_id or lack one.
    """
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows.select("key", "row.text"), "key").select(F.col("doc_id").alias("key"), "component_id")
    rank = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("key"))
    ranked = rows.select("key", rank.alias("rank")).join(groups, "key")
    kept = ranked.groupBy("component_id").agg(F.min("rank")["key"].alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains a benchmark item.

    An item of up to five words may be a common phrase.  It counts as a leak only where it is rare: in one text, or in
    no more than COMMON_SHARE of the documents.
    """
    key = F.md5(F.col("text").cast("binary"))
    found = decontamination.contained_items(docs.select(key.alias("key"), "text"), read(spark, sf_dir, "benchmark"))
    found = cut(found.select("row.key", "item_id", "n_shingles"))
    texts = found.filter("n_shingles = 1").groupBy("item_id", "n_shingles").agg(F.count_distinct("key").alias("texts"))
    common = texts.filter(F.col("texts") > 1 + COMMON_SHARE * docs.count())
    leaks = found.join(common, ["item_id", "n_shingles"], "left_anti").select("key").distinct()
    return docs.join(leaks, key == leaks["key"], "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and check by decoding them again that nothing was lost."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    whole = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return byte_bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", whole.alias("round_trip")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("lines", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents that pass every stage.

    Each stage has a folder of its own for its result and for all that it writes on the way.  The folder is deleted
    once the next stage has written its result.
    """
    shared = ensure_checkpoint_dir(spark)
    docs, last = read(spark, sf_dir, "documents"), None
    try:
        for name, stage in STAGES:
            folder = f"{shared}/corpus-{name}-{uuid.uuid4().hex}"
            spark.sparkContext.setCheckpointDir(folder)
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/result")
            docs = spark.read.parquet(f"{folder}/result")
            if last:
                delete_folder(spark, last)
            last = folder
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(shared))
    return docs
