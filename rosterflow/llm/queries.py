"""Predefined jobs that run each operator with production settings on a data directory's full ``documents`` table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from rosterflow.llm.chunk_dedup import remove_repeated_chunks
from rosterflow.llm.corpus import in_fold, read_corpus_table
from rosterflow.llm.decontamination import find_benchmark_overlap
from rosterflow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from rosterflow.llm.mixing import Mix, assign_round_robin_weights, mix_sources
from rosterflow.llm.quality import fit_and_score_quality
from rosterflow.llm.sharding import ShardTree, assign_shards
from rosterflow.llm.simhash import cluster_by_simhash
from rosterflow.llm.spot_matching import cluster_by_spot_signatures
from rosterflow.llm.suffix_dedup import remove_repeated_strings
from rosterflow.llm.token_files import (
    TokenFormat,
    read_token_documents,
    write_token_files,
)
from rosterflow.sources.tables import repartition_if_small
from rosterflow.storage.scratch import scratch_folder

NUM_SHARDS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for model evaluation."""
    return in_fold(2, folds=4)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding held-out documents."""
    return fit_language_model(docs.filter(~held_out()))


def build_corpus_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus size in at most two epochs, with round-robin source weights 5, 2 and 1."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, (5, 2, 1)),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and return each document's sampled word count and its source's target."""
    shares = build_corpus_mix(read_documents(spark, data_dir)).shares
    sampled_words = (col("size") * col("copies")).alias("taken")
    return shares.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of chunks that occur in an earlier document and return the deduplicated text."""
    deduplicated = remove_repeated_chunks(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_bytes", *_removal_counts(), "text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    clusters = cluster_by_simhash(read_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        col("class_id").alias("component_id"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and flag documents with at least 5% overlap."""
    overlap = find_benchmark_overlap(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    folder = output_dir or scratch_folder(spark, "tokens")
    token_format = TokenFormat(tokenizer_file, end_id=2, by_word=True)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, token_format
    )
    n_tokens = (octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return read_token_documents(spark, folder).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 50-byte substrings that occur in an earlier document and hash the remaining content."""
    deduplicated = remove_repeated_strings(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_bytes", *_removal_counts(), sha2("kept", 256).alias("kept_sha256")
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would get if one more were added."""
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("bigint") + 16).alias("size")
    stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", size, crc32(text).alias("text_crc32")
    )
    sharded = assign_shards(stats, ShardTree(shards))
    resharded = ShardTree(shards + 1).with_shard(sharded, "doc_id", "grown_shard")
    return resharded.select(
        *stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for quality, using those labelled as good and not held out as training positives."""
    trusted = read_corpus_table(spark, data_dir, "labels").filter(col("quality") == 1)
    scores = fit_and_score_quality(
        read_documents(spark, data_dir), trusted, learn_from=~held_out()
    ).scores
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    preds = identify_languages(docs, fit_corpus_language_model(docs))
    return preds.select(
        "doc_id",
        held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "bits",
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a spot signature similarity of at least 80%."""
    return cluster_by_spot_signatures(read_documents(spark, data_dir))


def _removal_counts() -> list[Column]:
    lengths = transform("removed", lambda span: span["end"] - span["start"])
    removed_bytes = aggregate(
        lengths, lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    return [
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
    ]
