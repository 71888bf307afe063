"""Jobs that apply each corpus operator, with production settings, to a full table in a data directory.

Jobs whose operator outputs text or token ids report digests of that output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from watchtally.llm.common.tables import doc_id, read_corpus_table, text_bytes
from watchtally.llm.embedding_duplicates import near_duplicate_vectors
from watchtally.llm.language import UNDETERMINED, identify_languages, learn_dictionaries
from watchtally.llm.mixing import mix_sources, repetition_rates
from watchtally.llm.near_duplicates import near_duplicate_groups
from watchtally.llm.packing import pack_sequences, explode_pieces
from watchtally.llm.quality_classifier import score_quality, train_classifier
from watchtally.llm.quality_rules import evaluate_quality
from watchtally.llm.repeats import mark_repeats
from watchtally.llm.sharding import assign_shards, exact_duplicate_links
from watchtally.llm.token_store import read_token_store, write_token_store
from watchtally.sinks.folders import resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% so that accuracy can be measured on the ``held_out`` rows.

    ``lang_pred`` is the top prediction and ``score`` its margin; ``accepted`` is whether that meets the threshold.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    return identify_languages(
        docs, learn_dictionaries(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") != UNDETERMINED).alias("accepted"),
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store with EOS id 0, then read it back and return a digest per document."""
    store_path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        default_tokenizer_path(),
        end_id=0,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating exact duplicates where they fit.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a full reassignment.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    size = (octet_length(text_bytes()).cast("long") + 1).alias("size")
    doc_sizes = docs.select(
        doc_id(),
        size,
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(doc_sizes, exact_duplicate_links(docs), n_shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    ).drop("key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the corpus itself."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_classifier(docs))


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder."""
    marked = mark_repeats(
        read_corpus_table(spark, data_dir, "documents").select(doc_id(), "text"),
        window=400,
    )
    n_bytes = octet_length(text_bytes()).cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("rest")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("rest", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group within its label, at a cosine threshold of 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.98
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size in bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, repetition_rates(docs))


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences with EOS id 1, and return a digest per packed piece."""
    sequences = pack_sequences(
        read_corpus_table(spark, data_dir, "documents"),
        default_tokenizer_path(),
        end_id=1,
    )
    return (
        explode_pieces(sequences)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, and whether it passes the base rules and is typical of its language and source."""
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


CORPUS_JOBS = (
    language_predictions,
    stored_token_digests,
    balanced_shards,
    near_duplicate_documents,
    quality_scores,
    repeated_span_digests,
    near_duplicate_embeddings,
    mixed_corpus,
    packed_piece_digests,
    quality_verdicts,
)
