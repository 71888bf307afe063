"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and uses only ``docs``. All stages except the last return the ``documents``
columns and drop any others. Nulls, empty and very long texts, duplicate rows and empty tables are handled as
documented by the stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from watchtally.llm.common.tables import read_corpus_table
from watchtally.llm.jobs import default_tokenizer_path
from watchtally.llm.mixing import repetition_rates, shuffled_mix
from watchtally.llm.near_duplicates import drop_near_duplicates
from watchtally.llm.packing import pack_sequences, explode_pieces
from watchtally.llm.quality_rules import drop_outliers
from watchtally.llm.repeats import remove_repeats
from watchtally.sinks.folders import find, escape_glob, new_dir_path, resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Passages longer than 50 words exceed this many bytes.
MIN_REPEAT_BYTES = 250
EOS_TOKEN_ID = 1


def reject_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_outliers(docs.select(*DOCUMENT_COLUMNS))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates (5-word shingles, similarity 0.8), keeping one row with each group's lowest ID."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, similarity=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages and recompute ``n_chars``. Every row is kept, even if its text becomes empty."""
    cleaned_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS), MIN_REPEAT_BYTES)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes.

    Upsampled copies keep the original document ID.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return shuffled_mix(docs, repetition_rates(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Return one row per piece, with its token IDs and sequence position."""
    return explode_pieces(pack_sequences(docs, default_tokenizer_path(), EOS_TOKEN_ID))


STAGES = [
    ("quality_rules", reject_outliers),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage writes Parquet that the next stage reads.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if success_markers := find(spark, output_root, f"{name}-*/_SUCCESS"):
            path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage(spark, docs, sf_dir).write.parquet(
                path := new_dir_path(spark, name, output_root)
            )
        docs = spark.read.parquet(escape_glob(path))
    return docs
