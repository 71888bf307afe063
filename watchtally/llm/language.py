"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    greatest,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)

from watchtally.functions.json_text import nested_literal
from watchtally.llm.common.batches import Columns, map_batches, rebatch_by_bytes
from watchtally.llm.common.tables import doc_id, sanitized_text

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_COMPRESSION_LEVEL = 5
# Pre-sample each language to about this multiple of the target size, so ranking stays bounded for frequent languages.
_OVERSAMPLING = 2
# A compressor soon prefers matches in the text's own history over the dictionary, so reset it after this many bytes.
_CHUNK_BYTES = 4096
# Map ASCII digits, punctuation and whitespace to spaces, since they carry little information about the language.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def learn_dictionaries(
    labelled_docs: DataFrame,
    docs_per_language: int = 512,
    excerpt_chars: int = 256,
    most_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content zstandard dictionary for each ``lang`` in ``labelled_docs``, most frequent language first.

    A dictionary is a sample of the language: ``excerpt_chars`` characters from the middle of each of up to
    ``docs_per_language`` texts, sampled by hash. Excerpts are deduplicated, and those classified as another language
    are dropped. Rows with a null ``lang``, or whose ``text`` has no letters, are never sampled. To bound the model
    size, raises ``ValueError`` if there are more than ``most_languages`` labels.
    """
    training_docs = labelled_docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), doc_id(), sanitized_text()
    )
    frequencies = dict(training_docs.groupBy("lang").count().take(most_languages + 1))
    if len(frequencies) > most_languages:
        raise ValueError(
            f"there are more than {most_languages} languages; raise most_languages"
        )

    excerpt_start = (
        greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    )
    frequency = nested_literal(frequencies, "map<string,double>")[col("lang")]
    with_sample_key = training_docs.withColumn(
        "draw", frequency * (xxhash64("doc_id") / 2.0**64 + 0.5)
    )
    candidates = with_sample_key.where(
        col("draw") <= _OVERSAMPLING * docs_per_language
    ).where(col("text").rlike(_LETTER_PATTERN))
    excerpts = candidates.select(
        "lang", "draw", substring("text", excerpt_start, excerpt_chars).alias("excerpt")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    sampled_excerpts = excerpts.withColumn("place", rank).where(
        col("place") <= docs_per_language
    )
    samples = dict(
        sampled_excerpts.groupBy("lang")
        .agg(array_sort(collect_set("excerpt")))
        .collect()
    )
    languages = sorted(samples, key=lambda lang: (-frequencies[lang], lang))
    normalized = [_normalize_texts(pa.array(samples[lang])) for lang in languages]
    return {
        lang: b"".join(map(bytes.rstrip, texts))
        for lang, texts in zip(languages, _drop_mislabelled_samples(normalized))
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify each text's language by compressing all its lowercased words with every dictionary.

    Returns one row per input row, including null and duplicate ids. Only ``doc_id`` and ``text`` are read.

    - ``closest``: the language that compresses best. Ties go to the first in ``dictionaries``.
    - ``margin``: the fraction of bytes saved over the runner-up, from 0 to 1. Compression without a dictionary is
      always included as a baseline, so the margin is defined even for a single language.
    - ``language``: ``closest``, or ``und`` if the margin is below ``min_margin``, as for very short or mixed texts
      and unknown languages.

    Null texts, texts without letters, and all texts if ``dictionaries`` is empty, are ``und`` with margin 0.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        labels = np.array([*broadcast_dictionaries.value, UNDETERMINED], object)
        compressors = [
            _create_compressor(content)
            for content in [*broadcast_dictionaries.value.values(), b""]
        ]
        for batch in rebatch_by_bytes(batches):
            best = np.full(len(batch), -1)
            margin = np.zeros(len(batch))
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
            )
            if broadcast_dictionaries.value and len(valid_rows):
                best[valid_rows], margin[valid_rows] = _select_best_compressor(
                    _normalize_texts(batch["text"].take(valid_rows)), compressors
                )
            accepted = np.where(margin >= min_margin, best, -1)
            yield {
                "doc_id": batch["doc_id"],
                "language": labels[accepted],
                "closest": labels[best],
                "margin": margin,
            }

    schema = "doc_id long, language string, closest string, margin double"
    return map_batches(
        docs.select(doc_id(), sanitized_text()), classify_batches, schema
    )


def _drop_mislabelled_samples(samples: list[list[bytes]]) -> list[list[bytes]]:
    """Drop excerpts misclassified under two-fold cross-validation, such as mislabelled texts and quotations.

    A language keeps all its excerpts if none of them pass.
    """
    valid_samples = [[] for _ in samples]
    for fold in (0, 1):
        compressors = [
            _create_compressor(b"".join(excerpts[1 - fold :: 2]))
            for excerpts in [*samples, []]
        ]
        for lang_index, excerpts in enumerate(samples):
            predicted, _ = _select_best_compressor(excerpts[fold::2], compressors)
            valid_samples[lang_index] += compress(
                excerpts[fold::2], predicted == lang_index
            )
    return [valid or excerpts for valid, excerpts in zip(valid_samples, samples)]


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY).split())
        for text in lowercased
    ]


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(text[start : start + _CHUNK_BYTES]))
        for start in range(0, len(text), _CHUNK_BYTES)
    )


def _select_best_compressor(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best compressor for each text, and its margin over the runner-up.

    The last compressor is a baseline: it counts towards the margin but is never selected.
    """
    sizes = np.array(
        [
            [_compressed_size(text, compressor) for text in texts]
            for compressor in compressors
        ],
        float,
    )
    best = sizes[:-1].argmin(axis=0)
    text_indices = np.arange(len(texts))
    best_sizes = sizes[best, text_indices]
    sizes[best, text_indices] = np.inf
    return best, np.maximum(1 - best_sizes / sizes.min(axis=0), 0)
