"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from watchtally.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)

# Operators output token ids as binary columns of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Text bytes per batch. Larger batches have a higher share of repeated words, which are almost free to encode.
TOKENIZE_BATCH_BYTES = 8 * 2**20

# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LAST_BYTES = bytes(
    sorted(
        {
            chr(code_point).encode()[-1]
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        }
    )
)
_CHUNKS_PER_STRING, _STRINGS_PER_CALL = 64, 32
_BYTES_PER_SCAN = 2**18
_MAX_CACHE_BYTES = 32 * 2**20


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file from the driver. Return a function that tasks call to get their worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Cache the encoder in the broadcast value, which each worker reuses across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer never merges across pre-tokenization boundaries. Texts are therefore split into
    chunks at those boundaries, and only chunks missing from a bounded cache are encoded. Other tokenizers
    encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._borders = None
        if _is_plain_byte_level(self._tokenizer):
            added_tokens = {
                idx: token.content.encode()
                for idx, token in self._tokenizer.get_added_tokens_decoder().items()
            }
            id_to_token = {
                idx: token
                for token, idx in json.loads(definition)["model"]["vocab"].items()
            } | added_tokens
            self._n_bytes = np.zeros(max(id_to_token) + 1, np.int64)
            self._n_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
            self._borders = _build_boundary_table(b"".join(added_tokens.values()))
            self._known = pa.array([], pa.large_binary())
            self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``eos_id`` appended to each text, and the offset of each text."""
        if self._borders is None:
            sequences = [
                np.array(self._ids(text.as_py()), TOKEN_ID_DTYPE) for text in texts
            ]
            ids = np.concatenate(sequences)
            offsets = lengths_to_offsets(np.array(list(map(len, sequences))))
        else:
            ids, offsets = self._encode_by_chunks(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _BYTES_PER_SCAN):
            block = data[start : start + _BYTES_PER_SCAN + 1].astype(np.uint16)
            is_boundary[start + 1 : start + len(block)] = self._borders.take(
                block[:-1] << 8 | block[1:]
            )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._recall(chunks.dictionary).take(chunks.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Return token ids for distinct chunks, encoding and caching any cache misses.

        A full cache evicts its newer half, since frequent chunks accumulate in the older half.
        """
        while self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                cached[: len(cached) // 2] for cached in (self._known, self._known_ids)
            )
        # Build the hash table on the requested chunks, which are far fewer than the entries in a full cache.
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices[chunk_indices[hits]] = hits
        is_miss = cache_indices < 0
        misses = chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode_each(misses)])
        self._known = pa.concat_arrays([self._known, misses])
        return self._known_ids.take(cache_indices)

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        """Concatenate chunks at pre-tokenization boundaries, encode them, then split the ids by chunk byte offset."""
        data, offsets = flatten_bytes(chunks)
        should_split = np.ones(len(offsets), bool)
        should_split[1:-1] = ~self._borders[
            data[offsets[1:-1] - 1].astype(np.uint16) << 8 | data[offsets[1:-1]]
        ]
        should_split[::_CHUNKS_PER_STRING] = True
        strings = (
            to_binary_array(data, offsets[should_split])
            .cast(pa.large_string())
            .to_pylist()
        )
        id_batches = (
            np.array(self._ids(list(batch)), TOKEN_ID_DTYPE)
            for batch in batched(strings, _STRINGS_PER_CALL)
        )
        ids = np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *id_batches])
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), offsets)
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        is_pretokenized = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word
            for t in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_boundary_table(added_tokens: bytes) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that the pre-tokenizer splits regardless of context.

    Boundaries fall between an ASCII letter and a following ASCII non-letter, and at the start of whitespace.
    Added tokens are never split.
    """
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[letters, :128] = True
    is_boundary[:, letters] = False
    is_boundary[
        np.ix_(np.setdiff1d(np.arange(256), list(_WHITESPACE_LAST_BYTES)), list(b" \n"))
    ] = True
    is_boundary[:, list(added_tokens)] = False
    return is_boundary.ravel()
