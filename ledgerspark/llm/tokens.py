"""Tokenize documents and split them into pieces that fit a model's context window."""

from __future__ import annotations

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from ledgerspark.llm.batches import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    decode_strings,
    slice_by_text_size,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 2**24
_CHUNKS_PER_CALL = 100
_PUNCTUATION = b".,;:!?"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text) into pieces (doc_id, piece, start, length, ids).

    Each document is encoded with `tokenizer_file`, a `tokenizers` file that only needs to exist on the
    driver, and terminated with `end_id`. It is split only if it exceeds `max_tokens`, in which case any
    remainder goes in the first piece. `start` is the piece's token offset within the document, and `ids`
    holds its token IDs as little-endian unsigned 32-bit integers.

    A null or empty text produces only `end_id`. Duplicate rows and rows with a null ID are processed like
    any other row. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    tokenize = partial(_tokenize_batches, definition, end_id, max_tokens)
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word when doing so cannot change the output.

    A plain byte-level tokenizer always starts a new token at a space or punctuation mark that follows a
    letter. Texts are split at these boundaries, and each chunk's token IDs are stored in a size-limited cache.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. `texts` must be non-null, valid UTF-8."""
        if self._token_bytes is None:
            return self._ask([[text] for text in decode_strings(texts)])
        text_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        split_points = _find_safe_split_points(
            np.frombuffer(text_bytes, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(text_bytes)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        chunk_indices = dict_encoded.indices[len(self._known) :]
        cache_misses = dict_encoded.dictionary[len(self._known) :]
        words = (
            cache_misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, _ = self._ask(
            [
                words[i : i + _CHUNKS_PER_CALL]
                for i in range(0, len(words), _CHUNKS_PER_CALL)
            ]
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(pc.binary_length(cache_misses).to_numpy()),
        )
        all_ids = pa.concat_arrays(
            [self._known_ids, pa.LargeListArray.from_arrays(offsets, ids)]
        )
        if self._known.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, all_ids
        return all_ids.take(chunk_indices)

    def _ask(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = [np.array(encode([sequence])[0].ids, ID_TYPE) for sequence in sequences]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), sizes_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by token ID, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        definition["model"].get("type") == "BPE"
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"].encode()) & set(b" " + _PUNCTUATION)
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _find_safe_split_points(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    is_split_point = np.zeros(len(text_bytes) + 1, bool)
    is_letter = (text_bytes | 0x20) - np.uint8(ord("a")) < 26
    # The two-byte characters U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter[1:] |= (text_bytes[:-1] == 0xC3) & ((text_bytes[1:] | 0x20) != 0xB7)
    is_punctuation = np.logical_or.reduce([text_bytes == byte for byte in _PUNCTUATION])
    is_visible = is_letter | (text_bytes - np.uint8(0x21) < 0x5E)
    is_split_point[1:-1] = (is_visible[:-1] & (text_bytes[1:] == 0x20)) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _tokenize_batches(
    definition: Broadcast, end_id: int, max_tokens: int, batches: Batches
) -> Batches:
    encoder = None
    for batch in slice_by_text_size(batches, 2**22):
        encoder = encoder or CachingEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * max_tokens
        )
        lengths = np.minimum(ends, max_tokens)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                ).cast(pa.binary()),
            }
        )
