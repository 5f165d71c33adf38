"""Word tokenization on ASCII whitespace and hashing of word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all, zeroifnull

from ledgerspark.llm.batches import sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"

_HASH_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_words_with_whitespace(text: Column) -> Column:
    """Extract words with their trailing whitespace, so concatenating a subset preserves line breaks."""
    return regexp_extract_all(text, lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flattened array of the words in `texts` and each text's offsets into it."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty).dictionary_encode(),
        sizes_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()],
    )


class HashedWords:
    """Prefix hashes over a batch of texts, for hashing any span of words in constant time."""

    def __init__(self, texts: pa.Array):
        words, self.bounds = split_words(texts)
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, len(words)), out=self._sums[1:])
        self._unshift = _powers(pow(_HASH_BASE, -1, 2**64), len(words))

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each non-empty word span."""
        return mix_hashes(
            (self._sums[stops] - self._sums[starts]) * self._unshift[starts]
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so the low bits are as well distributed as the high bits."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
