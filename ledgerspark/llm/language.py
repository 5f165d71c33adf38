"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each text is split into short segments that are assumed to be monolingual. Expectation-maximisation
estimates the language proportions, and a language is added to a document's mixture only if it
improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from ledgerspark.llm.batches import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    decode_strings,
    slice_by_text_size,
)
from ledgerspark.llm.frames import nest_row, unnest_row

UNDETERMINED = "und"
MODEL_BYTES = 512 * 2**20

_NGRAM_ORDERS = 4
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.01
_SEGMENT_CHARS = 32
_CHARS_PER_BATCH = 2**15
_EM_STEPS = 12
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, proportions: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams.

    The last column is a uniform distribution that represents languages not seen in training.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit the model on all of `docs` (text, lang), ignoring rows with a null lang or no letters.

        The model uses 1 MB per language regardless of corpus size. Raises ValueError if it exceeds `MODEL_BYTES`.
        """
        labelled = docs.select("text", col("lang").cast("string")).where(
            isnotnull("lang")
        )
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, bucket long, n long"
        )
        totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        profiles = totals.groupBy("lang").applyInArrow(
            _build_profile, "lang string, profile binary"
        )
        max_languages = MODEL_BYTES // (4 * _BUCKETS)
        profile_rows = profiles.orderBy("lang").take(max_languages + 1)
        if len(profile_rows) > max_languages:
            raise ValueError(
                f"The column lang holds over {max_languages} values; map them to language codes first."
            )
        unseen = np.full(_BUCKETS, -np.log(_BUCKETS), np.float32)
        log_probs = np.column_stack(
            [
                *(np.frombuffer(row["profile"], np.float32) for row in profile_rows),
                unseen,
            ]
        )
        log_probs[0] = 0
        return cls(tuple(row["lang"] for row in profile_rows), log_probs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add `proportions`, the primary language `lang_pred` and its `score` to every row of `docs` (text).

    `proportions` maps each detected language to its fraction of the text's letters, using `und` for text
    that matches no trained language. `lang_pred` is the trained language with the largest fraction, and
    `score` is that fraction. Each language after the first must improve the log-likelihood by `penalty`
    times the log of the letter count. Ties are broken alphabetically.

    Null texts and texts without letters get `und` with score 0, as does every text if the model has no
    languages. Rows are classified independently, existing columns with the same names are overwritten,
    and empty input produces empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = _letter_table()
        for batch in slice_by_text_size(
            pa.record_batch({"text": texts}) for texts in columns
        ):
            yield _classify_segments(
                _Segments(batch["text"], alphabet), log_probs_bc.value, labels, penalty
            )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    predictions = nest_row(docs, verdict=identify.asNondeterministic()("text"))
    return unnest_row(
        predictions,
        **{
            name: col("verdict")[name]
            for name in predictions.schema["verdict"].dataType.names
        },
    )


def select_mixtures(
    log_likelihoods: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Estimate each document's language proportions by greedy forward selection.

    `counts` gives the number of consecutive weighted segments per document, which must be at least one.
    Starting from the best single language, add the language with the highest potential gain for as long
    as the refitted mixture improves the log-likelihood by more than the document's penalty.
    """
    starts = sizes_to_offsets(counts)[:-1]
    one_hot = np.eye(log_likelihoods.shape[1])
    best_language = np.add.reduceat(log_likelihoods * weights[:, None], starts).argmax(
        axis=1
    )
    proportions = one_hot[best_language]
    current_ll = log_likelihoods[
        np.arange(len(weights)), np.repeat(best_language, counts)
    ]
    active_docs = np.arange(len(counts))
    for _ in range(len(one_hot) - 1):
        max_gain = np.add.reduceat(
            (log_likelihoods - current_ll[:, None]).clip(0) * weights[:, None], starts
        )
        max_gain[proportions > 0] = 0
        active_docs = active_docs[
            max_gain[active_docs].max(axis=1) > penalties[active_docs]
        ]
        if not len(active_docs):
            break
        indices = concat_ranges(starts[active_docs], counts[active_docs])
        sizes = counts[active_docs]
        initial = (
            proportions[active_docs] + one_hot[max_gain[active_docs].argmax(axis=1)]
        ) / 2
        trial, trial_ll = _expectation_maximisation(
            log_likelihoods[indices], weights[indices], sizes, initial
        )
        improved = (
            np.add.reduceat(
                (trial_ll - current_ll[indices]) * weights[indices],
                sizes_to_offsets(sizes)[:-1],
            )
            > penalties[active_docs]
        )
        current_ll[indices] = np.where(
            np.repeat(improved, sizes), trial_ll, current_ll[indices]
        )
        active_docs = active_docs[improved]
        proportions[active_docs] = trial[improved]
    return proportions


def _expectation_maximisation(
    log_likelihoods: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray,
    proportions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the refined proportions and each segment's log-likelihood under them. Zero proportions stay zero."""
    masked_ll = np.where(
        np.repeat(proportions > 0, counts, axis=0), log_likelihoods, -np.inf
    )
    max_ll = masked_ll.max(axis=1)
    likelihoods = np.exp(masked_ll - max_ll[:, None])
    starts = sizes_to_offsets(counts)[:-1]
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(proportions, counts, axis=0)
        proportions = np.add.reduceat(
            joint * (weights / joint.sum(axis=1))[:, None], starts
        )
        proportions /= proportions.sum(axis=1, keepdims=True)
    return proportions, max_ll + np.log(
        (likelihoods * np.repeat(proportions, counts, axis=0)).sum(axis=1)
    )


class _Segments:
    """Lowercased texts split into fixed-length segments of code points, with non-letters mapped to 0."""

    def __init__(self, texts: pa.Array, alphabet: np.ndarray):
        lowered = [text.lower() for text in decode_strings(texts)]
        self.counts = np.array(
            [(len(text) + _NGRAM_ORDERS) // _SEGMENT_CHARS + 1 for text in lowered]
        )
        padded = "".join(
            text.ljust(count * _SEGMENT_CHARS)
            for text, count in zip(lowered, self.counts)
        )
        self._points = alphabet.take(
            np.frombuffer((" " * _NGRAM_ORDERS + padded).encode("utf-32-le"), np.uint32)
        )

    def letters(self) -> np.ndarray:
        return np.count_nonzero(
            self._points[_NGRAM_ORDERS:].reshape(-1, _SEGMENT_CHARS), axis=1
        )

    def buckets(self) -> Iterator[np.ndarray]:
        """Yield, in batches of segments, the hash buckets of the n-grams of each order ending at each character.

        N-grams with no letters map to bucket 0.
        """
        for start in range(0, len(self._points) - _NGRAM_ORDERS, _CHARS_PER_BATCH):
            points = self._points[start : start + _NGRAM_ORDERS + _CHARS_PER_BATCH]
            hashes = np.zeros(
                (_NGRAM_ORDERS + 1, len(points) - _NGRAM_ORDERS), np.uint32
            )
            for lag in range(_NGRAM_ORDERS):
                hashes[lag + 1] = (
                    hashes[lag] + points[_NGRAM_ORDERS - lag : len(points) - lag]
                ) * np.uint32(0x9E3779B1)
            yield hashes[1:] >> (32 - _BUCKET_BITS)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each segment's log-likelihood per language.

        Values are averaged over the n-gram orders because every order covers the same characters.
        """
        by_char = (
            log_probs.take(buckets, axis=0).sum(axis=0) for buckets in self.buckets()
        )
        sums = [
            np.einsum("scl->sl", chars.reshape(-1, _SEGMENT_CHARS, log_probs.shape[1]))
            for chars in by_char
        ]
        return np.concatenate(sums, dtype=np.float64) / _NGRAM_ORDERS


def _letter_table() -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return points * np.strings.isalpha(points.view("U1"))


def _count_ngrams(batches: Batches) -> Batches:
    alphabet = _letter_table()
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in slice_by_text_size(batches):
        for language in batch["lang"].unique():
            for buckets in _Segments(
                batch["text"].filter(pc.equal(batch["lang"], language)), alphabet
            ).buckets():
                np.add.at(counts[language.as_py()], buckets.ravel(), 1)
    for language, totals in counts.items():
        observed = np.flatnonzero(totals[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "bucket": observed,
                "n": totals[observed],
            }
        )


def _build_profile(counts: pa.Table) -> pa.Table:
    histogram = np.bincount(
        counts["bucket"].to_numpy(), counts["n"].to_numpy(), _BUCKETS
    )
    profile = np.log(
        (1 - _SMOOTHING) * histogram / histogram.sum() + _SMOOTHING / _BUCKETS
    ).astype(np.float32)
    return pa.table({"lang": counts["lang"][:1], "profile": [profile.tobytes()]})


def _classify_segments(
    segments: _Segments, log_probs: np.ndarray, labels: np.ndarray, penalty: float
) -> pa.StructArray:
    letters = segments.letters()
    starts = sizes_to_offsets(segments.counts)[:-1]
    counts = np.add.reduceat(letters > 0, starts)
    has_letters = counts > 0
    proportions = np.zeros((len(counts), len(labels)))
    primary = np.full(len(counts), len(labels) - 1)
    if has_letters.any() and len(labels) > 1:
        likelihoods = segments.log_likelihoods(log_probs)[letters > 0]
        weights = letters[letters > 0] / _SEGMENT_CHARS
        penalties = penalty * np.log1p(np.add.reduceat(letters, starts)[has_letters])
        proportions[has_letters] = select_mixtures(
            likelihoods, weights, counts[has_letters], penalties
        )
        known_proportions = proportions[has_letters, :-1]
        fallback = np.add.reduceat(
            likelihoods[:, :-1], sizes_to_offsets(counts[has_letters])[:-1]
        ).argmax(axis=1)
        primary[has_letters] = np.where(
            known_proportions.any(axis=1), known_proportions.argmax(axis=1), fallback
        )
    detected = proportions > 0
    keys = pa.array(labels[np.nonzero(detected)[1]], pa.string())
    fields = {
        "lang_pred": pa.array(labels[primary], pa.string()),
        "score": pa.array(proportions[np.arange(len(primary)), primary]),
        "proportions": pa.MapArray.from_arrays(
            sizes_to_offsets(detected.sum(axis=1)),
            keys,
            pa.array(proportions[detected]),
        ),
    }
    return pa.record_batch(fields).to_struct_array()
