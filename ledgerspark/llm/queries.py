"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from ledgerspark.llm.flow import Source, compute_capped_targets
from ledgerspark.llm.frames import stored
from ledgerspark.llm.grid_join import find_near_duplicate_vectors
from ledgerspark.llm.identifiers import CHECKED_KINDS
from ledgerspark.llm.jaccard import jaccard_join
from ledgerspark.llm.language import LanguageModel, identify_languages
from ledgerspark.llm.lines import remove_boilerplate
from ledgerspark.llm.mixing import Mixer
from ledgerspark.llm.packing import pack_pieces
from ledgerspark.llm.personal_data import find_personal_data
from ledgerspark.llm.substrings import remove_repeated_passages
from ledgerspark.llm.tokens import tokenize_into_pieces
from ledgerspark.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from ledgerspark.llm.words import word_count, extract_words
from ledgerspark.runtime import create_small_df
from ledgerspark.sources.datasets import table_path

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with its source's size and target."""
    doc_sizes = stored(
        read(spark, data_dir).select(
            "doc_id", "source", word_count(col("text")).alias("size")
        )
    )
    mixer = Mixer(doc_sizes, array("source"), col("size"))
    sizes = mixer.source_sizes()
    targets = compute_source_targets(mixer)
    schema = StructType.fromDDL("name string, source_size long, target double")
    sources = broadcast(
        create_small_df(
            spark, [(name, sizes[name], targets[name]) for name in sizes], schema
        )
    )
    mixed = mixer.mix(targets, MAX_EPOCHS, whole_documents=False)
    return mixed.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, and report the number removed per document."""
    return remove_boilerplate(read(spark, data_dir).select("doc_id", "source", "text"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to the character models."""
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share of the text. Training excludes the 20% holdout set."""
    docs = read(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("proportions").alias("n_languages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset after packing into sequences of at most 1024 tokens."""
    return build_sequence_layout(read(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining words."""
    cleaned = remove_repeated_passages(read(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn(
        "kept", coalesce(extract_words(col("text")), array())
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate matches, its cluster, and whether it is kept.

    Matching uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(read(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a hash of the rule-validated spans."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("checked", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checked_spans = F.filter(
        "spans", lambda span: span.kind.isin(*CHECKED_KINDS) & ~span.learned
    )
    return (
        find_personal_data(read(spark, data_dir))
        .withColumn("checked", checked_spans)
        .select(
            "doc_id",
            *map(count_spans, CHECKED_KINDS),
            sha2(format_spans("checked"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
            size(F.filter("spans", lambda span: span.learned))
            .cast("long")
            .alias("n_learned"),
        )
    )


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on `docs`, excluding the 20% holdout set."""
    return LanguageModel.fit(docs.where(~_is_held_out()))


def compute_source_targets(mixer: Mixer) -> dict[Source, float]:
    """Compute per-source targets that sum to the corpus size, assigning `SOURCE_WEIGHTS` round-robin."""
    sizes = mixer.source_sizes()
    return compute_capped_targets(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), sum(sizes.values()), MAX_EPOCHS
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token IDs with a checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
