"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from ledgerspark.llm import queries
from ledgerspark.llm.frames import nest_row, unnest_row, stored
from ledgerspark.llm.jaccard import drop_near_duplicates
from ledgerspark.llm.language import identify_languages
from ledgerspark.llm.lines import remove_boilerplate
from ledgerspark.llm.mixing import Mixer, explode_epochs
from ledgerspark.llm.words import WORD_PATTERN, word_count
from ledgerspark.runtime import scratch_scope

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one known language. Duplicate rows get the same result.

    Null texts and texts without letters are dropped. If no row has a `lang` to train on, all rows are dropped.
    """
    scored_df = identify_languages(
        nest_row(docs, text=col("text")), queries.train_language_model(docs)
    )
    return unnest_row(scored_df.where(col("score") >= MIN_LANGUAGE_SHARE))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, then drop documents that are null or have no words left.

    Each line is kept in its first document so that a widely copied article is not removed entirely.
    """
    return remove_boilerplate(docs, keep_first=True, counts=False).where(
        col("text").rlike(WORD_PATTERN)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and repeated rows, keeping the smallest id in each group.

    Null and blank texts are never grouped as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight and return one row per full copy, so a document appears up to three times.

    Null is a separate source, texts without words are never sampled, and duplicate rows get the same result.
    """
    nested_df = nest_row(docs, doc_id=col("doc_id"))
    mixer = Mixer(nested_df, array("row.source"), word_count(col("row.text")))
    return unnest_row(
        explode_epochs(
            mixer.mix(queries.compute_source_targets(mixer), queries.MAX_EPOCHS)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in sequences of at most 1024 tokens. Null text counts as empty."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(keep_last=True):
            docs = stored(stage(spark, docs, sf_dir))
    return docs
