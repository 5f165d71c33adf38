"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a full corpus is too large for one machine. Following ERa (Mansour et al., 2011), suffixes
are partitioned by the shortest prefix whose subtree fits in a task, and the subtrees are built independently.
See the `suffixes` module for how suffixes are sampled and how repeats are derived from deep nodes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerspark.llm.frames import (
    DOCUMENT_KEY,
    digest,
    select_keyed_texts,
    hint_shuffle_hash,
    evaluate_once,
    stored,
    join_document_results,
    unnest_with_text,
)
from ledgerspark.llm.suffixes import (
    PREFIX_BITS,
    REPEAT_SCHEMA,
    SUFFIX_SCHEMA,
    maximal_repeats,
    sample_suffixes,
)
from ledgerspark.llm.words import extract_words_with_whitespace, extract_words
from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import SHUFFLE_TASKS_SETTING, scratch_scope, spread

_LEAF_KEY = ("head", "leaf")

# Lower bound on the subtree size limit when splitting further to balance load across tasks.
_MIN_LEAVES = 256


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, subtree_leaves: int = 4096
) -> DataFrame:
    """Remove passages that occur in an earlier document, preserving all rows and columns of `docs` (doc_id, text).

    A word is removed if it is part of `window` consecutive words that also occur in a document with a
    smaller ID. Matching uses the original input, so the first document containing a passage always keeps it.
    Adds `removed`, the maximal (start, end) spans as end-exclusive word offsets, and `n_removed`, their total
    length. `subtree_leaves` caps the number of leaves per subtree and does not affect the result.

    Texts with no repeated passage, including nulls, are unchanged. Rows with the same ID, such as duplicate
    rows, are not matched against each other, and rows with a null ID are excluded from matching. Added
    columns overwrite existing columns of the same name. Empty input returns an empty DataFrame.
    """
    docs_with_spans = join_document_results(
        docs, repeated_spans(docs, window, subtree_leaves)
    )
    text = col("row.text")
    spans = coalesce("spans", array())
    removed_count = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    cleaned_text = evaluate_once(
        extract_words_with_whitespace(text), lambda words: _remove_spans(words, spans)
    )
    return unnest_with_text(
        docs_with_spans,
        when(isnull("spans"), text).otherwise(cleaned_text),
        removed=spans,
        n_removed=removed_count,
    )


@scratch_scope(keep_last=True)
def repeated_spans(
    docs: DataFrame, window: int = 50, subtree_leaves: int = 4096
) -> DataFrame:
    """Return the document key and `spans` for each document that `remove_repeated_passages` would shorten."""
    texts = select_keyed_texts(docs).where(isnotnull("doc_id"))
    with scratch_scope(keep_last=True):
        suffixes = _prune_unshared_suffixes(
            stored(texts.mapInArrow(partial(sample_suffixes, window), SUFFIX_SCHEMA))
        )
    unique_suffixes = stored(_deduplicate_suffixes(suffixes))
    leaves_per_task = max(
        unique_suffixes.count()
        // int(docs.sparkSession.conf.get(SHUFFLE_TASKS_SETTING)),
        _MIN_LEAVES,
    )
    leaves = stored(
        _with_leaf_words(
            assign_partition_prefixes(
                unique_suffixes, min(subtree_leaves, leaves_per_task)
            ),
            texts,
        )
    )

    subtrees = spread(leaves.where(isnotnull("prefix")), "prefix").sortWithinPartitions(
        "prefix"
    )
    skewed_repeats = _find_skewed_repeats(leaves.where(isnull("prefix")), window)
    repeats = stored(
        subtrees.mapInArrow(partial(maximal_repeats, window), REPEAT_SCHEMA).union(
            skewed_repeats
        )
    )

    leaf_repeats = leaves.select(*_LEAF_KEY, "first_id").join(
        repeats, list(_LEAF_KEY), "left"
    )
    is_duplicate = col("doc_id") > col("first_id")
    start = col("start") + when(is_duplicate, 0).otherwise(col("repeat_start"))
    end = col("start") + when(is_duplicate, col("size")).otherwise(col("repeat_end"))
    span_bounds = (
        lookup(suffixes, leaf_repeats, _LEAF_KEY, "inner")
        .where(start.isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(start)).alias("starts"),
            sort_array(collect_list(end)).alias("ends"),
        )
    )
    return stored(
        span_bounds.select(
            *DOCUMENT_KEY,
            evaluate_once(struct("starts", "ends"), _merge_spans).alias("spans"),
        )
    )


def assign_partition_prefixes(leaves: DataFrame, subtree_leaves: int) -> DataFrame:
    """Assign each leaf the shortest `prefix` of its `head` that is shared by at most `subtree_leaves` leaves.

    The prefix is null for skewed heads, where even the full head exceeds that limit.
    """
    head = col("head")
    prefixes = array(
        *(
            xxhash64(lit(bits), shiftright(head, 64 - bits))
            for bits in PREFIX_BITS.values()
        ),
        head,
    )
    candidates = (
        leaves.groupBy(head)
        .count()
        .select("*", posexplode(prefixes).alias("level", "prefix"))
    )
    oversized_prefixes = (
        candidates.groupBy("prefix")
        .agg(F.sum("count").alias("leaves"))
        .where(col("leaves") > subtree_leaves)
    )
    required_levels = (
        lookup(candidates, oversized_prefixes, ["prefix"], "inner")
        .groupBy(head)
        .agg((F.max("level") + 1).alias("level"))
    )
    return (
        lookup(leaves, required_levels, ["head"])
        .withColumn("prefix", get(prefixes, zeroifnull("level")))
        .drop("level")
    )


def _prune_unshared_suffixes(suffixes: DataFrame) -> DataFrame:
    """Drop suffixes whose head occurs in only one document, since they diverge too early to be part of a repeat."""
    heads = suffixes.groupBy("head").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return stored(
        lookup(suffixes, heads.where("shared").select("head"), ["head"], "inner")
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Deduplicate identical suffixes into a single leaf, recording the earliest occurrence as `first`."""
    return suffixes.groupBy(*_LEAF_KEY, "lead", "size").agg(
        F.min(struct(*DOCUMENT_KEY, "start")).alias("first")
    )


def _with_leaf_words(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each leaf's `words`, extracted from the first document that contains it (`first_id`)."""
    leaves_by_doc = leaves.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(struct(*_LEAF_KEY, "prefix", "lead", "size", "first.start")).alias(
            "wanted"
        )
    )

    def add_words_to_leaves(words: Column) -> Column:
        def add_words(leaf: Column) -> Column:
            return leaf.withField(
                "words",
                array_join(F.slice(words, leaf["start"] + 1, leaf["size"]), " "),
            )

        return transform("wanted", add_words)

    source_docs = texts.join(
        hint_shuffle_hash(leaves_by_doc), list(DOCUMENT_KEY)
    ).dropDuplicates(list(DOCUMENT_KEY))
    leaves = source_docs.select(
        col("doc_id").alias("first_id"),
        inline_outer(evaluate_once(extract_words(col("text")), add_words_to_leaves)),
    )
    return leaves.drop("start")


def _find_skewed_repeats(leaves: DataFrame, window: int) -> DataFrame:
    """Return repeats (`REPEAT_SCHEMA`) for skewed heads, which have too many distinct leaves for one task.

    The prefix is extended to the full window. Each subtree is then a single node, so Spark can aggregate
    its minimum document ID without collecting its leaves in one task.
    """

    def hash_windows(words: Column) -> Column:
        starts = sequence(lit(1), col("size") - window + 1)
        return transform(
            starts, lambda start: digest(array_join(F.slice(words, start, window), " "))
        )

    window_hashes = posexplode_outer(
        evaluate_once(split("words", " "), hash_windows)
    ).alias("start", "node")
    leaf_windows = stored(leaves.select(*_LEAF_KEY, "first_id", window_hashes))
    node_min_ids = leaf_windows.groupBy("node").agg(F.min("first_id").alias("least_id"))
    duplicate_windows = lookup(leaf_windows, node_min_ids, ["node"], "inner").where(
        "first_id > least_id"
    )
    return duplicate_windows.groupBy(*_LEAF_KEY).agg(
        F.min("start").alias("repeat_start"),
        (F.max("start") + window).alias("repeat_end"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given as separately sorted `starts` and `ends` arrays."""
    starts, ends = spans["starts"], spans["ends"]
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(words: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(words))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "")
