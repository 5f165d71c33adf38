"""Detect personal data (PII) with Snowball-style bootstrapping (Agichtein and Gravano, 2000).

Seed values are used to score the lexical patterns around them. Patterns that mostly extract one kind are
trusted, and the other values they extract are added to the seeds for the next iteration over the pattern-value
graph. The texts are then rescanned for trusted patterns and their values, and scoring repeats until convergence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    product,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerspark.llm.batches import Batches, decode_strings, slice_by_text_size
from ledgerspark.llm.frames import stored
from ledgerspark.llm.identifiers import (
    HASH,
    KINDS,
    SLOT,
    VALUE_BUCKETS,
    SearchHints,
    mentions,
)
from ledgerspark.llm.lead_screen import HintPrefilter
from ledgerspark.operators.joins import lookup

_SCAN_SCHEMA = """
    doc_id long,
    mentions array<struct<start int, end int, kind string, value string, patterns array<string>, origin string>>
"""


@dataclass(frozen=True)
class BootstrapSettings:
    """Pattern scoring and stopping parameters for bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its values of that kind divided by its
    total evidence. Each distinct known value adds 1 to the evidence. An unknown value adds `unknown_weight`,
    since it may be a true match. `doubt` is a smoothing term added to the evidence so that a few chance
    matches cannot reach `min_confidence`.
    Bootstrapping runs until an iteration finds no new values, or up to `iterations` times if set.
    """

    iterations: int | None = None
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return doc_id and PII `spans` (kind, start, end, confidence, learned) for each row of `docs` (doc_id, text).

    Rule-based matches for email addresses, IPv4 addresses, card numbers, phone numbers and secret assignments
    serve as seeds; `seeds` (value, kind) can add known values of any kind. Spans that the rules missed are
    flagged as `learned`. Offsets are in code points and end-exclusive, and spans are sorted by start and then
    by `KINDS` order. If two kinds tie for a value, the one that sorts last alphabetically is chosen.

    A pattern's slot matches a token, a sequence of digit groups, a word or a sequence of capitalised words.
    User-supplied seeds match wherever they occur as whole tokens within a line. When learned spans are
    nested, only the outermost is kept.

    Null and empty texts have no spans. Duplicate rows and rows with a null ID each get their own result,
    and duplicates add no evidence. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    user_seeds = (
        None
        if seeds is None
        else seeds.select(col("value").cast("string"), "kind").dropna()
    )
    scanned, known_values = _scan_until_converged(docs, user_seeds, settings)
    candidates = (
        scanned.select("row", inline("mentions")).where(isnull("kind")).drop("kind")
    )
    matched_spans = _drop_nested_spans(
        lookup(candidates, known_values, ["value"], "inner")
    )
    learned = matched_spans.groupBy("row").agg(
        collect_list(
            _sortable_span(
                struct("kind", "start", "end"), col("confidence"), learned=True
            )
        ).alias("learned")
    )
    rule_mentions = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    rule_spans = scanned.select(
        "row",
        "doc_id",
        transform(
            rule_mentions, lambda mention: _sortable_span(mention, lit(1.0))
        ).alias("ruled"),
    )
    spans = sort_array(concat("ruled", coalesce("learned", array())))
    return rule_spans.join(learned, "row", "left").select(
        "doc_id", spans["span"].alias("spans")
    )


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Propagate labels from `seeds` (value, kind) along `edges` (pattern, value).

    Returns two DataFrames: (value, kind, confidence) for the seeds and all discovered values, and the
    patterns that were trusted in any iteration. Each value keeps its highest-confidence label across
    iterations, so the discovered set grows monotonically and the loop terminates.
    """
    edges = stored(edges.distinct())
    deduplicated_seeds = (
        seeds.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    )
    known_values = seeds = stored(deduplicated_seeds.withColumn("confidence", lit(1.0)))
    non_seed_edges = stored(
        lookup(edges, seeds.select("value"), ["value"], "left_anti")
    )
    discovered = seeds.limit(0)
    all_trusted_patterns = edges.select("pattern").limit(0)
    discovered_count = 0
    for _ in islice(count(), settings.iterations):
        trusted_patterns = stored(
            select_trusted_patterns(edges, known_values, settings)
        )
        trusted_edges = lookup(non_seed_edges, trusted_patterns, ["pattern"], "inner")
        noisy_or = F.round(1 - product(1 - col("confidence")), 6)
        kind_scores = (
            trusted_edges.groupBy("value", "kind")
            .agg(noisy_or.alias("confidence"))
            .union(discovered)
        )
        best_labels = kind_scores.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        discovered = stored(best_labels.select("value", "best.kind", "best.confidence"))
        known_values = seeds.union(discovered)
        all_trusted_patterns = all_trusted_patterns.union(
            trusted_patterns.select("pattern")
        )
        previous_count = discovered_count
        discovered_count = discovered.count()
        if discovered_count == previous_count:
            break
    return known_values, all_trusted_patterns.distinct()


def select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return (pattern, kind, confidence) for patterns that reach `min_confidence` when scored on `known_values`."""
    weight = when(isnull("kind"), settings.unknown_weight).otherwise(1.0)
    kind_stats = (
        lookup(edges, known_values, ["value"])
        .groupBy("pattern", "kind")
        .agg(
            F.round(F.sum("confidence"), 6).alias("support"),
            F.sum(weight).alias("evidence"),
        )
    )
    pattern_stats = kind_stats.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        (F.sum("evidence") + settings.doubt).alias("evidence"),
    )
    scored = pattern_stats.select(
        "pattern",
        "best.kind",
        F.round(expr("best.support / evidence"), 6).alias("confidence"),
    )
    return scored.where(col("confidence") >= settings.min_confidence)


def _scan_until_converged(
    docs: DataFrame, user_seeds: DataFrame | None, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Rescan until the search hints yield no new mentions, then return the scanned rows and the known values.

    Each bootstrap restarts from the seeds, so a pattern that turns out to match ordinary words is no longer trusted.
    """

    def scan_and_count(hints: SearchHints) -> tuple[DataFrame, tuple]:
        df = stored(_scan(docs, hints).withColumn("row", monotonically_increasing_id()))
        return df, tuple(
            df.select(inline("mentions"))
            .agg(F.count("*"), count_if(is_hash_match))
            .first()
        )

    is_hash_match = col("origin") == HASH
    is_slot_match = col("origin") == SLOT
    search_values = None if user_seeds is None else user_seeds.select("value")
    hints = (
        SearchHints((), (), ()) if search_values is None else _leads([], search_values)
    )
    scanned, mention_counts = scan_and_count(hints)
    search_value_count = (
        0 if search_values is None else search_values.distinct().count()
    )
    while True:
        all_mentions = scanned.select(inline("mentions"))
        rule_seeds = all_mentions.select("value", "kind")
        valid_mentions = all_mentions.where(~is_hash_match)
        if search_values is not None:
            valid_mentions = valid_mentions.union(
                lookup(
                    all_mentions.where(is_hash_match),
                    search_values,
                    ["value"],
                    "left_semi",
                )
            )
        edges = valid_mentions.select(explode("patterns").alias("pattern"), "value")
        known_values, trusted_patterns = bootstrap(
            edges,
            rule_seeds if user_seeds is None else rule_seeds.union(user_seeds),
            settings,
        )

        slot_values = lookup(
            all_mentions.where(is_slot_match).select("value"),
            known_values.select("value"),
            ["value"],
            "left_semi",
        )
        search_values = stored(
            (
                slot_values
                if search_values is None
                else slot_values.union(search_values)
            ).distinct()
        )
        context_patterns = trusted_patterns.where(
            col("pattern").contains("<*>")
        ).collect()
        expanded_hints = hints | _leads(
            [pattern for (pattern,) in context_patterns], search_values
        )
        previous_counts = mention_counts, search_value_count
        if len(expanded_hints) > len(hints):
            scanned, mention_counts = scan_and_count(hints := expanded_hints)
        if (
            mention_counts,
            search_value_count := search_values.count(),
        ) == previous_counts:
            return scanned, known_values


def _leads(patterns: list[str], values: DataFrame) -> SearchHints:
    signature = struct(substring("value", 1, 1), length("value"))
    bucket = crc32(col("value").cast("binary")) % VALUE_BUCKETS
    signatures, buckets = values.agg(
        collect_set(signature), collect_set(bucket)
    ).first()
    return SearchHints(patterns, map(tuple, signatures), buckets)


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("reach", F.max("end").over(preceding_window)).where(
        col("end") > zeroifnull("reach")
    )


def _scan(docs: DataFrame, hints: SearchHints) -> DataFrame:
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    mentions_type = to_arrow_type(schema["mentions"].dataType)

    def scan_batches(batches: Batches) -> Batches:
        prefilter = HintPrefilter(hints)
        for batch in slice_by_text_size(batches):
            texts = decode_strings(batch["text"])
            candidate_lines = prefilter.promising_lines(texts)
            batch_mentions = [
                list(map(tuple, mentions(text, hints, candidate_lines)))
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "mentions": pa.array(batch_mentions, mentions_type),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, schema
    )


def _sortable_span(
    mention: Column, confidence: Column, learned: bool = False
) -> Column:
    """Wrap a span in a struct whose leading fields are its sort keys: start offset and kind rank."""
    span_fields = (mention[name].alias(name) for name in ("kind", "start", "end"))
    span = struct(
        *span_fields, confidence.alias("confidence"), lit(learned).alias("learned")
    )
    rank = array_position(lit(list(KINDS)), mention["kind"])
    return struct(
        mention["start"].alias("start"), rank.alias("rank"), span.alias("span")
    )
