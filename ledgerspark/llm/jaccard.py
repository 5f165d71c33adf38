"""Jaccard similarity self-join over word n-grams, using MinHash LSH banding.

Texts that share an LSH bucket are candidates. Candidates are grouped by home bucket, each group is split
into bounded-size blocks, and a task verifies one block against itself or against probe rows from other blocks.

A group that exceeds one block has a core: the texts close enough to a pivot that the triangle inequality
guarantees they are all linked. Comparing them with the pivot avoids pairwise comparisons within the core.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from ledgerspark.llm.batches import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    slice_by_text_size,
    rebatch_by_key,
)
from ledgerspark.llm.frames import (
    digest,
    nest_row,
    hint_shuffle_hash,
    unnest_row,
    stored,
)
from ledgerspark.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    resolve_duplicate_classes,
    deduplicate_by_digest,
)
from ledgerspark.llm.words import HashedWords, mix_hashes
from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import spread

_GRAMS_AT_ONCE = 2048
_VISIT = ("node", "share", "lot", "block", "host")


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for MinHash LSH and candidate verification.

    `recall` is the probability that a pair exactly at `threshold` shares a bucket; it is higher for more
    similar pairs. A signature has at most `max_hashes` values. A task compares two blocks at a time, each
    holding about `block_texts` texts or `block_grams` n-grams, whichever limit is reached first.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    seed: int = 0
    block_texts: int = 512
    block_grams: int = 2**19

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) with the longest bands that meet the target recall, to minimise false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            if (1 - match_prob) ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return doc_id, n_links, class_id and kept for each row of `docs` (doc_id, text).

    Two rows are linked if the Jaccard similarity of their word n-gram sets meets the threshold; every
    link is verified on the full sets. `n_links` counts directly linked rows, `class_id` is the smallest
    id in the row's connected component, and `kept` is true when it equals the row's own id.

    A text with fewer than n words is a single n-gram. Null and blank texts are never linked. Duplicate
    rows are linked to each other. A row with a null id is linked as usual, but is kept only if every id
    in its class is null. Other columns are ignored, and empty input produces empty output.
    """
    classes = _find_duplicate_classes(
        docs, settings, core_similarity=(1 + settings.threshold) / 2
    )
    classes = classes.withColumn("class_id", coalesce("leader.first_id", "doc_id"))
    is_canonical = col("doc_id").eqNullSafe(col("class_id"))
    return classes.select(
        "doc_id",
        zeroifnull("n_links").alias("n_links"),
        "class_id",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` class, the one with the smallest id, with all its columns."""
    canonical_key = _row_key(
        coalesce("leader.first_id", "doc_id"), coalesce("leader.digest", "digest")
    )
    # Link counts are unused here, so core members only need to match the pivot, not each other.
    canonical_keys = (
        _find_duplicate_classes(docs, settings, core_similarity=settings.threshold)
        .select(canonical_key.alias("key"))
        .distinct()
    )
    rows = nest_row(docs, key=_row_key(col("doc_id"), digest(col("text"))))
    return unnest_row(
        rows.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def _find_duplicate_classes(
    docs: DataFrame, settings: JaccardSettings, core_similarity: float
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), digest(col("text")).alias("digest"), "text"
    )
    signature_fn = partial(_compute_signatures, settings, settings.banding())
    signatures = stored(
        texts.mapInArrow(
            signature_fn, "doc_id long, digest binary, grams long, buckets array<long>"
        )
    )
    nodes = deduplicate_by_digest(signatures.where("grams > 0"), "doc_id")
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    members = stored(
        lookup(
            entries,
            entries.groupBy("bucket").count().where("count > 1"),
            ["bucket"],
            "inner",
        )
    )

    candidates = stored(
        _with_texts(nodes.join(_assign_home_buckets(members), "node"), texts, settings)
    )
    cores = stored(_find_core_members(candidates, settings.n, core_similarity))
    tiled_candidates = candidates.join(_tiles(candidates, cores, members), "node")
    tiles = spread(
        tiled_candidates.select("node", "copies", "text", inline("seats")), "tile"
    )
    verified = tiles.sortWithinPartitions("tile", "guest").mapInArrow(
        partial(_verify_candidates, settings), LINK_COUNT_SCHEMA
    )

    core_sizes = cores.groupBy("root").agg(F.sum("copies").alias("size"))
    core_links = lookup(cores, core_sizes, ["root"], "inner").selectExpr(
        "node", "size - copies AS links", "root"
    )
    return lookup(
        signatures.select("doc_id", "digest"),
        resolve_duplicate_classes(nodes, verified.union(core_links)),
        ["digest"],
    )


def _assign_home_buckets(members: DataFrame) -> DataFrame:
    """Compute each candidate's `collisions` and `home`, the largest bucket of any text it collides with."""
    largest_buckets = members.groupBy("node").agg(
        F.max(struct("count", "bucket")).alias("home")
    )
    bucket_homes = (
        members.join(largest_buckets, "node")
        .groupBy("bucket")
        .agg(F.max("home").alias("home"))
    )
    by_node = lookup(members, bucket_homes, ["bucket"], "inner").groupBy("node")
    return by_node.agg(F.max("home").alias("home"), F.sum("count").alias("collisions"))


def _with_texts(
    nodes: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Add each node's `text`, its fraction of a block's capacity (`share`) and a partitioning hash (`lot`)."""
    share = greatest(
        col("grams") / settings.block_grams, lit(1 / settings.block_texts)
    ).alias("share")
    build_side = hint_shuffle_hash(nodes.withColumnRenamed("first_id", "doc_id"))
    joined = lookup(texts, build_side, ["doc_id", "digest"], "inner", nulls_match=True)
    enriched = joined.select(
        "node",
        "copies",
        "home",
        "collisions",
        "text",
        share,
        xxhash64("digest").alias("lot"),
    )
    return enriched.dropDuplicates(["node"])


def _find_core_members(candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """Return (node, copies, root) for candidates in multi-block groups that meet `similarity` with the pivot.

    The pivot, `root`, is the node with the most collisions in its group.
    """
    groups = candidates.groupBy("home").agg(
        max_by("node", struct("collisions", "lot")).alias("node"),
        F.sum("share").alias("blocks"),
    )
    pivots = candidates.join(groups.where("blocks > 1").select("node"), "node")
    pairs = lookup(
        candidates,
        pivots.selectExpr("home", "node AS root", "text AS pivot"),
        ["home"],
        "inner",
    )
    filter_fn = partial(_filter_near_pivot, n, similarity)
    return pairs.select("node", "copies", "root", "text", "pivot").mapInArrow(
        filter_fn, "node long, copies long, root long"
    )


def _tiles(candidates: DataFrame, cores: DataFrame, members: DataFrame) -> DataFrame:
    """Return each candidate's tile assignments (`seats`).

    Two candidates that share a bucket but not a core are compared in exactly one tile.

    Each home bucket's candidates form a core and a non-core subgroup (`house`). A candidate probes all
    blocks of the later subgroups it shares a bucket with and, unless it is in a core, the later blocks
    of its own subgroup. A block with many probe rows (`guest`) is replicated across several tiles.
    """
    flagged = candidates.join(cores.select("node", "root"), "node", "left")
    subgroup = struct("home", isnotnull("root").alias("is_core")).alias("house")
    partitioned = _split_groups(
        flagged.select("node", "share", "lot", subgroup), "house"
    )
    block_rows = stored(partitioned.withColumn("block", struct("house", "part")))

    bucket_rows = members.join(block_rows, "node")
    targets = bucket_rows.selectExpr(
        "bucket", "struct(house, parts) AS host"
    ).distinct()
    cross_group = lookup(bucket_rows, targets, ["bucket"], "inner").where(
        "host.house > house"
    )
    within_group = block_rows.where("NOT house.is_core").withColumn(
        "host", struct("house", "parts")
    )
    target_part = explode(sequence(lit(0), col("host.parts") - 1))
    comparisons = (
        cross_group.select(*_VISIT)
        .distinct()
        .union(within_group.select(*_VISIT))
        .withColumn("part", target_part)
        .withColumn("host", struct("host.house", "part"))
        .where("host > block")
    )
    probe_rows = _split_groups(
        stored(comparisons.selectExpr("node", "share", "lot", "host AS block")), "block"
    )

    replicated_rows = lookup(
        block_rows.drop("part"),
        probe_rows.select("block", "part").distinct(),
        ["block"],
        "inner",
    )
    assignments = (
        _assign_tiles(within_group.withColumn("part", lit(-1)), guest=False)
        .union(_assign_tiles(replicated_rows, guest=False))
        .union(_assign_tiles(probe_rows, guest=True))
    )
    return assignments.groupBy("node").agg(collect_list("seat").alias("seats"))


def _split_groups(rows: DataFrame, group_col: str) -> DataFrame:
    """Hash-partition each group's rows into ceil(sum(share)) parts, numbered by `part`."""
    parts = rows.groupBy(group_col).agg(ceil(F.sum("share")).alias("parts"))
    return lookup(rows, parts, [group_col], "inner").withColumn(
        "part", pmod(xxhash64(group_col, "lot"), col("parts"))
    )


def _assign_tiles(rows: DataFrame, guest: bool) -> DataFrame:
    assignment = struct(
        xxhash64("block", "part").alias("tile"), lit(guest).alias("guest")
    )
    return rows.select("node", assignment.alias("seat"))


def _row_key(doc_id: Column, text_digest: Column) -> Column:
    return concat_ws(":", doc_id, F.hex(text_digest))


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the n-gram hashes of all texts, and the n-gram count per text."""
    words = HashedWords(texts)
    sizes = np.diff(words.bounds)
    counts = np.maximum(sizes - n + 1, sizes > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return (
        words.between(starts, starts + np.repeat(np.minimum(sizes, n), counts)),
        counts,
    )


def _compute_signatures(
    settings: JaccardSettings, banding: tuple[int, int], batches: Batches
) -> Batches:
    multipliers = np.random.default_rng(settings.seed).integers(
        2**64, size=banding, dtype=np.uint64
    ) | np.uint64(1)
    for batch in slice_by_text_size(batches, 2**19):
        grams, counts = _hash_ngrams(batch["text"], settings.n)
        starts = sizes_to_offsets(counts)[:-1][counts > 0]
        buckets = np.zeros((len(multipliers), len(starts)), np.uint64)
        permuted = np.empty_like(grams)
        for bucket, band in zip(buckets, multipliers):
            for multiplier in band:
                min_hashes = np.minimum.reduceat(
                    np.multiply(grams, multiplier, out=permuted), starts
                )
                bucket[:] = mix_hashes(bucket + min_hashes)
        bucket_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts > 0) * len(buckets),
            buckets.T.ravel().view(np.int64),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "grams": counts,
                "buckets": bucket_lists,
            }
        )


def _filter_near_pivot(n: int, similarity: float, batches: Batches) -> Batches:
    def build_ngram_sets(texts: pa.Array) -> list[np.ndarray]:
        grams, counts = _hash_ngrams(texts, n)
        return [
            np.unique(text_grams)
            for text_grams in np.split(grams, sizes_to_offsets(counts)[1:-1])
        ]

    def is_similar(text_grams: np.ndarray, pivot_grams: np.ndarray) -> bool:
        overlap = len(np.intersect1d(text_grams, pivot_grams, assume_unique=True))
        return overlap / (len(text_grams) + len(pivot_grams) - overlap) >= similarity

    for batch in slice_by_text_size(batches):
        pivots = batch["pivot"].dictionary_encode()
        pivot_sets = map(
            build_ngram_sets(pivots.dictionary).__getitem__, pivots.indices.to_pylist()
        )
        yield batch.select(["node", "copies", "root"]).filter(
            list(map(is_similar, build_ngram_sets(batch["text"]), pivot_sets))
        )


def _verify_candidates(settings: JaccardSettings, batches: Batches) -> Batches:
    """Compare each tile's block rows with its probe rows, or with each other if it has no probe rows."""
    for batch in rebatch_by_key(batches, "tile"):
        grams, counts = _hash_ngrams(batch["text"], settings.n)
        bounds = sizes_to_offsets(counts)
        is_probe = batch["guest"].to_numpy(zero_copy_only=False)
        link_counter = LinkCounter(batch["node"], batch["copies"])
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
            block_size = stop - start - is_probe[start:stop].sum()
            probe_offset = block_size if is_probe[stop - 1] else 0
            similarity = _jaccard_similarities(
                grams[bounds[start] : bounds[stop]],
                counts[start:stop],
                slice(block_size),
                slice(probe_offset, None),
            )
            linked = similarity >= settings.threshold
            left, right = np.nonzero(linked if probe_offset else np.triu(linked, 1))
            link_counter.add(start + left, start + probe_offset + right)
        yield link_counter.batch()


def _jaccard_similarities(
    grams: np.ndarray, counts: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each `left` text to each `right` text other than itself.

    Intersection sizes are products of binary matrices with one column per n-gram shared by multiple texts.
    """
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    text_ids = np.repeat(np.arange(len(counts)), counts)[order]
    distinct = np.concatenate(
        ([True], (grams[1:] != grams[:-1]) | (text_ids[1:] != text_ids[:-1]))
    )
    grams = grams[distinct]
    text_ids = text_ids[distinct]
    sizes = np.bincount(text_ids)

    doc_freqs = np.diff(run_bounds(grams))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = sizes_to_offsets(doc_freqs)
    overlap = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, len(doc_freqs), _GRAMS_AT_ONCE):
        chunk = doc_freqs[start : start + _GRAMS_AT_ONCE]
        incidence = np.zeros((len(sizes), len(chunk)), np.float32)
        incidence[
            text_ids[bounds[start] : bounds[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap / (sizes[left, None] + sizes[right] - overlap)
