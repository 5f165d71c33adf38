"""Find near-duplicate embeddings with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Two unit vectors have cosine similarity >= t exactly when their distance is at most epsilon = sqrt(2 - 2t),
and projecting onto orthonormal axes never increases a distance. Two chunks of the sorted sequence whose
bounding boxes are more than epsilon apart therefore have no matching pair, so pruning keeps the join exact.

Chunk pairs that survive pruning are first compared using low-dimensional sketches (`outlines`), whose dot
product is an upper bound on the cosine similarity. Full vectors are multiplied only for the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    mode,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerspark.functions.arrays import from_matrix, normalize_rows
from ledgerspark.llm.batches import Batches, sizes_to_offsets, run_bounds
from ledgerspark.llm.frames import stored
from ledgerspark.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    resolve_duplicate_classes,
    deduplicate_by_digest,
)
from ledgerspark.operators.joins import broadcast_if_small, lookup
from ledgerspark.runtime import (
    configured,
    scratch_scope,
    create_small_df,
    compute_task_count,
)
from ledgerspark.schemas import INT, LONG, columns

_FAN_OUT_BITS = 4
_VECTORS_PER_CHUNK = 256
_PART_BYTES = 32 * 2**20
_TASKS_PER_CORE = 4
_ROUNDING_TOLERANCE = 1e-9
_SINGLE_PRECISION_TOLERANCE = 1e-3

# Sketches use enough axes for the mean squared distance between unrelated vectors to reach this multiple of epsilon^2.
_OUTLINE_SPREAD = 5

# Fit the axes on at most this many leading components to limit the size of the covariance matrix.
_FITTED_COMPONENTS = 1024

_POINT_SCHEMA = "node long, copies long, length int, unit binary, point array<double>"
_CHUNK_SCHEMA = (
    "length int, range int, place long, nodes array<long>, copies array<long>, units binary, "
    "low array<double>, high array<double>"
)


@dataclass(frozen=True)
class GridSettings:
    """Grid join settings: the cosine `threshold`, the number of principal `axes` to sort by, and the block size."""

    threshold: float = 0.9
    axes: int = 12
    block_vectors: int = 4096

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE)


@dataclass(frozen=True)
class PrincipalAxes:
    """PCA model of the unit vectors: their `mean` and principal `directions`, one per column."""

    mean: np.ndarray
    directions: np.ndarray

    def points(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return centred coordinates on the first `count` axes, zero-padded if there are fewer axes."""
        return (
            _pad_or_truncate(unit_vectors, len(self.mean)) - self.mean
        ) @ _pad_or_truncate(self.directions, count)

    def outlines(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return sketches (projection plus residual norm) whose dot products are upper bounds on cosine similarity."""
        projected = _pad_or_truncate(unit_vectors, len(self.mean)) @ self.directions
        residual_norms = np.sqrt((1 - (projected**2).sum(axis=1)).clip(0))
        return np.column_stack((projected, residual_norms)).astype(np.float32)


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of `embeddings` (vec_id, embedding).

    Rows are linked if their double-precision cosine similarity meets the threshold. `n_links` counts
    directly linked rows, `component_id` is the smallest ID in the row's connected component, and `kept`
    is true when it equals the row's ID.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors
    of different lengths are never linked. Duplicate rows link to each other. A row with a null ID is
    kept only if every ID in its component is null. Other columns are ignored, and empty input gives
    empty output.

    Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions cannot be
    separated on any axis, so the work becomes quadratic in the number of vectors. Shuffle size and disk
    usage remain linear.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    vectors = vectors.withColumn("digest", _digest_if_usable(col("vector")))
    nodes = deduplicate_by_digest(vectors.where(isnotnull("digest")), "vec_id")
    axes = fit_principal_axes(nodes, settings)
    with scratch_scope(keep_last=True):
        with scratch_scope(keep_last=True):
            blocks = _materialize_blocks(
                build_grid_ordered_blocks(nodes, axes, settings), settings
            )
        link_counts = _join_blocks(
            blocks, find_candidate_block_pairs(blocks, settings), axes, settings
        )

    classes = lookup(
        vectors.drop("vector"),
        resolve_duplicate_classes(nodes, link_counts),
        ["digest"],
    )
    component_id = coalesce("leader.first_id", "vec_id")
    return classes.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def fit_principal_axes(nodes: DataFrame, settings: GridSettings) -> PrincipalAxes:
    """Fit PCA on all `nodes` (vector), keeping enough leading axes for both the grid and the sketches."""
    width = min(nodes.agg(mode(F.size("vector"))).first()[0] or 1, _FITTED_COMPONENTS)
    partial_sums = nodes.select("vector").mapInArrow(
        partial(_compute_moments, width), "entry long, total double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    variances, directions = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    cutoff_index = np.count_nonzero(
        2 * np.cumsum(variances[::-1]) < _OUTLINE_SPREAD * settings.epsilon**2
    )
    return PrincipalAxes(
        mean, directions[:, ::-1][:, : max(cutoff_index + 1, settings.axes)].copy()
    )


def build_grid_ordered_blocks(
    nodes: DataFrame, axes: PrincipalAxes, settings: GridSettings
) -> DataFrame:
    """Sort `nodes` (node, copies, vector) in grid order and return one row per chunk, assigned to a `block`.

    `place` is the chunk's start offset, and `low` and `high` are its bounding box on the principal axes.
    """
    points = nodes.mapInArrow(partial(_project, axes, settings.axes), _POINT_SCHEMA)
    cells = points.withColumn(
        "cell", transform("point", lambda value: floor(value / settings.epsilon))
    )
    sort_keys = ("length", "cell", "point", "node")
    partitioned = (
        cells.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range", spark_partition_id())
    )
    build_chunks = partial(
        _bundle_into_chunks, min(_VECTORS_PER_CHUNK, settings.block_vectors)
    )
    chunks = stored(partitioned.mapInArrow(build_chunks, _CHUNK_SCHEMA))

    # Collects only one row per shuffle partition, regardless of data size.
    partition_sizes = sorted(
        chunks.groupBy("range").agg(F.sum(F.size("nodes"))).collect()
    )
    starts = list(
        zip(
            (partition_id for partition_id, _ in partition_sizes),
            accumulate((size for _, size in partition_sizes), initial=0),
        )
    )
    offsets = broadcast(
        create_small_df(nodes.sparkSession, starts, columns(range=INT, offset=LONG))
    )
    indexed_chunks = chunks.join(offsets, "range").withColumn(
        "place", col("offset") + col("place")
    )
    return indexed_chunks.withColumn(
        "block", floor(col("place") / settings.block_vectors)
    )


def find_candidate_block_pairs(blocks: DataFrame, settings: GridSettings) -> DataFrame:
    """Return the block pairs (length, left, right) that may contain a link.

    The search starts with the whole sequence paired with itself. Each level splits both intervals of
    a pair and keeps only the subinterval pairs whose bounding boxes are within epsilon.
    """
    boxes = stored(_merge_bounding_boxes(blocks, 0, settings.axes))
    num_levels = math.ceil(
        (boxes.agg(F.max("block")).first()[0] or 0).bit_length() / _FAN_OUT_BITS
    )
    gaps = (
        greatest(
            expr(f"left_low[{i}] - right_high[{i}]"),
            expr(f"right_low[{i}] - left_high[{i}]"),
            lit(0.0),
        )
        for i in range(settings.axes)
    )
    within_epsilon = sum(gap**2 for gap in gaps) <= settings.epsilon**2

    pairs = boxes.selectExpr("length", "0L AS left", "0L AS right").distinct()
    for level in reversed(range(num_levels)):
        level_boxes = (
            _merge_bounding_boxes(boxes, level * _FAN_OUT_BITS, settings.axes)
            if level
            else boxes
        )
        for side in ("left", "right"):
            first_child = shiftleft(side, _FAN_OUT_BITS)
            expanded = pairs.withColumn(
                side, explode(sequence(first_child, first_child + 2**_FAN_OUT_BITS - 1))
            )
            pairs = expanded.join(
                level_boxes.toDF("length", side, f"{side}_low", f"{side}_high"),
                ["length", side],
            )
        pairs = pairs.where((col("left") <= col("right")) & within_epsilon).select(
            "length", "left", "right"
        )
    return pairs


def _materialize_blocks(chunks: DataFrame, settings: GridSettings) -> DataFrame:
    """Materialize one row per block, with its chunks (`stretches`) and bounding box, in files of bounded size."""
    total_bytes = (
        chunks.agg(F.sum(F.size("nodes") * col("length").cast("long") * 8)).first()[0]
        or 0
    )
    partitioned = chunks.repartition(
        compute_task_count(chunks.sparkSession, total_bytes, _PART_BYTES),
        "length",
        "block",
    )
    chunk_list = collect_list(
        struct("place", "nodes", "copies", "units", "low", "high")
    ).alias("stretches")
    return stored(
        partitioned.groupBy("length", "block").agg(
            chunk_list, *_bounding_box_aggregates(settings.axes)
        )
    )


def _join_blocks(
    blocks: DataFrame, pairs: DataFrame, axes: PrincipalAxes, settings: GridSettings
) -> DataFrame:
    """Compute and materialize link counts for the candidate block `pairs`.

    A shuffle join would write a block once for every pair it belongs to. Instead, each task reads two
    partitions of the materialized blocks and passes their block pairs to Python one at a time.
    """
    spark = blocks.sparkSession
    candidates = stored(
        pairs.groupBy("length", "left").agg(collect_list("right").alias("partners"))
    )
    left_blocks = blocks.selectExpr("length", "block AS left", "stretches AS ours")
    left_blocks = left_blocks.join(broadcast_if_small(candidates), ["length", "left"])
    right_blocks = blocks.selectExpr(
        "length AS right_length", "block AS right", "stretches AS theirs"
    )
    join_condition = expr("length = right_length AND array_contains(partners, `right`)")
    tiles = left_blocks.join(
        right_blocks.hint("shuffle_replicate_nl"), join_condition
    ).select("left", "right", "ours", "theirs")
    min_partitions = math.ceil(
        math.sqrt(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": str(_PART_BYTES),
        "spark.sql.files.minPartitionNum": str(min_partitions),
        "spark.sql.parquet.columnarReaderBatchSize": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with configured(spark, small_batch_conf):
        return stored(
            tiles.mapInArrow(partial(_join_tiles, axes, settings), LINK_COUNT_SCHEMA)
        )


def _merge_bounding_boxes(boxes: DataFrame, bits: int, axes: int) -> DataFrame:
    """Compute the bounding box of each interval of 2^bits blocks."""
    return boxes.groupBy("length", shiftright("block", bits).alias("block")).agg(
        *_bounding_box_aggregates(axes)
    )


def _bounding_box_aggregates(axes: int) -> tuple[Column, Column]:
    return (
        array(*(F.min(col("low")[axis]) for axis in range(axes))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(axes))).alias("high"),
    )


def _digest_if_usable(vector: Column) -> Column:
    is_usable = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    return when(
        is_usable,
        struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b")),
    )


def _compute_moments(width: int, batches: Batches) -> Batches:
    """Sum the outer products of the unit vectors, augmented with a constant 1 to also give the count and mean."""
    totals = np.zeros((width + 1, width + 1))
    for _, unit_vectors in _unit_vectors_by_length(batches):
        augmented = np.column_stack(
            (_pad_or_truncate(unit_vectors, width), np.ones(len(unit_vectors)))
        )
        totals += augmented.T @ augmented
    yield pa.record_batch(
        {"entry": np.flatnonzero(totals), "total": totals[totals != 0]}
    )


def _project(axes: PrincipalAxes, count: int, batches: Batches) -> Batches:
    for rows, unit_vectors in _unit_vectors_by_length(batches):
        yield pa.record_batch(
            {
                "node": rows["node"],
                "copies": rows["copies"],
                "length": np.full(len(unit_vectors), unit_vectors.shape[1], np.int32),
                "unit": pa.array(
                    [vector.tobytes() for vector in unit_vectors], pa.binary()
                ),
                "point": from_matrix(axes.points(unit_vectors, count)),
            }
        )


def _unit_vectors_by_length(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            yield rows, normalize_rows(
                rows["vector"].flatten().to_numpy().reshape(-1, length)
            )


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad `matrix` to `width` columns. Neither increases the distance between rows."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def _bundle_into_chunks(size: int, batches: Batches) -> Batches:
    """Pack a range partition's sorted rows into chunks, so tiles shuffle a few large rows instead of many small ones."""
    offset = 0
    for batch in batches:
        bounds = np.union1d(
            run_bounds(batch["length"].to_numpy()), np.arange(0, len(batch), size)
        )
        for rows in (batch[start:stop] for start, stop in pairwise(bounds)):
            points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
            yield pa.record_batch(
                {
                    "length": rows["length"][:1],
                    "range": rows["range"][:1],
                    "place": [offset],
                    "nodes": [rows["node"].to_numpy()],
                    "copies": [rows["copies"].to_numpy()],
                    "units": [b"".join(rows["unit"].to_pylist())],
                    "low": [points.min(axis=0)],
                    "high": [points.max(axis=0)],
                }
            )
            offset += len(rows)


def _join_tiles(
    axes: PrincipalAxes, settings: GridSettings, batches: Batches
) -> Batches:
    for batch in batches:
        for left, right, left_chunks, right_chunks in zip(*batch.columns):
            sides = [left_chunks] if left == right else [left_chunks, right_chunks]
            chunks = pa.Table.from_batches(
                [pa.RecordBatch.from_struct_array(side.values) for side in sides]
            )
            yield _join_tile(chunks, len(left_chunks), axes, settings)


def _join_tile(
    chunks: pa.Table, num_left_chunks: int, axes: PrincipalAxes, settings: GridSettings
) -> pa.RecordBatch:
    """Recursively split one block pair into chunk pairs and compare those by matrix multiplication."""
    chunks = chunks.sort_by("place")
    offsets = sizes_to_offsets(pc.list_value_length(chunks["nodes"]).to_numpy())
    unit_vectors = np.frombuffer(b"".join(chunks["units"].to_pylist())).reshape(
        offsets[-1], -1
    )
    sketches = axes.outlines(unit_vectors)
    low, high = (
        pc.list_flatten(chunks[bound]).to_numpy().reshape(len(chunks), -1)
        for bound in ("low", "high")
    )
    link_counter = LinkCounter(
        *(pc.list_flatten(chunks[name]) for name in ("nodes", "copies"))
    )

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        return low[interval].min(axis=0), high[interval].max(axis=0)

    def join_intervals(left: range, right: range) -> None:
        (left_low, left_high), (right_low, right_high) = get_bounding_box(
            left
        ), get_bounding_box(right)
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if left.start >= right.stop or gaps @ gaps > settings.epsilon**2:
            return
        if len(left) > len(right):
            for half in _split_interval(left):
                join_intervals(half, right)
        elif len(right) > 1:
            for half in _split_interval(right):
                join_intervals(left, half)
        else:
            compare_chunks(
                *(
                    slice(offsets[side.start], offsets[side.stop])
                    for side in (left, right)
                )
            )

    def compare_chunks(left: slice, right: slice) -> None:
        candidate_mask = (
            sketches[left] @ sketches[right].T
            >= settings.threshold - _SINGLE_PRECISION_TOLERANCE
        )
        if candidate_mask.any():
            left_idx = left.start + np.flatnonzero(candidate_mask.any(axis=1))
            right_idx = right.start + np.flatnonzero(candidate_mask.any(axis=0))
            rows, cols = np.nonzero(
                (
                    unit_vectors[left_idx] @ unit_vectors[right_idx].T
                    >= settings.threshold
                )
                & (left_idx[:, None] < right_idx)
            )
            link_counter.add(left_idx[rows], right_idx[cols])

    join_intervals(
        range(num_left_chunks), range(num_left_chunks % len(chunks), len(chunks))
    )
    return link_counter.batch()


def _split_interval(interval: range) -> tuple[range, range]:
    return interval[: len(interval) // 2], interval[len(interval) // 2 :]
