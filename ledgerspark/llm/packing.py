"""Pack tokenized pieces into training sequences with hierarchical best-fit bin packing.

Each partition is packed independently using best-fit decreasing. Nearly full bins are finalized.
Underfilled bins become the items of the next level, which merges several partitions into one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from ledgerspark.llm.frames import nest_row, unnest_row, stored
from ledgerspark.runtime import spread

_FAN_IN = 16

# A bin ID encodes the level, the partition and the bin's index within that partition.
_PARTITION_BITS = _PLACE_BITS = 28


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.99,
    partition_pieces: int = 2**15,
) -> DataFrame:
    """Add a `sequence_id` and an `offset` within that sequence to every row of `pieces` (length).

    Pieces are never split, no sequence exceeds `capacity`, and offsets start at 0 with no gaps. A bin is
    finalized once its fill ratio reaches `nearly_full`. Each task processes about `partition_pieces`
    pieces at every level.

    Duplicate rows are treated as separate pieces, and ties on length are broken by input order. A null
    length is treated as 0; a negative length or one above `capacity` raises ValueError. Added columns
    overwrite existing columns of the same name. Empty input returns an empty DataFrame.
    """
    length = zeroifnull(col("length").cast("long"))
    open_bins = stored(
        nest_row(
            pieces,
            bin=monotonically_increasing_id(),
            fill=length,
            offset=lit(0).cast("long"),
        )
    )
    total_count, invalid_count = open_bins.agg(
        F.count("*"), count_if(~col("fill").between(0, capacity))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {capacity}."
        )
    num_partitions = max(math.ceil(total_count / partition_pieces), 1)
    open_bins = open_bins.withColumn(
        "partition", pmod(xxhash64("bin"), lit(num_partitions))
    )

    finalized_dfs = []
    for level in count():
        packed = stored(_pack_level(open_bins, level, capacity))
        if num_partitions == 1:
            break
        min_fill = packed.agg(F.min("fill")).first()[0]
        is_underfilled = (col("fill") < nearly_full * capacity) & (
            col("fill") + min_fill <= capacity
        )
        remaining_count = packed.where(is_underfilled).count()
        next_num_partitions = max(
            math.ceil(remaining_count / partition_pieces),
            math.ceil(num_partitions / _FAN_IN),
        )
        if not remaining_count or next_num_partitions >= num_partitions:
            break
        finalized_dfs.append(packed.where(~is_underfilled))
        open_bins = packed.where(is_underfilled).withColumn(
            "partition", col("partition") % next_num_partitions
        )
        num_partitions = next_num_partitions
    return unnest_row(
        reduce(DataFrame.union, finalized_dfs, packed),
        sequence_id=col("bin"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the packed output of `tokenize_into_pieces` into one row per sequence.

    Each row contains the concatenated token `ids` and the `doc_ids` and `offsets` of its pieces.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the tightest-fitting bin."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask, new_bin_ids = 0, count()
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, next(new_bin_ids)
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_level(open_bins: DataFrame, level: int, capacity: int) -> DataFrame:
    pack = partial(_pack_partition, level, capacity)
    return (
        spread(open_bins, "partition")
        .groupBy("partition")
        .applyInArrow(lambda table: pack(table), open_bins.schema)
    )


def _pack_partition(level: int, capacity: int, pieces: pa.Table) -> pa.Table:
    """Pack each bin from the previous level as a single item, and update the bin, fill and offset of its pieces."""
    _, first_indices, item_indices = np.unique(
        pieces["bin"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = pieces["fill"].to_numpy()[first_indices]
    bins, offsets = best_fit_decreasing(sizes, capacity)
    base_bin_id = (
        (level << _PARTITION_BITS) + pieces["partition"][0].as_py()
    ) << _PLACE_BITS
    updated_columns = {
        "bin": base_bin_id + bins[item_indices],
        "fill": np.bincount(bins, sizes).astype(np.int64)[bins[item_indices]],
        "offset": offsets[item_indices] + pieces["offset"].to_numpy(),
    }
    return pa.table(
        {name: updated_columns.get(name, pieces[name]) for name in pieces.column_names}
    )
