"""Joins and per-key row selection that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, StructType

from ledgerspark.functions.vectors import dimensions
from ledgerspark.runtime import materialize
from ledgerspark.schemas import TEXT, VECTOR

JoinStrategy = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

BROADCAST_BYTES = 32 * 2**20
BROADCAST_KEYS = 1_000_000
ROWS_PER_SALT = 10_000

# Rows per salt scales with table size so that at most this many keys are hot, which bounds their broadcast size.
_MOST_HOT_KEYS = 100_000

_ROUTE = "_route"
_WORD = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Neither holds next to an
    aggregation on the same key, which is how lookup tables are built. Adding a hash of the key to the
    join condition forces dedicated shuffles, so skewed partitions can always be split.
    """
    key_hash = xxhash64(*keys)
    right_names = {name: f"_their_{name}" for name in (_ROUTE, *keys)}
    join_conditions = [
        (
            col(name).eqNullSafe(col(right_name))
            if nulls_match
            else col(name) == col(right_name)
        )
        for name, right_name in right_names.items()
    ]
    table = table.withColumn(_ROUTE, key_hash).withColumnsRenamed(right_names)
    return (
        rows.withColumn(_ROUTE, key_hash)
        .join(table, join_conditions, how)
        .drop(_ROUTE, *right_names.values())
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    strategy: str | None = None,
) -> DataFrame:
    """Run a `lookup` after counting the keys of the file-backed `rows` and salting the hot keys.

    AQE detects skew from shuffle bytes, so it misses hot keys whose rows compress very well or only
    become wide after the join. `strategy` is a join hint for `table`.
    """
    key_hash = xxhash64(*keys)
    rows_per_salt = greatest(
        lit(ROWS_PER_SALT), rows.agg(F.count("*")).scalar() / _MOST_HOT_KEYS
    )
    key_counts = rows.groupBy(key_hash.alias(_ROUTE)).count()
    salt_counts = key_counts.select(
        _ROUTE, ceil(col("count") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(salt_counts.where("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == col(_ROUTE), "left")
            .withColumn("_salt", salt)
            .drop(_ROUTE, "_salts")
        )

    # Salt by row position so that exact duplicates are also spread across partitions.
    row_salt = pmod(xxhash64(monotonically_increasing_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = (
        add_salt(table, all_salts).hint(strategy)
        if strategy
        else add_salt(table, all_salts)
    )
    return lookup(add_salt(rows, row_salt), replicated, [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup` without shuffling `rows` by broadcasting `table`, which should pass `fits_broadcast`."""
    return lookup(rows, broadcast(table), keys)


def split_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    wanted: Column | None = None,
    regroup: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run a left `lookup` for file-backed `rows` dominated by a small fraction of the keys, as with merchants.

    Lookup entries for the most frequent keys are broadcast. Only the remaining rows, which have no hot keys,
    are shuffled. Rows that do not satisfy `wanted` skip the shuffle and may be returned unmatched.
    `regroup` is applied to the output of the shuffle join.
    """
    key_hash = xxhash64(*keys)
    count = col("count")
    wanted = lit(True) if wanted is None else coalesce(wanted, lit(False))
    rows_to_match = rows.where(wanted)
    # Few keys can exceed this row count, which bounds the size of the sort.
    count_threshold = max(rows_to_match.count() // (10 * _MOST_HOT_KEYS), 1)
    ranked_keys = (
        rows_to_match.groupBy(key_hash.alias(_ROUTE))
        .count()
        .where(count > count_threshold)
        .orderBy(count.desc())
    )
    hot_keys = materialize(ranked_keys.limit(_MOST_HOT_KEYS)).select(_ROUTE)

    def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(hot_keys), key_hash == col(_ROUTE), how)

    hot_entries = join_hot_keys(table, "left_semi")
    if not fits_broadcast(hot_entries):
        return regroup(salted_lookup(rows, table, keys))
    shuffle_joined = lookup(join_hot_keys(rows_to_match, "left_anti"), table, keys)
    unshuffled = (
        join_hot_keys(rows, "left").where(~wanted | isnotnull(_ROUTE)).drop(_ROUTE)
    )
    return broadcast_lookup(unshuffled, hot_entries, keys).unionByName(
        regroup(shuffle_joined)
    )


def choose_lookup_join(
    table: DataFrame, fallback: JoinStrategy = salted_lookup
) -> JoinStrategy:
    """Choose a left lookup strategy based on the size of `table`. All strategies return the same rows."""
    return broadcast_lookup if fits_broadcast(table) else fallback


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether `table` fits the broadcast limit uncompressed. On-disk size misleads, as vectors compress well."""
    size_bytes = table.agg(F.sum(_estimate_bytes(struct("*"), table.schema))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` fits the limit; otherwise return it unchanged for a regular shuffle join."""
    return broadcast(table) if fits_broadcast(table) else table


def prefilter_by_keys(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Filter `existing` to a superset of the rows whose key appears in `batch`.

    The keys of a small batch are broadcast as 8-byte hashes, so a large table is scanned but not
    shuffled. For a large batch, `existing` is returned unfiltered. The batch is counted unless its
    row count is passed as `batch_size`.
    """
    if (batch.count() if batch_size is None else batch_size) > BROADCAST_KEYS:
        return existing
    key_hashes = broadcast(batch.select(xxhash64(*keys).alias(_ROUTE)))
    return existing.join(key_hashes, xxhash64(*keys) == col(_ROUTE), "left_semi")


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join `rows` (one per key) against the keys of `existing`, which are deduplicated before the shuffle."""
    return rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest `order` per key. Partial aggregation reduces the data before the shuffle."""
    return _select_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order` per key."""
    return _select_per_key(rows, keys, order, max_by)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key with their `rank`.

    Spark also applies the limit map-side, so each task shuffles at most `count` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= count)


def update_where(
    rows: DataFrame, flag_col: str, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` where `condition` is true, like SQL UPDATE ... SET, and mark those rows in `flag_col`."""
    flagged = rows.withColumn(flag_col, coalesce(condition, lit(False)))
    return flagged.withColumns(
        {
            name: when(col(flag_col), value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(_WORD),
        )
    if kind == VECTOR:
        return _WORD * (1 + dimensions(value))
    if kind == TEXT:
        return _WORD + zeroifnull(octet_length(value))
    return (
        lit(_WORD)
        if isinstance(kind, NumericType)
        else _estimate_bytes(value.cast(TEXT), TEXT)
    )


def _select_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_chosen")
    )
    return selected.select(*keys, "_chosen.*")
