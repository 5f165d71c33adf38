"""Merchant categorization and fuzzy matching, keyed on the description with numbers removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerspark.functions.rows import is_labelled
from ledgerspark.functions.text import is_non_empty, merchant_key
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import lookup, salted_lookup
from ledgerspark.runtime import materialize, spread
from ledgerspark.schemas import ID

MIN_FUZZY_KEY_LENGTH = 8

_HASH_COLUMNS = ("high_bits", "low_bits")


def categorize_by_history(analytics: DataFrame) -> DataFrame:
    """Assign each unlabelled row its merchant's most frequent user label, omitting merchants with no labels."""
    keyed = _with_merchant_key(analytics)
    label_counts = (
        keyed.where(is_non_empty(col("user_feedback_cat")))
        .groupBy("merchant_key", col("user_feedback_cat").alias("category"))
        .agg(count("*").alias("votes"))
    )
    top_labels = label_counts.groupBy("merchant_key").agg(
        min_by("category", struct(-col("votes"), "category")).alias("category"),
        F.max("votes").alias("votes"),
        (F.max("votes") / F.sum("votes")).alias("vote_share"),
    )
    return salted_lookup(
        keyed.where(~is_labelled()).select(ID, "merchant_key"),
        top_labels,
        ["merchant_key"],
        "inner",
    )


def group_spelling_variants(analytics: DataFrame) -> DataFrame:
    """Map each merchant key to the most frequent key connected to it by a chain of single-character edits."""
    key_counts = (
        _with_merchant_key(analytics)
        .groupBy("merchant_key")
        .agg(count("*").alias("n_rows"))
    )
    keys = materialize(key_counts.withColumn("node", monotonically_increasing_id()))
    components = connected_components(_build_one_edit_edges(keys))
    members = materialize(
        keys.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        min_by("merchant_key", struct(-col("n_rows"), "merchant_key")).alias(
            "usual_key"
        ),
        count("*").alias("group_keys"),
    )
    return lookup(members, groups, ["component"]).select(
        "merchant_key", "n_rows", "usual_key", "group_keys"
    )


def _with_merchant_key(analytics: DataFrame) -> DataFrame:
    description = col("normalized_desc")
    return analytics.where(description.rlike("[^0-9 ]")).withColumn(
        "merchant_key", merchant_key(description)
    )


def _build_one_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges (a, b) that give the same connected components as all key pairs at edit distance 1.

    Each key is split at every position, once deleting the character there and once keeping it. Two keys
    are one edit apart if and only if they share a (prefix, suffix) split. Each key links only to the lowest
    node id with that split, so the edge count scales with total text length rather than the number of pairs.
    """
    long_keys = keys.where(length("merchant_key") >= MIN_FUZZY_KEY_LENGTH)
    # Keys that share a split differ by one character, so the alphabet size bounds each window partition.
    min_node = F.min("node").over(Window.partitionBy(*_HASH_COLUMNS))
    return (
        _cuts(long_keys)
        .select(min_node.alias("a"), col("node").alias("b"))
        .where(col("a") != col("b"))
    )


def _cuts(keys: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of every (prefix, suffix) split of each key in linear time (Zobrist, 1970).

    The hash XORs one code per character, indexed from the start of the key for prefix characters and
    from the end for suffix characters. Advancing the split by one character replaces a single code.
    """
    chars_with_sentinel = array_append(split("merchant_key", ""), "")
    with_length = spread(keys, "node").withColumn("size", length("merchant_key"))
    chars = with_length.select(
        "node", "size", posexplode(chars_with_sentinel).alias("at", "char")
    )
    key_window = Window.partitionBy("node").orderBy("at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_hashes, deletion_hashes = {}, []
    for seed, name in enumerate(_HASH_COLUMNS):
        prefix_code = xxhash64(lit(seed), "at", "char")
        suffix_code = when(
            col("char") != "", xxhash64(lit(seed), col("at") - col("size"), "char")
        ).otherwise(0)
        prefix_delta = zeroifnull(
            bit_xor(prefix_code.bitwiseXOR(suffix_code)).over(preceding_window)
        )
        split_hashes[name] = (
            bit_xor(suffix_code).over(full_window).bitwiseXOR(prefix_delta)
        )
        deletion_hashes.append(col(name).bitwiseXOR(suffix_code).alias(name))
    return chars.withColumns(split_hashes).select(
        "node", inline(array(struct(*_HASH_COLUMNS), struct(*deletion_hashes)))
    )
