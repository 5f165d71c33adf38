"""Compute link counts and duplicate classes for similarity joins without materialising all matching pairs.

Exact duplicates are first merged into one node. Each comparison task emits one row per linked
node, so a group of a million near-duplicates produces millions of rows instead of a million squared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from ledgerspark.llm.frames import stored
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import lookup

LINK_COUNT_SCHEMA = "node long, links long, root long"


class LinkCounter:
    """Track the number of rows linked to each node in a task, and their connectivity in a union-find forest."""

    def __init__(
        self, nodes: pa.Array | pa.ChunkedArray, copies: pa.Array | pa.ChunkedArray
    ):
        self._nodes = nodes.to_numpy()
        self._copies = copies.to_numpy()
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at the given indices. Each pair must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def batch(self) -> pa.RecordBatch:
        """Return one `LINK_COUNT_SCHEMA` row per linked node."""
        columns = {
            "node": self._nodes,
            "links": self._links,
            "root": self._nodes[self._roots],
        }
        return pa.record_batch(columns).filter(self._links > 0)


def deduplicate_by_digest(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per `digest` with a unique `node` id, `copies`, `first_id` and the columns duplicates share."""
    shared_cols = [
        first(name).alias(name)
        for name in df.columns
        if name not in (id_column, "digest")
    ]
    merged = df.groupBy("digest").agg(
        F.min(id_column).alias("first_id"), count("*").alias("copies"), *shared_cols
    )
    return stored(merged.withColumn("node", monotonically_increasing_id()))


def resolve_duplicate_classes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each digest's per-row `n_links` and `leader`, the minimum (first_id, digest) in its component."""
    link_counts = stored(link_counts)
    edges = link_counts.where("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    node_components = stored(
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            "first_id",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
    leaders = node_components.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return lookup(node_components, leaders, ["component"], "inner").select(
        "digest", "n_links", "leader"
    )
