"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import materialize

MAX_SINGLE_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return (node, component) for every node in the undirected `edges` (a, b), whose ids are of type long.

    Each iteration contracts every node into the neighbour that ranks first in a new random ordering. This
    removes a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    Once at most `max_single_task_edges` edges remain, a single task finishes with union-find.
    """
    edges = materialize(edges)
    leader_mappings = []
    for iteration in count():
        leaders = materialize(_select_leaders(edges, iteration))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.count() <= max_single_task_edges:
            break
    components = edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    for leaders in reversed(leader_mappings):
        joined = lookup(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"]
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
