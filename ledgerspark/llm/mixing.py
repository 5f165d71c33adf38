"""Sample documents to match target source weights, where a document may belong to several sources.

Token counts are aggregated by pattern, the set of sources a document belongs to. A min-cost flow
allocates each pattern's tokens to sources, and a seeded ordering selects the documents for each allocation.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledgerspark.llm.flow import Source, min_cost_max_flow
from ledgerspark.llm.frames import nest_row, evaluate_once, unnest_row, stored
from ledgerspark.operators.ordered import RangePartitionedRows, sum_before
from ledgerspark.runtime import create_small_df

_CUTOFF_SCHEMA = "pattern string, reach long, source string, laps long, rest long"


class Mixer:
    """Aggregate the token counts of `docs` (doc_id) once, then sample any number of mixes from them.

    `sources` is the array of a document's sources, with null treated as an ordinary source, and `size`
    is its token count. The flow solver receives only one row per pattern. `max_patterns` limits those
    rows and the size of the broadcast plan; a corpus that exceeds it raises ValueError.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column,
        size: Column,
        seed: int = 0,
        max_patterns: int = 250_000,
    ):
        pattern = coalesce(
            to_json(array_sort(array_distinct(sources.cast("array<string>")))),
            lit("[]"),
        )
        size = greatest(size.cast("long"), lit(0))
        self._rows = nest_row(
            docs, pattern=pattern, size=size, rank=xxhash64(lit(seed), "doc_id")
        )
        self._stock = stored(
            self._rows.groupBy("pattern", "rank").agg(F.sum("size").alias("size"))
        )
        totals = (
            self._stock.groupBy("pattern")
            .sum("size")
            .orderBy("pattern")
            .take(max_patterns + 1)
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"There are over {max_patterns} sets of sources; group the sources or raise max_patterns."
            )
        self._names = {tuple(json.loads(name)): name for name, _ in totals}
        self._supply = {tuple(json.loads(name)): tokens for name, tokens in totals}

    def source_sizes(self) -> dict[Source, int]:
        """Return the token count per source, with sources sorted by code point and null last."""
        sizes: Counter[Source] = Counter()
        for pattern, tokens in self._supply.items():
            sizes.update(dict.fromkeys(pattern, tokens))
        return {
            source: sizes[source]
            for source in sorted(sizes, key=lambda source: (source is None, source))
        }

    def mix(
        self,
        targets: Mapping[Source, float],
        max_epochs: int = 3,
        whole_documents: bool = True,
    ) -> DataFrame:
        """Add `size`, `taken` (sampled tokens, including repeats) and `draws` (source, tokens) to every row.

        A document is sampled at most `max_epochs` times, and copy counts within a pattern differ by at
        most one. Feasible targets are met to within half a document at each end of a pattern's
        allocation. If `whole_documents` is false, boundary documents are partially sampled and those
        targets are met exactly. Results are deterministic regardless of partitioning.

        Rows with the same id, including null, are sampled identically. Rows with no sources or with a
        null, zero or negative size are never sampled. Existing columns with the same names are
        overwritten, and empty input produces empty output. The documents themselves are not shuffled.
        """
        rows = self._rows.join(
            broadcast(self._cuts(targets, max_epochs)), "pattern", "left"
        )

        def count_tokens_before(cutoff: Column) -> Column:
            fraction = (
                F.round(cutoff["fraction"]) if whole_documents else cutoff["fraction"]
            )
            partial_epoch = (
                when(col("rank") < cutoff["rank"], 1)
                .when(col("rank") == cutoff["rank"], fraction)
                .otherwise(0)
            )
            return F.round(col("size") * (cutoff["laps"] + partial_epoch)).cast("long")

        def build_draws(cumulative_tokens: Column) -> Column:
            def build_draw(cutoff: Column, index: Column) -> Column:
                tokens = cumulative_tokens[index] - zeroifnull(
                    get(cumulative_tokens, index - 1)
                )
                return struct(cutoff["source"].alias("source"), tokens.alias("tokens"))

            return F.filter(
                transform("cuts", build_draw), lambda draw: draw["tokens"] > 0
            )

        cumulative_tokens = transform("cuts", count_tokens_before)
        sampled_tokens = zeroifnull(array_max(cumulative_tokens))
        return unnest_row(
            rows,
            size=col("size"),
            taken=sampled_tokens,
            draws=coalesce(evaluate_once(cumulative_tokens, build_draws), array()),
        )

    def _cuts(self, targets: Mapping[Source, float], max_epochs: int) -> DataFrame:
        """Compute each source's cutoff, allocating a pattern's documents in order and wrapping at each epoch."""
        quotas = {
            source: round(target) for source, target in targets.items() if target > 0
        }
        boundaries = [
            (
                self._names[pattern],
                end_offset,
                source,
                *divmod(end_offset, self._supply[pattern]),
            )
            for pattern, allocation in min_cost_max_flow(
                self._supply, quotas, max_epochs
            ).items()
            for source, end_offset in zip(allocation, accumulate(allocation.values()))
        ]
        boundaries_df = broadcast(
            create_small_df(
                self._rows.sparkSession, boundaries, StructType.fromDDL(_CUTOFF_SCHEMA)
            )
        )
        ordered = RangePartitionedRows.of(self._stock, ["pattern"], ["rank"]).running(
            before=sum_before(col("size"))
        )
        boundary_rows = (
            ordered.frame()
            .join(boundaries_df, "pattern")
            .where("before <= rest AND rest < before + size")
        )
        cutoff = struct(
            "reach",
            "source",
            "laps",
            "rank",
            expr("(rest - before) / size").alias("fraction"),
        )
        return stored(
            boundary_rows.groupBy("pattern").agg(
                array_sort(collect_list(cutoff)).alias("cuts")
            )
        )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode a mix into one row per document copy, with a zero-based `epoch` and the number of `tokens` to use."""
    remaining_tokens = posexplode(
        when(col("taken") > 0, sequence("taken", lit(1), -col("size")))
    )
    copies = mixed.select(
        struct("*").alias("row"), remaining_tokens.alias("epoch", "owed")
    )
    return unnest_row(copies, epoch=col("epoch"), tokens=least("owed", "row.size"))
