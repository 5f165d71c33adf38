"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerspark.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "digest",
    "text_hash",
    "pattern",
    "rank",
    "bin",
    "fill",
    "spans",
    "_route",
    "a.b",
)


def table(spark, schema, rows):
    return create_small_df(spark, list(rows), StructType.fromDDL(schema))


def texts(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(rows):
    return rows.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows):
    assert {
        value
        for row in rows
        for name, value in row.asDict().items()
        if name in CONFLICTING_COLUMNS
    } == {"theirs"}
    assert set(CONFLICTING_COLUMNS) <= set(rows[0].asDict())


def random_words(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def words(text):
    return [word.decode() for word in (text or "").encode().split()]


def sample(data_dir, table_name="documents"):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(ids, is_linked):
    """Return (ID, degree, smallest ID in the component, whether the IDs match) per row by checking all index pairs."""
    neighbors = [
        [b for b in range(len(ids)) if a != b and is_linked(a, b)]
        for a in range(len(ids))
    ]
    results = []
    for start, node_id in enumerate(ids):
        visited, frontier = {start}, {start}
        while frontier := {b for a in frontier for b in neighbors[a]} - visited:
            visited |= frontier
        component_id = min(
            (ids[index] for index in visited if ids[index] is not None), default=None
        )
        results.append(
            (node_id, len(neighbors[start]), component_id, component_id == node_id)
        )
    return sorted_rows(results)
