"""Builders for synthetic test rows, with defaults so that tests only specify the relevant fields."""

import math
import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerspark.schemas import CSV_FIELDS, INT, VECTOR_SIZE, columns
from ledgerspark.sources.datasets import SCHEMAS

HEADER = ",".join(CSV_FIELDS.names)
DAY = date(2025, 3, 1)
NOON = datetime(2025, 3, 2, 12, tzinfo=timezone.utc)
SHOPS = {"Food": "GREEN GROCER", "Fuel": "PUMP STATION", "Travel": "NIGHT RAILWAY"}


def after_noon(**duration):
    return NOON + timedelta(**duration)


def axis_vector(axis, length=1.0):
    """Return a vector of VECTOR_SIZE dimensions with `length` at index `axis` and zeros elsewhere."""
    return [length if dim == axis else 0.0 for dim in range(VECTOR_SIZE)]


def make_staged_row(transaction_id, load_id=1, line_no=2, **fields):
    return {
        "transaction_id": transaction_id,
        "posting_date": "01-03-2025",
        "txn_description": "corner shop",
        "amount_ccy": "-1.50",
        "currency_code": "EUR",
        "category_label": None,
        "load_id": load_id,
        "line_no": line_no,
        "loaded_at": NOON,
    } | fields


def make_stored_row(transaction_id, **fields):
    return {
        "transaction_id": transaction_id,
        "posting_date": DAY,
        "normalized_desc": "CORNER SHOP",
        "transaction_amount": Decimal("1.5"),
        "predicted_category": None,
        "confidence_score": None,
        "user_feedback_cat": None,
        "ingestion_timestamp": NOON,
        "text_embedding": None,
    } | fields


def score(transaction_id, model_id=1, scored_at=NOON, **probs):
    entries = [{"label": label, "prob": prob} for label, prob in probs.items()]
    return {
        "transaction_id": transaction_id,
        "model_id": model_id,
        "scored_at": scored_at,
        "probs": entries,
    }


def decision(feedback_id, transaction_id, category, given_at=NOON, received_at=None):
    return {
        "feedback_id": feedback_id,
        "transaction_id": transaction_id,
        "category": category,
        "given_at": given_at,
        "received_at": received_at or given_at,
    }


def shop_lines(count, prefix="T"):
    """Generate CSV lines in which the description determines the label. Every fourth line is unlabelled."""
    shops = list(SHOPS.items())
    return [
        f"{prefix}{n},0{n % 5 + 1}-03-2025,{shops[n % 3][1].lower()} {n},-{n}.25,EUR,{shops[n % 3][0] if n % 4 else ''}"
        for n in range(count)
    ]


def deliver(landing_dir, file_name, lines, arrived_at=None):
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    Path(landing_dir, file_name).write_text(
        "\n".join([HEADER, *lines]) + "\n", encoding="utf-8"
    )
    if arrived_at:
        os.utime(Path(landing_dir, file_name), (arrived_at.timestamp(),) * 2)


def as_arrow(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, schema, rows):
    return spark.createDataFrame(as_arrow(schema, rows), schema)


def write_tables(data_dir, **tables):
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            as_arrow(schema, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
            row_group_size=400,
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def evaluate(spark, data_type, inputs, column_fn):
    """Apply `column_fn` to a `data_type` column of `inputs` and return the results in input order."""
    df = frame(
        spark,
        columns(place=INT, value=data_type),
        ({"place": n, "value": v} for n, v in enumerate(inputs)),
    )
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df.value)).collect())
    ]


def is_full_and_finite(row):
    vector = row["text_embedding"] or []
    return len(vector) == VECTOR_SIZE and all(
        value is not None and math.isfinite(value) for value in vector
    )
