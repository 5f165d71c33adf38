"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(38, 9)
VECTOR = ArrayType(DOUBLE)

VECTOR_SIZE = 768

ID = "transaction_id"
LINE_KEY = ("load_id", "line_no")


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


CSV_FIELDS = columns(
    transaction_id=TEXT,
    posting_date=TEXT,
    txn_description=TEXT,
    amount_ccy=TEXT,
    currency_code=TEXT,
    category_label=TEXT,
)
STAGING = columns(CSV_FIELDS, load_id=LONG, line_no=INT, loaded_at=TIMESTAMP)
ARRIVED_LINES = columns(STAGING, arrival=TEXT)
INSERTED_BATCHES = columns(batch_no=LONG)
QUARANTINE = columns(
    STAGING, null_id=BOOLEAN, impossible_date=BOOLEAN, bad_amount=BOOLEAN
)
LOAD_RESULTS = columns(
    load_id=LONG,
    staged_rows=LONG,
    known_rows=LONG,
    bad_rows=LONG,
    accepted=BOOLEAN,
    inserted_rows=LONG,
    inserted_amount=MONEY,
    offending_line_no=INT,
)

ANALYTICS = columns(
    transaction_id=TEXT,
    posting_date=DATE,
    normalized_desc=TEXT,
    transaction_amount=MONEY,
    predicted_category=TEXT,
    confidence_score=DOUBLE,
    user_feedback_cat=TEXT,
    ingestion_timestamp=TIMESTAMP,
    text_embedding=VECTOR,
)

# Storage layout of `ANALYTICS`. `decision` identifies the feedback that set the label; `scored_by` is a model ID.
VECTOR_POINTER = columns(batch_no=LONG, vector_key=TEXT, health=TEXT, embedder=TEXT)
TRANSACTIONS = columns(
    ANALYTICS[:-1],
    vector=VECTOR_POINTER,
    decision=columns(given_at=TIMESTAMP, feedback_id=LONG),
    scored_by=LONG,
)
# Either a dense `text_embedding` or its sparse form: the zero-based indices and values of the non-zero elements.
COMPACT_VECTOR = columns(
    text_embedding=VECTOR, cell_places=ArrayType(INT), cell_values=VECTOR
)
VECTORS = columns(
    columns(vector_key=TEXT, health=TEXT, embedder=TEXT, normalized_desc=TEXT),
    COMPACT_VECTOR,
)

LANDING_FILES = columns(
    file_id=LONG, file_name=TEXT, arrived_at=TIMESTAMP, csv_text=TEXT
)
SEEN_FILES = columns(path=TEXT, modified_at=TIMESTAMP)
FILE_RESULTS = columns(
    file_id=LONG,
    path=TEXT,
    accepted=BOOLEAN,
    data_lines=LONG,
    line_no=INT,
    reason=TEXT,
    staging_batch=LONG,
)
MALFORMED_LINES = columns(file_id=LONG, line_no=INT, line_text=TEXT, reason=TEXT)

VECTOR_BATCH = columns(transaction_id=TEXT, text_embedding=VECTOR)
CONFLICTING_VECTORS = columns(VECTOR_BATCH, copies=LONG)
EMBEDDING_CALLS = columns(
    run_id=LONG,
    try_no=INT,
    batch_no=INT,
    call_no=INT,
    called_at=TIMESTAMP,
    texts_sent=INT,
    vectors_returned=INT,
    error_text=TEXT,
)
SERVICE_CALLS = columns(
    EMBEDDING_CALLS, outcome=TEXT, waited_seconds=DOUBLE, rows_filled=LONG
)

CLASS_SCORES = columns(
    transaction_id=TEXT,
    model_id=LONG,
    scored_at=TIMESTAMP,
    probs=ArrayType(columns(label=TEXT, prob=DOUBLE)),
)
LABEL_FEEDBACK = columns(
    feedback_id=LONG,
    transaction_id=TEXT,
    category=TEXT,
    given_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
TAXONOMY_VERSIONS = columns(version_id=LONG, published_at=TIMESTAMP, json_text=TEXT)

STAGE_LOG = columns(
    run_id=LONG,
    stage_no=INT,
    stage_name=TEXT,
    try_no=INT,
    outcome=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    error_text=TEXT,
)
COUNTED_STAGE_LOG = columns(STAGE_LOG, rows_in=LONG, rows_out=LONG, rows_rejected=LONG)
