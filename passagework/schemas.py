"""Schemas for all entities. Readers specify these explicitly and never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by the keyword ``fields``."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Composite key: chunk_index is only unique within a report.
CHUNK_KEY = ["source", "chunk_index"]

# Embedding dimensions of the models used for snapshots and for the vector table.
SNAPSHOT_EMBEDDING_DIM = 384
STORE_EMBEDDING_DIM = 768

RAW_FILE_SCHEMA = struct(
    path=STRING, modified_at=TIMESTAMP, length=LONG, content=BINARY
)
NOTIFICATION_SCHEMA = struct(
    event_id=LONG,
    path=STRING,
    event_type=STRING,
    event_time=TIMESTAMP,
    published_at=TIMESTAMP,
)
DOCUMENT_SCHEMA = struct(source=STRING, text=STRING, pages=LONG)
CHUNK_SCHEMA = struct(
    source=STRING, pages_count=LONG, chunk_index=LONG, chunk_length=LONG, chunk=STRING
)
STORE_ROW_SCHEMA = struct(
    doc_id=STRING, source=STRING, chunk_index=LONG, chunk_text=STRING, embedding=VECTOR
)
STORE_INSERT_SCHEMA = struct(struct(insert_id=LONG, run_at=TIMESTAMP), STORE_ROW_SCHEMA)
QUESTION_SCHEMA = struct(query_id=LONG, question=STRING, embedding=VECTOR)
REQUEST_SCHEMA = struct(
    request_id=LONG,
    asked_at=TIMESTAMP,
    question=STRING,
    source=STRING,
    embedding=VECTOR,
)
RELEVANCE_LABEL_SCHEMA = struct(query_id=LONG, source=STRING, relevant=INT)
FILE_LINE_SCHEMA = struct(shard=STRING, line_no=LONG, line=STRING)

LOGGED_HITS_TYPE = ArrayType(
    struct(rank=INT, source=STRING, chunk_index=LONG, score=DOUBLE, chunk=STRING)
)
LOG_LINE_SCHEMA = struct(
    timestamp=TIMESTAMP,
    query_id=LONG,
    question=STRING,
    retrieved_chunks=LOGGED_HITS_TYPE,
    answer=STRING,
)
LOG_RECORD_SCHEMA = struct(
    log_id=LONG,
    logged_at=TIMESTAMP,
    loaded_at=TIMESTAMP,
    request_id=LONG,
    question=STRING,
    retrieved_chunks=LOGGED_HITS_TYPE,
    answer=STRING,
)
