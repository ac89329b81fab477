"""Column expressions shared by every job: routing, JSON records and offset documents."""

from oncelog.functions.codec import (
    FEED_COLUMNS,
    FEED_RECORD_SCHEMA,
    JSON_WRITE_OPTIONS,
    decode_value,
    encode_columns,
    is_feed_record,
    is_json_object,
    value_bytes,
)
from oncelog.functions.offset_docs import (
    OFFSET_DOC_SCHEMA,
    batch_id_of,
    explode_offsets,
    offsets_document,
    parse_offset_documents,
    topic_of_ledger_path,
)
from oncelog.functions.routing import partition_of

__all__ = [
    "FEED_COLUMNS",
    "FEED_RECORD_SCHEMA",
    "JSON_WRITE_OPTIONS",
    "OFFSET_DOC_SCHEMA",
    "batch_id_of",
    "decode_value",
    "encode_columns",
    "explode_offsets",
    "is_feed_record",
    "is_json_object",
    "offsets_document",
    "parse_offset_documents",
    "partition_of",
    "topic_of_ledger_path",
    "value_bytes",
]
