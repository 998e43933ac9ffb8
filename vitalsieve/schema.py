"""Field definitions and the schemas used to transport and store readings."""

from collections.abc import Mapping

# The eleven fields of a reading, in schema order, with their types once parsed.
FIELD_TYPES = {
    "id": "string",
    "temperature": "double",
    "date": "date",
    "hour": "double",
    "calories": "double",
    "distance": "double",
    "bpm": "double",
    "steps": "int",
    "age": "string",
    "gender": "string",
    "bmi": "string",
}
FIELDS = tuple(FIELD_TYPES)
KEY_FIELDS = ("id", "date", "hour")
MEASURES = ("temperature", "calories", "distance", "bpm", "steps")
LABELS = ("age", "gender", "bmi")

# Topic, partition and offset identify a broker record; adding the array index identifies a reading.
RECORD_KEY = ("topic", "msg_partition", "msg_offset")
LINEAGE_COLUMNS = (*RECORD_KEY, "pos")

# Sort keys for versions of a reading; the version with the greatest key is the latest.
ARRIVAL_ORDER = ("arrived_at", "reading_no")
WRITE_ORDER = ("written_at", "doc_no")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


WIRE_READING_SCHEMA = to_ddl(dict.fromkeys(FIELDS, "string"))
TYPED_READING_SCHEMA = to_ddl(FIELD_TYPES)
CLEAN_READING_SCHEMA = to_ddl(
    {**FIELD_TYPES, "steps": "double", "time": "timestamp_ntz"}
)
LINEAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, pos int"

FEED_ROW_SCHEMA = f"reading_no bigint, batch_id bigint, arrived_at timestamp_ntz, {TYPED_READING_SCHEMA}"
STORED_DOCUMENT_SCHEMA = (
    f"doc_no bigint, written_at timestamp_ntz, {CLEAN_READING_SCHEMA}"
)
HISTORY_LINE_SCHEMA = "file_no bigint, line_no bigint, line_text string"
BROKER_RECORD_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, msg_time timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
