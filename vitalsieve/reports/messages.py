"""Reports on broker records: validity, field profiles, offset gaps, partition load and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    get,
    inline,
    lead,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    try_divide,
    unhex,
    when,
)

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.clock import epoch_hours
from vitalsieve.functions.messages import (
    infer_message_field_types,
    parse_message_readings,
)
from vitalsieve.functions.readings import OK, validation_status
from vitalsieve.operators.groups import attach
from vitalsieve.operators.ordering import integer_levels, forward_fill, scan
from vitalsieve.rules import ScreeningRules
from vitalsieve.schema import FIELDS, RECORD_KEY
from vitalsieve.workspace import pin

_TOPIC_PARTITION_KEYS = ["topic", "msg_partition"]


def classify_records(
    records: DataFrame, screening: ScreeningRules = ScreeningRules()
) -> tuple[DataFrame, DataFrame]:
    """Classify each record and return the results and the dead letters with their raw payloads.

    Each result has a ``status`` (no_value, malformed, empty or ok), counts of all ``readings`` and
    ``usable`` ones, and a ``resent`` flag for payloads already seen in the same partition.
    """
    payload = col("msg_value")
    valid_flags = col("passes")
    validation_expr = transform(
        parse_message_readings(payload, screening),
        lambda reading: validation_status(reading, screening) == OK,
    )
    status = (
        when(payload.isNull() | (octet_length(payload) == 0), "no_value")
        .when(valid_flags.isNull(), "malformed")
        .when(size(valid_flags) == 0, "empty")
        .otherwise("ok")
    )
    # Parse messages only once. Only dead letters keep their payload; the others get a digest.
    classified_df = pin(
        records.withColumn("passes", validation_expr)
        .withColumns(
            {
                "status": status,
                "readings": coalesce(array_size(valid_flags), lit(0)),
                "usable": coalesce(
                    array_size(array_remove(valid_flags, False)), lit(0)
                ),
                "digest": when(size(valid_flags) > 0, unhex(sha2(payload, 256))),
                "msg_value": when(valid_flags.isNull(), payload),
            }
        )
        .drop("passes")
    )
    duplicate_digests = (
        classified_df.filter(col("digest").isNotNull())
        .groupBy(*_TOPIC_PARTITION_KEYS, "digest")
        .agg(F.min("msg_offset").alias("original_offset"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_resent = coalesce(col("msg_offset") > col("original_offset"), lit(False))
    results = attach(
        classified_df, duplicate_digests, [*_TOPIC_PARTITION_KEYS, "digest"]
    ).select(*RECORD_KEY, "status", "readings", "usable", is_resent.alias("resent"))
    dead_letters = classified_df.filter(col("status").isin("no_value", "malformed"))
    return results, dead_letters.select(*records.columns, "status")


def profile_fields(records: DataFrame) -> DataFrame:
    """Count readings and messages per topic, field and JSON type, with first and last seen times."""
    fields = sort_array(flatten(infer_message_field_types(col("msg_value"))))
    messages = records.select("topic", "msg_time", fields.alias("fields"))
    # Sorting makes equal fields adjacent; flag the first of each so the message counts only once.
    flagged_fields = transform(
        "fields",
        lambda field, index: field.withField(
            "is_first", ~field.eqNullSafe(get("fields", index - 1))
        ),
    )
    return (
        messages.select("topic", "msg_time", inline(flagged_fields))
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("readings"),
            count_if("is_first").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("field").isin(*FIELDS))
    )


def find_offset_anomalies(records: DataFrame) -> DataFrame:
    """Find missing offset ranges (``gap``) and duplicate offsets (``repeat``) per partition."""
    offset = col("msg_offset")
    previous_offset = col("previous_offset")
    offset_counts = pin(records.groupBy(*RECORD_KEY).agg(count("*").alias("copies")))
    lagged_offsets = scan(
        offset_counts,
        _TOPIC_PARTITION_KEYS,
        integer_levels(offset),
        {"previous_offset": forward_fill(offset)},
        include_current=False,
    )
    anomaly_columns = {
        "gap": dict(
            first_offset=previous_offset + 1,
            last_offset=offset - 1,
            records=offset - previous_offset - 1,
        ),
        "repeat": dict(
            first_offset=offset, last_offset=offset, records=col("copies") - 1
        ),
    }
    return (
        lagged_offsets.select(
            *_TOPIC_PARTITION_KEYS, unpivot("finding", anomaly_columns)
        )
        .filter(col("records") > 0)
        .select(
            *_TOPIC_PARTITION_KEYS, "first_offset", "last_offset", "finding", "records"
        )
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's daily traffic and its load relative to the topic average.

    Every partition that ever had a record is included on each day its topic had traffic.
    """
    payload_bytes = coalesce(octet_length("msg_value"), lit(0))
    daily_traffic = pin(
        records.groupBy(
            *_TOPIC_PARTITION_KEYS, col("msg_time").cast("date").alias("msg_date")
        ).agg(
            count("*").alias("records"),
            F.sum(payload_bytes).alias("value_bytes"),
            F.max(payload_bytes).alias("largest_bytes"),
        )
    )
    partition_dates = (
        daily_traffic.select(*_TOPIC_PARTITION_KEYS)
        .distinct()
        .join(daily_traffic[["topic", "msg_date"]].distinct(), "topic")
    )
    zero_filled_df = partition_dates.join(
        daily_traffic, [*_TOPIC_PARTITION_KEYS, "msg_date"], "left"
    ).fillna(0)
    avg_partition_bytes = avg("value_bytes").over(
        Window.partitionBy("topic", "msg_date")
    )
    return zero_filled_df.withColumn(
        "load_factor", try_divide("value_bytes", avg_partition_bytes)
    )


def detect_sender_outages(records: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps of at least ``min_hours`` clock hours in the messages of a previously seen site.

    The record key identifies the site. ``heard_again`` is null if the outage lasts through the
    final hour of the input. Records are first aggregated to one row per site and hour, so each
    window partition is bounded by the number of hours in the time range.
    """
    hour = epoch_hours(col("msg_time"))
    active_hours = (
        records.filter(octet_length("msg_key") > 0)
        .groupBy("msg_key", hour.alias("hour_no"))
        .agg(F.min("msg_time").alias("earliest"), F.max("msg_time").alias("latest"))
        .withColumn("end_of_records", records.agg(F.max(hour) + 1).scalar())
    )
    sender_window = Window.partitionBy("msg_key").orderBy("hour_no")
    outage_end = coalesce(lead("hour_no").over(sender_window), "end_of_records")
    return active_hours.select(
        lower(F.hex("msg_key")).alias("key_hex"),
        col("latest").alias("last_heard"),
        lead("earliest").over(sender_window).alias("heard_again"),
        (outage_end - col("hour_no") - 1).alias("silent_hours"),
    ).filter(col("silent_hours") >= min_hours)
