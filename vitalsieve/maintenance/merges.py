"""Merge the feed into an existing store, rewriting only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from vitalsieve.operators.groups import Lookup, merge_in_range_partitions
from vitalsieve.operators.repeats import (
    DATED_WEARER_HOUR_KEYS,
    get_latest_documents,
    latest_non_null,
)
from vitalsieve.operators.screening import (
    nullify_missing_values,
    screen_readings,
    get_wearer_readings,
)
from vitalsieve.schema import (
    ARRIVAL_ORDER,
    CLEAN_READING_SCHEMA,
    LABELS,
    MEASURES,
    to_ddl,
)
from vitalsieve.sources.stores import PartitionedTable

_VALUE_TYPES = {**dict.fromkeys(MEASURES, "double"), **dict.fromkeys(LABELS, "string")}


class HourlyStore:
    """A table with one row per wearer and hour that supports upserts."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"id string, time timestamp_ntz, {to_ddl(_VALUE_TYPES)}, action string, date date"
        self.table = PartitionedTable(spark, path, schema, "date")

    def load(self, store: DataFrame) -> None:
        """Load the most recently written document for each wearer and hour."""
        documents = get_latest_documents(store, list(_VALUE_TYPES), by_day=True)
        self.table.replace(documents.withColumn("action", lit("kept")), clustered=True)

    def upsert(self, feed: DataFrame) -> None:
        """Upsert readings in arrival order. Missing values do not overwrite existing ones.

        ``action`` is relative to the initial load, so the merge is idempotent.
        """
        readings = get_wearer_readings(feed)
        existing = self.table.read_partitions_of(readings).withColumn(
            "is_change", lit(False)
        )
        changes = readings.select(
            *DATED_WEARER_HOUR_KEYS,
            *_VALUE_TYPES,
            *ARRIVAL_ORDER,
            lit(True).alias("is_change"),
        )
        versions = existing.unionByName(changes, allowMissingColumns=True)
        merged = merge_in_range_partitions(
            versions, DATED_WEARER_HOUR_KEYS, _merge_versions
        )
        self.table.replace(merged, clustered=True)

    def read(self) -> DataFrame:
        """Return one row per wearer and hour."""
        return self.table.read().drop("date")


class DailyStore:
    """A table of readings that supports overwriting entire wearer-days."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"origin string, row_no bigint, {CLEAN_READING_SCHEMA}"
        self.table = PartitionedTable(spark, path, schema, "date")

    def load(self, store: DataFrame) -> None:
        """Load all stored documents into the table."""
        self.table.replace(
            _tag_origin("store", "doc_no", nullify_missing_values(store))
        )

    def backfill(self, feed: DataFrame) -> None:
        """Write the feed's screened readings, replacing all rows for the same wearer-days."""
        incoming = _tag_origin(
            "feed", "reading_no", screen_readings(nullify_missing_values(feed))
        )
        wearer_days = Lookup(incoming.select("id", "date").distinct(), ["id", "date"])
        unchanged = wearer_days.join(
            self.table.read_partitions_of(wearer_days.summary), "anti"
        )
        self.table.replace(unchanged.unionByName(incoming.select(*unchanged.columns)))

    def read(self) -> DataFrame:
        """Return all readings with their ``origin`` and source row number."""
        return self.table.read()


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per key, giving changes precedence over the stored row."""
    values = (
        latest_non_null(name, ["is_change", *ARRIVAL_ORDER]) for name in _VALUE_TYPES
    )
    stored_action = F.max("action")
    action = (
        when(stored_action.isNull(), "inserted")
        .when(bool_or("is_change") & (stored_action == "kept"), "updated")
        .otherwise(stored_action)
    )
    return versions.groupBy(*DATED_WEARER_HOUR_KEYS).agg(
        *values, action.alias("action")
    )


def _tag_origin(origin: str, row_no_col: str, df: DataFrame) -> DataFrame:
    return df.withColumns({"origin": lit(origin), "row_no": col(row_no_col)})
