"""Write cleaned readings to the store and incrementally update the dashboard's daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vitalsieve.operators.cleaning import clean_messages
from vitalsieve.operators.repeats import WEARER_HOUR_KEYS, get_latest_per_key
from vitalsieve.rules import STANDARD_RULES, Rules
from vitalsieve.schema import MEASURES, LINEAGE_SCHEMA, LINEAGE_COLUMNS, to_ddl
from vitalsieve.sources.endpoints import Endpoint
from vitalsieve.sources.stores import KeyedTable, PartitionedTable
from vitalsieve.streaming.job import StreamJob, cached
from vitalsieve.workspace import pin

_RECENCY_ORDER = ("msg_time", *LINEAGE_COLUMNS)
_MEASURES_SCHEMA = to_ddl(dict.fromkeys(MEASURES, "double"))
_HOUR_SCHEMA = "date date, time timestamp_ntz"
_SUM_MEASURES = ("steps", "calories", "distance")
_AVG_MEASURES = ("bpm", "temperature")
_DAILY_COLUMN_TYPES = {
    "date": "date",
    "readings": "bigint",
    "wearers": "bigint",
    **{f"total_{name}": "double" for name in _SUM_MEASURES},
    **{f"{name}_mean": "double" for name in _AVG_MEASURES},
}


def dashboard_job(
    records: DataFrame,
    store: Endpoint,
    output_dir: str,
    checkpoint: str,
    rules: Rules = STANDARD_RULES,
) -> StreamJob:
    """Append cleaned readings to ``store`` and update the affected daily metrics in ``output_dir``.

    Metrics use the latest reading per wearer and hour by broker time, regardless of delivery order.
    Each micro-batch reaggregates only the affected hours, then rolls hourly sums up to their dates.
    Sums are never adjusted by subtraction, so a corrected outlier leaves no rounding error behind.
    The job's state tables are stored under the checkpoint directory.
    """
    spark = records.sparkSession
    schema = f"{_HOUR_SCHEMA}, id string, msg_time timestamp_ntz, {LINEAGE_SCHEMA}, {_MEASURES_SCHEMA}"
    latest_table = KeyedTable(
        spark, f"{checkpoint}/counted", schema, WEARER_HOUR_KEYS, bucket_by="time"
    )
    hourly_schema = f"{_HOUR_SCHEMA}, readings bigint, {_MEASURES_SCHEMA}"
    hourly_sums = KeyedTable(
        spark, f"{checkpoint}/hours", hourly_schema, ["date", "time"]
    )
    wearers = KeyedTable(
        spark,
        f"{checkpoint}/wearers",
        "date date, id string",
        ["date", "id"],
        bucket_by="date",
    )
    dashboard = PartitionedTable(spark, output_dir, to_ddl(_DAILY_COLUMN_TYPES), "date")

    def process_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            store.append_epoch(batch.drop("msg_time"), epoch)
            incoming = batch.filter(col("time").isNotNull()).withColumn(
                "is_new", lit(True)
            )
            existing = latest_table.read(before=epoch, among=incoming.select("time"))
            versions = incoming.unionByName(existing, allowMissingColumns=True)
            value_columns = ["date", *_RECENCY_ORDER, *MEASURES, "is_new"]
            latest = pin(
                get_latest_per_key(
                    versions, WEARER_HOUR_KEYS, _RECENCY_ORDER, value_columns
                )
            )

        updates = latest.filter("is_new")
        latest_table.upsert(updates, epoch)
        wearers.upsert(updates.select("date", "id").distinct(), epoch)
        agg_exprs = count("*").alias("readings"), *(
            F.sum(name).alias(name) for name in MEASURES
        )
        hourly_sums.upsert(latest.groupBy("date", "time").agg(*agg_exprs), epoch)
        dates = updates.select("date")
        dashboard.replace(
            _aggregate_daily_metrics(
                hourly_sums.read(among=dates), wearers.read(among=dates)
            )
        )

    writer = clean_messages(records, rules, ["msg_time"]).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(
        spark, writer, checkpoint, dashboard.read, (*store.folders(), output_dir)
    )


def _aggregate_daily_metrics(hourly_sums: DataFrame, wearers: DataFrame) -> DataFrame:
    daily_metrics = hourly_sums.groupBy("date").agg(
        F.sum("readings").alias("readings"),
        *(F.sum(name).alias(f"total_{name}") for name in _SUM_MEASURES),
        *(
            (F.sum(name) / F.sum("readings")).alias(f"{name}_mean")
            for name in _AVG_MEASURES
        ),
    )
    return daily_metrics.join(
        wearers.groupBy("date").agg(count("*").alias("wearers")), "date"
    )
