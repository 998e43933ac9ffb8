"""Alerts for live heart rates that deviate from the wearer's historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from vitalsieve.functions.statistics import mean_and_stddev
from vitalsieve.operators.groups import Lookup
from vitalsieve.operators.screening import has_wearer, nullify_missing_values
from vitalsieve.sources.stores import EpochTable
from vitalsieve.streaming.job import StreamJob, for_each_batch

_BASELINE_SCHEMA = "baseline_mean double, baseline_stddev double"


def compute_bpm_baselines(store: DataFrame, min_samples: int = 24) -> DataFrame:
    """Compute bpm mean and stddev for each wearer with enough samples and nonzero variance."""
    mean, stddev = mean_and_stddev(col("bpm"))
    per_wearer = nullify_missing_values(
        store.filter(has_wearer()).select("id", "bpm")
    ).groupBy("id")
    baselines = per_wearer.agg(
        count("bpm").alias("n"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
    )
    return baselines.filter(
        (col("n") >= min_samples) & (col("baseline_stddev") > 0)
    ).drop("n")


def bpm_alerts_job(
    feed: DataFrame, store: DataFrame, output_dir: str, z_threshold: float = 3.0
) -> StreamJob:
    """Append an alert for each reading whose absolute bpm z-score exceeds ``z_threshold``.

    Per-wearer baselines are computed from ``store`` on the first run and reused across restarts.
    """
    spark = feed.sparkSession
    baseline_table = EpochTable(
        spark, f"{output_dir}/baselines", f"id string, {_BASELINE_SCHEMA}"
    )
    if not baseline_table.epochs():
        baseline_table.append(compute_bpm_baselines(store), 0)
    baselines = Lookup(baseline_table.rows(), ["id"])
    alert_schema = (
        f"reading_no bigint, id string, bpm double, {_BASELINE_SCHEMA}, side string"
    )
    alert_table = EpochTable(spark, f"{output_dir}/alerts", alert_schema)

    def write_alerts(batch: DataFrame, epoch: int) -> None:
        heart_rates = nullify_missing_values(
            batch.select("reading_no", "id", "bpm")
        ).dropna()
        deviation = col("bpm") - col("baseline_mean")
        outliers = baselines.join(heart_rates, "inner").filter(
            F.abs(deviation) > col("baseline_stddev") * z_threshold
        )
        side = when(deviation > 0, "high").otherwise("low")
        alert_table.append(outliers.withColumn("side", side), epoch)

    return for_each_batch(feed, write_alerts, output_dir, alert_table.rows)
