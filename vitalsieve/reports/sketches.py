"""Rolling metrics computed by merging small daily sketches instead of rescanning rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    unix_date,
    when,
)

from vitalsieve.functions.arrays import unpivot
from vitalsieve.operators.screening import has_wearer, nullify_missing_values
from vitalsieve.schema import MEASURES

BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# At these sizes, the KLL rank error is about 0.4% and the HLL count error is about 0.6%.
_KLL_SIZE = 800
_HLL_BITS = 15


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Compute the value count ``n`` and a mergeable quantile ``sketch`` per date and measure."""
    dated_readings = nullify_missing_values(
        feed.filter(col("date").isNotNull()).select("date", *MEASURES)
    )
    daily_sketches = dated_readings.groupBy("date").agg(
        *(count(name).alias(f"{name}_n") for name in MEASURES),
        *(
            kll_sketch_agg_double(col(name).cast("double"), _KLL_SIZE).alias(name)
            for name in MEASURES
        ),
    )
    per_measure = {
        name: {"n": col(f"{name}_n"), "sketch": col(name)} for name in MEASURES
    }
    return daily_sketches.select("date", unpivot("measure", per_measure))


def compute_rolling_quantiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate quantiles over the ``days`` ending on each date from ``build_daily_sketches``."""
    exploded_df = sketches.withColumn("lag", explode(sequence(lit(0), lit(days - 1))))
    merged_sketches = exploded_df.groupBy(
        date_add("date", "lag").alias("date"), "measure"
    ).agg(
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        bool_or(col("lag") == 0).alias("occurs"),
    )
    quantiles = [
        when(col("n") > 0, kll_sketch_get_quantile_double("sketch", lit(p))).alias(name)
        for name, p in BAND_QUANTILES.items()
    ]
    return merged_sketches.filter("occurs").select("date", "measure", "n", *quantiles)


def estimate_active_wearers(readings: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct wearer counts for each date."""
    daily_sketches = (
        readings.filter(has_wearer() & col("date").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("id", _HLL_BITS).alias("sketch"),
        )
        .withColumn("day_no", unix_date("date"))
    )
    # This unpartitioned window holds only one fixed-size sketch per day.
    date_window = Window.orderBy("day_no")
    sketch_union = hll_union_agg("sketch")
    return daily_sketches.select(
        "date",
        "readings",
        hll_sketch_estimate("sketch").alias("wearers_day"),
        hll_sketch_estimate(sketch_union.over(date_window.rangeBetween(-6, 0))).alias(
            "wearers_week"
        ),
        hll_sketch_estimate(sketch_union.over(date_window)).alias("wearers_ever"),
    )
