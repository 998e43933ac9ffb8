"""Reports on how type casting and validation affect raw string readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.readings import OK, parse_field, validation_status
from vitalsieve.functions.statistics import mode_sort_key
from vitalsieve.functions.values import count_true
from vitalsieve.operators.screening import add_event_time, cast_readings
from vitalsieve.rules import (
    BLANK_FEED_RULES,
    MISSING_VALUE_TOKENS,
    STANDARD_RULES,
    ScreeningRules,
)
from vitalsieve.schema import FIELD_TYPES, FIELDS

_OUTCOMES = ("null_values", "blanks", "nan_tokens", "unreadable", "usable")

_SCREENING_VARIANTS = {
    "kept_nulls_only": ScreeningRules(missing_ids=(), missing_labels=()),
    "kept_blanks": BLANK_FEED_RULES.screening,
    "kept_all_tokens": STANDARD_RULES.screening,
}


def validate_readings(
    raw_df: DataFrame, screening: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Cast each reading and add the ``time``, ``present_fields`` and ``verdict`` columns.

    Rejected readings also keep their raw values in the ``original`` struct.
    """
    typed_df = cast_readings(raw_df.withColumn("original", struct(*FIELDS)), screening)
    non_null_count = count_true(typed_df[name].isNotNull() for name in FIELDS)
    validated_df = add_event_time(typed_df).withColumns(
        {
            "present_fields": non_null_count,
            "verdict": validation_status(typed_df, screening),
        }
    )
    return validated_df.withColumn(
        "original", when(col("verdict") != OK, col("original"))
    )


def summarize_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count cast outcomes per field and report its most frequent unparseable value."""

    def classify_value(name: str) -> dict[str, Column]:
        text = col(name)
        outcome = (
            when(text.isNull(), "null_values")
            .when(text == "", "blanks")
            .when(text.isin(*MISSING_VALUE_TOKENS), "nan_tokens")
            .when(parse_field(name, text, ScreeningRules()).isNull(), "unreadable")
            .otherwise("usable")
        )
        return {"outcome": outcome, "text": text}

    unparseable_text = when(col("outcome") == "unreadable", col("text")).alias("text")
    field_outcomes = raw_df.select(
        unpivot("field", {name: classify_value(name) for name in FIELDS})
    )
    counts = field_outcomes.groupBy("field", "outcome", unparseable_text).agg(
        count("*").alias("n")
    )
    all_fields_df = raw_df.sparkSession.range(1).select(
        explode(lit(list(FIELDS))).alias("field")
    )
    sort_key = when(col("text").isNotNull(), mode_sort_key(col("text"), col("n")))
    return (
        counts.unionByName(all_fields_df, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *(
                F.sum(when(col("outcome") == name, col("n")).otherwise(0)).alias(name)
                for name in _OUTCOMES
            ),
            F.min(sort_key)["label"].alias("top_unreadable"),
        )
    )


def sweep_missing_thresholds(raw_df: DataFrame) -> DataFrame:
    """Count readings retained at each missing-field threshold under three definitions of missing."""

    def count_missing(names: list[str], rules: ScreeningRules) -> Column:
        return count_true(
            parse_field(name, col(name), rules).isNull() for name in names
        )

    # The variants differ only on string fields, so parse numbers and dates once for all three.
    string_fields = [name for name, dtype in FIELD_TYPES.items() if dtype == "string"]
    counted_df = raw_df.withColumn(
        "shared",
        count_missing(
            [name for name in FIELDS if name not in string_fields], ScreeningRules()
        ),
    )
    missing_counts = [
        (col("shared") + count_missing(string_fields, rules)).alias(variant)
        for variant, rules in _SCREENING_VARIANTS.items()
    ]
    histogram = counted_df.groupBy(*missing_counts).count()

    # Add a placeholder row with no count so every threshold appears even when the input is empty.
    thresholds = explode(sequence(lit(0), lit(len(FIELDS))))
    padded_histogram = histogram.unionByName(
        raw_df.sparkSession.range(1), allowMissingColumns=True
    )
    retained_counts = (
        F.sum(
            when(col(variant) <= col("max_missing"), col("count")).otherwise(0)
        ).alias(variant)
        for variant in _SCREENING_VARIANTS
    )
    return (
        padded_histogram.withColumn("max_missing", thresholds)
        .groupBy("max_missing")
        .agg(*retained_counts)
    )
