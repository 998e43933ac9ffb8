"""Export the store for other tools as JSON documents or a small weighted sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from vitalsieve.functions.statistics import quantile_rank
from vitalsieve.functions.values import finite_or_null
from vitalsieve.operators.groups import attach
from vitalsieve.operators.quantiles import summarize
from vitalsieve.operators.screening import nullify_missing_tokens
from vitalsieve.schema import CLEAN_READING_SCHEMA, FIELDS, MEASURES
from vitalsieve.sources.endpoints import Endpoint, create_file_endpoint

DOCUMENT_SCHEMA = f"doc_no bigint, {CLEAN_READING_SCHEMA}"


def json_collection(path: str) -> Endpoint:
    """Create an endpoint for a JSON Lines directory with microsecond-precision timestamps."""
    return create_file_endpoint(
        path, "json", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )


def to_json_documents(store: DataFrame) -> DataFrame:
    """Select the document columns, replacing NaN and infinity with null for strict JSON."""
    finite_cols = {name: finite_or_null(col(name)) for name in ("hour", *MEASURES)}
    return store.withColumns(finite_cols).select("doc_no", *FIELDS, "time")


def stratified_sample(
    store: DataFrame,
    strata: tuple[str, ...] = ("age", "gender"),
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Flag exactly ``ceil(fraction * n)`` random documents per stratum of size n as ``chosen``.

    Each document's unique number is hashed without collisions. Documents at or below the
    stratum's exact hash quantile are selected, which avoids sorting each stratum.
    """
    keys = [f"_{name}" for name in strata]
    hashed = nullify_missing_tokens(
        store.withColumns(dict(zip(keys, map(col, strata)))), keys
    )
    hashed = hashed.withColumn("draw", xxhash64(lit(seed), "doc_no"))
    size = col("row_count")
    return attach(
        hashed, summarize(hashed, keys, ["draw"], {"cut": fraction}), keys
    ).select(
        *store.columns,
        size.alias("cohort_size"),
        quantile_rank(fraction, size).alias("sample_size"),
        (size / quantile_rank(fraction, size)).alias("weight"),
        (col("draw") <= col("draw_cut")).alias("chosen"),
    )
