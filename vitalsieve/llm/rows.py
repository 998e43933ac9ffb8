"""Helpers for applying results computed on narrow summaries to the original wide rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from vitalsieve.operators.groups import Lookup

_MANTISSA_BITS = 52


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so ``columns`` can be added without name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing fields of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, col(column) if isinstance(column, str) else column)
    return df.select(row.alias("row")).select("row.*")


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack documents, updating their text and any ``n_chars`` where ``text`` is not null."""
    columns = {"text": coalesce(text, "row.text")}
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "row.n_chars")
    return unpack_rows(df, columns)


def uniform(*keys: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random but depends on the keys alone."""
    bits = shiftrightunsigned(xxhash64(*keys), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / 2.0**_MANTISSA_BITS


def row_identity(df: DataFrame, key_col: str, content_col: str) -> Column:
    """Build a compact fingerprint that identifies exact duplicate rows and sorts by ``key_col``."""
    other_cols = (
        f"`{name.replace('`', '``')}`" for name in df.columns if name != content_col
    )
    digest = xxhash64(content_col, isnull(content_col), to_json(struct(*other_cols)))
    return struct(col(key_col).alias("key"), digest.alias("digest"))


def replicate_rows(df: DataFrame, identity: Column, plan_df: DataFrame) -> DataFrame:
    """Replicate each distinct row per ``plan_df``, returning packed rows with a 1-based ``copy``.

    For each ``identity``, ``plan_df`` holds the input row count (``found``) and the target count
    (``copies``). Its other columns are passed through. Rows absent from the plan are kept as is.
    """
    lookup = Lookup(plan_df, ["identity"])
    joined_df = lookup.join(pack_rows(df, identity=identity)).fillna(
        1, ["found", "copies"]
    )
    retained_df = joined_df.filter(col("copies") > 0)
    is_duplicate = col("found") > 1
    if not lookup.summary.filter(is_duplicate).isEmpty():
        deduplicated_df = retained_df.filter(is_duplicate).dropDuplicates(["identity"])
        retained_df = retained_df.filter(~is_duplicate).unionByName(deduplicated_df)
    return retained_df.withColumn("copy", explode(sequence(lit(1), "copies")))
