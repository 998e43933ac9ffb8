"""Helpers that build small corpus tables and filler text for this package's tests."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "size",
    "count",
    "tag",
    "node",
    "id",
    "_salt",
    "odd.name",
)


def table(spark, values, schema: str, partitions: int = 3):
    """Create a DataFrame from tuples, padding missing trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def documents(spark, texts):
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return table(spark, enumerate(texts), DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )


def with_conflicting_columns(df, *extra_columns: str):
    """Append ``CONFLICTING_COLUMNS`` and ``extra_columns``, each set to the literal ``extra``."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows as dicts indexed by ``key``, which must be unique."""
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def random_words(rng: Random, count: int, vocabulary: int = 100_000) -> list[str]:
    """Generate ``count`` random filler words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]
