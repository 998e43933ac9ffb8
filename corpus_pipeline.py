"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but
the last preserve the document schema. ``run`` checkpoints each result as Parquet in shared storage
and reads it back, so losing an executor recomputes at most part of one stage, and an interrupted
run can resume from its last completed stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalsieve.llm.decontamination import decontaminate
from vitalsieve.llm.jaccard_join import drop_near_duplicates
from vitalsieve.llm.jobs import TRAINING_MIX, cyclic_weights
from vitalsieve.llm.language_id import fit_language_model, filter_by_language
from vitalsieve.llm.mixing import mix_sources
from vitalsieve.llm.secret_scan import redact_secrets
from vitalsieve.sources.files import is_folder, move
from vitalsieve.sources.tables import read_repartitioned, read_table
from vitalsieve.workspace import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    The model is trained on documents with a language label. If none are labelled, there is no
    basis for language filtering, so every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials without dropping any documents."""
    return redact_secrets(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample each document up to twice to match the source weights; ``copy`` numbers the copies."""
    return mix_sources(docs, cyclic_weights(docs), TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_target_weights),
]


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the training mix.

    Each stage writes a new table named after it in ``output_dir``, which defaults to a new folder
    in ``spark.checkpoint.dir``. A table is moved to its final path only once fully written. With
    ``resume``, completed tables from an earlier run on the same input are reused; otherwise they
    raise ``FileExistsError``. Partial output from interrupted runs remains in ``_drafts``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_repartitioned(spark, data_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{output_root}/{name}"
        if not is_folder(spark, table_path):
            staging_path = f"{output_root}/_drafts/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(staging_path)
            move(spark, staging_path, table_path)
        elif not resume:
            raise FileExistsError(
                f"{table_path} is from an earlier run; resume it or use a new folder"
            )
        docs = spark.read.parquet(table_path)
    return docs
