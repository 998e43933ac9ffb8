"""Predefined jobs that each apply one operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). See each operator for how it handles nulls, ties and duplicate rows.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from vitalsieve.llm import warc
from vitalsieve.llm.chat_layouts import normalise_turns
from vitalsieve.llm.chat_template import audit_formatted, format_turns
from vitalsieve.llm.decontamination import find_contamination
from vitalsieve.llm.html_extraction import extract_main_text, fit_content_model
from vitalsieve.llm.importance import fit_log_ratios, importance_resample
from vitalsieve.llm.jaccard_join import jaccard_components
from vitalsieve.llm.language_id import fit_language_model, identify_languages
from vitalsieve.llm.mixing import MixConfig, plan_mix
from vitalsieve.llm.neighbours import find_nearest_neighbours
from vitalsieve.llm.secret_scan import DETECTORS, GENERIC_DETECTORS, find_secrets
from vitalsieve.operators.groups import attach
from vitalsieve.operators.ordering import number_rows
from vitalsieve.sources.tables import read_repartitioned, read_table
from vitalsieve.workspace import resolve_output_folder

TRAINING_MIX = MixConfig(budget=1.5, max_repeats=2)
SOURCE_WEIGHT_CYCLE = (3, 1, 2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, matching word 10-grams or entire shorter items.

    Returns ``n_words``, the matched word count ``n_hit``, the number of matched items and a digest
    of their ids, a ``contaminated`` flag, and the length of the longest shared word sequence.
    """
    docs = _read_documents(spark, data_dir, "doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and list them in ``spans`` as ``kind:start:end``.

    The per-kind counts and ``base_sha256`` cover the generic detectors' findings in plain text. An
    assignment's span runs from its name to the end of its value. ``n_encoded`` counts secrets found
    only after decoding.
    """
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]
    detectors = [
        detector._replace(whole_match=detector.kind in generic_kinds)
        for detector in DETECTORS
    ]
    base_findings = F.filter(
        "secrets",
        lambda finding: finding.kind.isin(generic_kinds)
        & (size(finding.encodings) == 0),
    )

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter(base_findings, lambda finding: finding.kind == kind)).cast(
            "long"
        )

    encoded_findings = F.filter("secrets", lambda finding: size(finding.encodings) > 0)
    return find_secrets(
        _read_documents(spark, data_dir, "doc_id", "text"), detectors
    ).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in generic_kinds),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        size(encoded_findings).cast("long").alias("n_encoded"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate top-20 inner product neighbours for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third is ``held_out`` from training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(
        _read_documents(spark, data_dir, "doc_id", "text"), model
    ).select(
        *("doc_id", held_out.alias("held_out"), "lang_pred", "score"),
        size("segments").cast("long").alias("n_segments"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = _read_documents(spark, data_dir, "doc_id", "text", "source")
    return plan_mix(docs, cyclic_weights(docs), TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight and flag those selected by weighted sampling.

    The target corpus is the documents labelled good and not toxic. The sampling fraction is the
    fraction of quality-labelled documents that are good, or 1 if there are no quality labels.
    """
    docs = _read_documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    target_ids = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    log_ratios = fit_log_ratios(attach(docs, target_ids, ["doc_id"], "semi"), docs)
    return importance_resample(docs, log_ratios, round(sample_fraction * docs.count()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return jaccard_components(_read_documents(spark, data_dir, "doc_id", "text"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, removing menus, adverts and comments."""
    model = fit_content_model(read_table(spark, data_dir, "pages"))
    pages = read_repartitioned(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read them back.

    Returns each page's payload size and SHA-1 as read back, its ``record_type`` and, for revisit
    records, the page it ``refers_to``.
    """
    chunks = warc.build_page_chunks(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    archives = warc.write_archives(
        chunks, resolve_output_folder(spark, output_dir), grouped=True
    )
    return warc.summarize_records(warc.read_chunks(archives)).select(
        col("headers")[warc.PAGE_ID_HEADER].cast("long").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        col("original_headers")[warc.PAGE_ID_HEADER].cast("long").alias("refers_to"),
    )


def audit_chat_records(records: DataFrame) -> DataFrame:
    """Format chat records (``conv_id``, ``part``, ``record``) of any layout, and audit them."""
    return audit_formatted(format_turns(normalise_turns(records)))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 3, 1, 2 round-robin to the sources in code point order, with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_idx = (col("place") % len(SOURCE_WEIGHT_CYCLE)).cast("int")
    return sources.select(
        "source", get(lit(list(SOURCE_WEIGHT_CYCLE)), weight_idx).alias("weight")
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents").select(*columns)
