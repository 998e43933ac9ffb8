"""End-to-end tests of the five-stage pipeline on sample documents with injected test cases."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows, read_parquet_rows

# Fake credential, used only for testing.
SECRET = "password=madeUpForThisTest"


def write_data_folder(spark, folder, sample_dir, input_rows):
    (folder / "benchmark.parquet").symlink_to(f"{sample_dir}/benchmark.parquet")
    docs = with_conflicting_columns(table(spark, input_rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder), docs.columns


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    docs = read_input_rows(sample_dir, "documents")
    benchmark_text = max(
        (item["text"] for item in read_input_rows(sample_dir, "benchmark")), key=len
    )
    words = max((doc["text"] for doc in docs if doc["lang"] == "en"), key=len).split()
    clean, benchmark_prefix, secret_prefix = (
        " ".join(words[start::3][::-1]) for start in range(3)
    )
    injected_texts = [
        None,
        "1234 !!",
        clean,
        clean,
        f"{clean} the",
        f"{benchmark_prefix} {benchmark_text}",
        f"{secret_prefix} {SECRET}",
    ]
    input_rows = [tuple(doc.values()) for doc in docs]
    input_rows += [
        (n, text, None, None, None) for n, text in enumerate(injected_texts, 1000)
    ]
    data_dir, columns = write_data_folder(
        spark, tmp_path, sample_dir, input_rows + input_rows[-1:]
    )

    mixed = rows(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out"))

    *stage_outputs, _ = (
        read_parquet_rows(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    )
    assert [
        sorted(row["doc_id"] for row in output if row["doc_id"] >= 1000)
        for output in stage_outputs
    ] == [
        [1002, 1003, 1004, 1005, 1006, 1006],
        *[[1002, 1005, 1006]] * 3,
    ]
    assert all(list(output[0]) == columns for output in stage_outputs)
    assert len(stage_outputs[0]) >= 0.99 * len(docs) + 6

    texts = {row["doc_id"]: row["text"] for row in stage_outputs[-1]}
    assert texts[1002] == clean and texts[1006].endswith(" password=[redacted]")
    assert "[removed]" in texts[1005] and benchmark_text not in texts[1005]
    assert all(
        row["text"] == texts[row["doc_id"]] and row["copy"] <= 2 for row in mixed
    )
    available_tokens = sum(len(text.split()) for text in texts.values())
    assert sum(len(row["text"].split()) for row in mixed) == pytest.approx(
        1.5 * available_tokens, rel=0.02
    )


def test_keeps_documents_with_letters_when_language_labels_are_missing(
    spark, sample_dir
):
    docs = documents(spark, [None, "", "12 !!", "some words", "слова"])
    assert sorted(
        collect_by_id(corpus_pipeline.keep_known_languages(spark, docs, sample_dir))
    ) == [3, 4]


def test_resume_skips_completed_stages(spark, sample_dir, tmp_path, monkeypatch):
    def run_pipeline(first_predicate, second_predicate, resume):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_predicate)),
            ("second", lambda _, docs, __: docs.filter(second_predicate)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, sample_dir, str(tmp_path), resume)

    failing_predicate = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id < 6", failing_predicate, resume=False)
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id < 6", "doc_id > 3", resume=False)
    assert sorted(
        collect_by_id(run_pipeline(failing_predicate, "doc_id > 3", resume=True))
    ) == [4, 5]


def test_empty_input_returns_empty_mix(spark, sample_dir, tmp_path):
    data_dir, _ = write_data_folder(spark, tmp_path, sample_dir, [])
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
