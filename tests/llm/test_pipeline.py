"""Per-stage and end-to-end tests for the corpus pipeline. Documents and insults are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows, table
from tieout.sources.scratch import stage


def write_input_tables(spark, folder, rows, labels) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def collect_doc_ids(docs_df) -> set:
    return {doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, language, 90), language)
        for doc_id, language in enumerate(["en", "de"] * 40)
    ]
    toxic_texts = {
        doc_id: f"nitwit {generate_text(rng, 'en', 90)} nitwit"
        for doc_id in range(100, 125)
    }
    rows += [(doc_id, text, "en") for doc_id, text in toxic_texts.items()]
    long_text = generate_text(rng, "de", 6000)
    rows += [(200, "404", "en"), (201, None, None), (300, rows[0][1].upper(), "en")]
    rows += [(400, long_text, None), (401, f"{long_text} zu", "de")]
    labels = [
        (doc_id, int(doc_id in toxic_texts)) for doc_id, _, _ in rows if doc_id < 120
    ]
    folder = write_input_tables(spark, tmp_path, rows, labels)

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_removals = [{200, 201}, set(toxic_texts), {0}, {401}, set()]
    for (_, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, expected_removals, strict=True
    ):
        result_df = stage(run_stage(spark, docs_df, folder), "test")
        assert collect_doc_ids(docs_df) - collect_doc_ids(result_df) == removed_ids
        assert (
            result_df.columns == docs_df.columns or "sequence_id" in result_df.columns
        )
        docs_df = result_df
    assert {"ids", "sequence_id", "offset"} <= set(docs_df.columns)


@pytest.mark.parametrize(
    "rows, firsts",
    [([], []), (make_edge_case_rows(), [3, 4, 6, 7, 9, 10, 11, 12, 100, 100, None])],
    ids=["empty", "odd"],
)
def test_pipeline_packs_each_retained_document_once(spark, tmp_path, rows, firsts):
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, rows, [(3, None), (None, 1)])
    )
    actual_df = packed_df.filter("piece = 0").select("doc_id")
    assert sorted(collect_rows(actual_df), key=str) == sorted(
        ((doc_id,) for doc_id in firsts), key=str
    )
