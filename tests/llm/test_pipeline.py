"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import pytest

import corpus_pipeline
from carelake.llm.tables import SCHEMAS
from carelake.session import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    benchmark,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
ESSAY = generate_text("essay", 5000)
TEXTS = {
    1: f"{generate_text(1, 40)}\n{PASSAGE}",
    2: ESSAY,
    3: None,
    4: "too short",
    5: f"{PASSAGE}\n{generate_text(5, 40)}",
    6: f"{generate_text(1, 40)}\n{PASSAGE}",
    7: f"{ESSAY} indeed",
    8: f"{generate_text(8, 200)} {ITEM}",
    None: generate_text("no id", 40),
}
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [None, 1, 2, 2, 5, 6, 7, 8],
    "line_dedup": [None, 1, 2, 2, 5, 7, 8],
    "simhash_near_dedup": [None, 1, 2, 5, 8],
    "benchmark_decontamination": [None, 1, 2, 5],
    "byte_bpe": [None, 1, 2, 5],
}


def write_data_folder(spark, folder, texts):
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["documents"])
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark(spark, [ITEM]).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_folder(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (2, ESSAY)]
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, data_dir, tmp_path
):
    source_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(EXPECTED_IDS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        assert docs.filter("n_chars != length(text) OR key != 'mine'").isEmpty()
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ] == EXPECTED_IDS_BY_STAGE[name]


def test_tokens_decode_to_cleaned_texts(spark, data_dir):
    cleaned_texts = {
        doc_id: TEXTS[doc_id] for doc_id in EXPECTED_IDS_BY_STAGE["byte_bpe"]
    } | {5: generate_text(5, 40)}
    expected = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in cleaned_texts.items()
    }
    assert (
        collect_by_id(corpus_pipeline.run(spark, data_dir), "decoded_sha256")
        == expected
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
