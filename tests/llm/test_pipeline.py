import hashlib

import pytest

import corpus_pipeline
from seasonbook.llm.tables import SCHEMAS
from tests.llm.corpora import documents, random_text, table

BENCHMARK_ITEM = random_text("benchmark item", 30)
SHARED_LINE = random_text("shared line", 60)


def write_corpus(spark, data_dir):
    """Write synthetic tables that exercise each stage and return the expected texts by doc_id."""
    clean_docs = {n: random_text(n, 80) for n in range(100)}
    noisy_docs = {n: random_text(n, 80).replace(" ", "### ") for n in range(100, 141)}
    unchanged_docs = {
        200: f"{random_text(200, 40)}\n{SHARED_LINE}",
        201: None,
        202: "",
        None: random_text("no id", 80),
    }
    unchanged_docs[203] = "\n".join(
        random_text(f"long {line}", 80) for line in range(1_000)
    )
    overlapping_docs = {
        300: f"{SHARED_LINE}\n{random_text(300, 40)}",
        301: clean_docs[1],
        302: f"{clean_docs[2]} extra",
        303: f"{random_text(303, 40)} {BENCHMARK_ITEM}",
    }
    rows_by_table = {
        "documents": [
            *(clean_docs | noisy_docs | unchanged_docs | overlapping_docs).items(),
            (3, clean_docs[3]),
            (4, noisy_docs[100]),
        ],
        "labels": [(n, int(n in clean_docs), 0) for n in range(140)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name in rows_by_table:
        table(spark, rows_by_table[name], SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return clean_docs | unchanged_docs | {300: random_text(300, 40)}


@pytest.mark.side_by_side
def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    expected = write_corpus(spark, tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(result) == len(expected)
    assert {row.doc_id: row.decoded_sha256 for row in result} == {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.side_by_side
def test_each_stage_handles_empty_input_with_extra_columns(
    spark, data_dir, name, stage
):
    result_df = stage(spark, documents(spark, []), data_dir)
    assert result_df.collect() == []
    assert (result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS) == (
        name != "byte_bpe"
    )
