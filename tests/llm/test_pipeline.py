import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    encode_texts,
)
from tests.support import make_df

HIGH_QUALITY_TEXTS = {n: generate_text(n, n) for n in range(100, 160)}
# Synthetic low-quality text.
LOW_QUALITY_TEXTS = {
    n: generate_text(3 * n - 500, n).upper().replace(" ", "### ")
    for n in range(200, 220)
}
BENCHMARK_ITEM = generate_text(30, 999)
REJECTED_TEXTS_BY_STAGE = {
    "quality": LOW_QUALITY_TEXTS,
    "exact_dedup": {
        300: HIGH_QUALITY_TEXTS[100],
        301: HIGH_QUALITY_TEXTS[101].replace(" ", "", 1),
    },
    "near_dedup": {
        310: replace_words(HIGH_QUALITY_TEXTS[150], [70]),
        311: replace_words(HIGH_QUALITY_TEXTS[150], [3, 70]),
    },
    "decontamination": {
        320: f"{generate_text(70, 320)} {replace_words(BENCHMARK_ITEM, [10, 20])} {generate_text(20, 321)}"
    },
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    texts = HIGH_QUALITY_TEXTS | {
        doc_id: text
        for rejected_texts in REJECTED_TEXTS_BY_STAGE.values()
        for doc_id, text in rejected_texts.items()
    }
    labels = [
        (doc_id, int(doc_id in HIGH_QUALITY_TEXTS))
        for doc_id in HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS
    ]
    make_documents_df(spark, texts).write.parquet(f"{base_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{base_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    return str(base_dir)


def test_each_stage_drops_expected_documents_and_failed_run_resumes(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def fail_stage(*args):
        raise OSError("stopped for the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    completed_stages = [(name, fail_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[2:]])
    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    input_rows = set(spark.read.parquet(f"{corpus_dir}/documents.parquet").collect())
    for name, rejected_texts in REJECTED_TEXTS_BY_STAGE.items():
        output_rows = set(spark.read.parquet(f"{tmp_path}/{name}-*").collect())
        assert output_rows == {
            row for row in input_rows if row.doc_id not in rejected_texts
        }
        input_rows = output_rows
    token_counts = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(token_ids)
        for doc_id, token_ids in encode_texts(HIGH_QUALITY_TEXTS).items()
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("exact_dedup", {1, 2, 7}), ("near_dedup", {5, 7}), ("decontamination", set())],
)
def test_filters_return_one_row_per_retained_edge_case_document(
    spark, corpus_dir, name, dropped
):
    docs = make_documents_df(spark, [], with_odd=True)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        EDGE_CASE_TEXTS.keys() - dropped
    )


def test_quality_stage_handles_edge_case_documents(spark, corpus_dir):
    docs = make_documents_df(spark, [], with_odd=True)
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs, corpus_dir)
    doc_ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        len(doc_ids) == len(set(doc_ids))
        and {6, 7, 2**62} <= set(doc_ids) <= EDGE_CASE_TEXTS.keys()
    )


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{corpus_dir}/{table}").limit(0).write.parquet(
            f"{tmp_path}/{table}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
