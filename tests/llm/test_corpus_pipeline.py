"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import pytest

import corpus_pipeline
from quadloom.session import materialize
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 25)
CLEAN = range(300)
TOXIC = range(300, 360)
COPIES = (400, 401)
LEAKS = (500,)


def write_corpus(spark, data_dir, texts, labels, items):
    documents = [
        (doc_id, text, None, f"source {(doc_id or 0) % 3}", None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_df(spark, documents, DOCUMENTS_SCHEMA)
        ),
        "labels": create_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_df(spark, items, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = [(n, generate_text(n, 80)) for n in CLEAN] + [
        (n, f"{generate_text(n, 80)} zwrax") for n in TOXIC
    ]
    texts += [
        (400, generate_text(1, 80)),
        (401, replace_words(generate_text(2, 80), [40])),
        (500, f"so {BENCHMARK_ITEM}"),
    ]
    labels = [(n, int(n in TOXIC)) for n in range(360)]
    docs = write_corpus(
        spark,
        tmp_path,
        texts + make_edge_case_documents(),
        labels,
        [(1, BENCHMARK_ITEM)],
    )
    tracked_ids = {n for n, _ in texts}
    columns = docs.columns
    *filter_stages, (_, mix_stage), (_, pack_stage) = corpus_pipeline.STAGES
    remaining_ids = set(tracked_ids)
    for (_, stage), removed_ids in zip(
        filter_stages, (TOXIC, COPIES, LEAKS), strict=True
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, str(tmp_path))
        ), remaining_ids - set(removed_ids)
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.collect()} & tracked_ids == remaining_ids
        )
    mixed = materialize(mix_stage(spark, docs, str(tmp_path)))
    assert mixed.columns == columns and mixed.count() > docs.count()
    sequences = pack_stage(spark, mixed, str(tmp_path))
    segments = sequences.selectExpr("inline(arrays_zip(doc_ids, doc_offsets))")
    packed_ids = segments.filter("doc_offsets = 0").select("doc_ids")
    assert (
        packed_ids.count() == mixed.count()
        and packed_ids.exceptAll(mixed.select("doc_id")).isEmpty()
    )


@pytest.mark.parametrize("texts", [[], [(1, "just one")]])
def test_handles_empty_and_single_document_corpora(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts, [], [])
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        n for n, _ in texts
    }
