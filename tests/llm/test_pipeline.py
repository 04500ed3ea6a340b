"""End-to-end tests for the corpus pipeline stages."""

import pyarrow as pa

import corpus_pipeline
from galleria.llm.corpus import checkpoint
from galleria.llm.queries import load_tokenizer
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})


def test_each_stage_produces_expected_output(spark, tmp_path):
    good_texts = [generate_text(n, 60) for n in range(60)]
    low_quality_texts = [
        generate_text(n, 60).upper().replace(" ", "!! ") for n in range(100, 130)
    ]
    # The email address is synthetic.
    edge_cases = [
        good_texts[0],
        good_texts[1] + " w1",
        generate_text(70, 60) + " a@b.example",
        None,
        "",
    ]
    ids = [*range(94), None]
    docs_df = documents(
        spark,
        [*good_texts, *low_quality_texts, *edge_cases],
        ids,
        ["a"] * 40 + [None] * 55,
    )
    docs_df = add_conflicting_columns(docs_df)
    labels = pa.table(
        {"doc_id": range(90), "quality": [1] * 60 + [0] * 30}, LABELS_SCHEMA
    )
    folder = write_tables(tmp_path, documents=docs_df.toArrow(), labels=labels)

    rows_by_stage, input_columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = checkpoint(stage(spark, docs_df, folder))
        texts_df = (
            load_tokenizer(spark).decode(docs_df) if name == "tokens" else docs_df
        )
        rows_by_stage[name] = [
            row for row in collect_sorted_tuples(texts_df, "doc_id text") if row[1]
        ]

    assert [doc_id for doc_id, _ in rows_by_stage["quality"]] == [
        *range(60),
        90,
        91,
        92,
    ]
    assert [doc_id for doc_id, _ in rows_by_stage["near_duplicates"]] == [
        *range(60),
        92,
    ]
    assert rows_by_stage["personal_data"] == [
        *enumerate(good_texts),
        (92, generate_text(70, 60) + " [EMAIL]"),
    ]
    first_source_count = sum(doc_id < 40 for doc_id, _ in rows_by_stage["mix"])
    assert (first_source_count, len(rows_by_stage["mix"]) - first_source_count) == (
        20,
        41,
    )
    assert rows_by_stage["tokens"] == rows_by_stage["mix"]


def test_new_batch_is_filtered_by_model_trained_on_labelled_corpus(spark, tmp_path):
    texts = [
        generate_text(n, 60).upper() if n % 2 else generate_text(n, 60)
        for n in range(64)
    ]
    labels = pa.table({"doc_id": range(60), "quality": [1, 0] * 30}, LABELS_SCHEMA)
    folder = write_tables(
        tmp_path, documents=documents(spark, texts[:60]).toArrow(), labels=labels
    )
    batch_df = documents(spark, texts[60:], ids=[1, 0, 700, 701])
    filtered_df = corpus_pipeline.keep_good_quality(spark, batch_df, folder)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (700,)]


def test_handles_empty_corpus(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=DOCUMENTS_SCHEMA.empty_table(),
        labels=LABELS_SCHEMA.empty_table(),
    )
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.count() == 0 and tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "token_ids",
    ]
