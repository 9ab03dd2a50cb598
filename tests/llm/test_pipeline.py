"""Test the corpus pipeline with known cases for each filter. The insult is synthetic test data."""

import pytest

import corpus_pipeline
from cauriflow.llm.tables import read_documents
from tests.llm.corpus import (
    make_similar_documents,
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    results,
    add_conflicting_columns,
    write_corpus,
)
from tests.rows import collect_tuples

FOOTER = "Subscribe to our newsletter for more stories like this"
QUESTION = generate_text(-1, 20)

CLEAN_DOCS = [(n, generate_text(n + 10, 40)) for n in range(100)]
TOXIC_DOCS = [(n, f"{generate_text(n + 10, 40)} blockhead") for n in range(100, 130)]
FOOTER_DOCS = [(n, f"{generate_text(n + 10, 40)}\n{FOOTER}") for n in range(130, 136)]
DUPLICATE_DOCS = [
    (140, generate_text(150, 200)),
    (141, generate_text(150, 200)),
    (142, replace_words(generate_text(150, 200), 50)),
]
CONTAMINATED_DOCS = [(150, f"{generate_text(160, 40)} {QUESTION}")]
ROWS = (
    CLEAN_DOCS
    + TOXIC_DOCS
    + FOOTER_DOCS
    + DUPLICATE_DOCS
    + CONTAMINATED_DOCS
    + make_edge_case_documents()
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in ROWS
        ],
        labels=[
            (row[0], None, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS
        ],
        benchmark=[(1, QUESTION)],
    )


def expected_after_each_filter() -> list[list[tuple]]:
    non_toxic_rows = [row for row in ROWS if row not in TOXIC_DOCS]
    line_deduped_rows = [
        (n, text.split("\n")[0] if n in range(130, 135) else text)
        for n, text in non_toxic_rows
    ]
    deduped_rows = list(
        set(line_deduped_rows) - {*DUPLICATE_DOCS[1:], (9002, ""), (None, None)}
    )
    return [
        non_toxic_rows,
        line_deduped_rows,
        deduped_rows,
        [row for row in deduped_rows if row not in CONTAMINATED_DOCS],
    ]


def test_each_stage_removes_expected_content_and_preserves_schema(
    spark, scratch, folder
):
    docs_df = add_conflicting_columns(
        read_documents(spark, folder), "score", "kept", "n_dropped", "contaminated"
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_after_each_filter()
    ):
        docs_df = scratch.store(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        assert results(docs_df, "doc_id", "text", "n_chars") == sort_rows(
            (doc_id, text, text and len(text) or None) for doc_id, text in expected
        )
    assert corpus_pipeline.encode_tokens(spark, docs_df, folder).count() == len(
        expected
    )


def test_removes_near_duplicates_among_similar_documents_in_skewed_data(spark, folder):
    docs_df = documents(spark, make_similar_documents())
    retained_ids = results(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, folder), "doc_id"
    )
    assert len(retained_ids) == 392
    assert retained_ids == sort_rows((n,) for n in (0, 1000, *range(1010, 1400)))


def test_pipeline_tokenizes_filtered_documents(spark, folder, library_tokenizer):
    expected = (
        (doc_id, library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in expected_after_each_filter()[-1]
    )
    actual = collect_tuples(corpus_pipeline.run(spark, folder))
    assert sort_rows(actual) == sort_rows(
        (doc_id, token_ids, len(token_ids)) for doc_id, token_ids in expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
