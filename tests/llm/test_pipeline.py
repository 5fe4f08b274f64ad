import corpus_pipeline
from coverbook.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    QUESTION,
    generate_text,
)
from tests.support.compare import collect_column, values


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, odd_corpus, odd_docs
):
    docs_df, dropped = odd_docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_texts = collect_column(docs_df, "text")
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == odd_docs.dtypes
        dropped[name] = set(input_texts) - set(collect_column(docs_df, "text"))

    assert (
        {None, "", "12 345 ###", "x" * 3_000}
        <= dropped["language_id"]
        <= set(EDGE_CASE_TEXTS)
    )
    assert dropped["near_dedup"] == {generate_text(5, 300) + " more"}
    assert dropped["decontamination"] == {EDGE_CASE_TEXTS[11], QUESTION}
    texts = collect_column(docs_df, "text")
    assert len(texts) == len(set(texts))
    assert {
        generate_text(5, 300),
        generate_text(6, 80),
        generate_text(7, 80),
        generate_text(8, 80),
        EDGE_CASE_TEXTS[12],
    } <= set(texts)
    assert set(values(docs_df, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    assert all(
        collect_column(
            corpus_pipeline.encode_pieces(spark, docs_df, odd_corpus), "round_trip"
        )
    )


def test_redacts_secrets_and_updates_n_chars(spark, odd_corpus, odd_docs):
    redacted_df = corpus_pipeline.redact_secrets(spark, odd_docs, odd_corpus)
    changed_rows = set(values(redacted_df, "text", "n_chars")) - {
        (text, None if text is None else len(text))
        for text in collect_column(odd_docs, "text")
    }
    ((text, length),) = changed_rows
    assert text.startswith("😀 TOKEN = '[REDACTED]' ") and "AKIA" not in text
    assert length == len(text)


def test_unlabelled_corpus_drops_only_texts_without_letters(
    spark, odd_corpus, odd_docs
):
    unlabelled_df = odd_docs.where("doc_id < 4")
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, odd_corpus)
    assert collect_column(filtered_df, "doc_id") == [2, 3]


def test_pipeline_returns_no_rows_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
