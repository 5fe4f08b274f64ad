import zlib

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm.jobs import document_languages, read_table
from coverbook.llm.language import LanguageModel
from coverbook.llm.mixtures import Evidence, estimate_mixture_weights
from tests.llm.corpus import DOCUMENTS, sort_rows, generate_text
from tests.support.compare import values


def test_identifies_language_of_held_out_documents(spark, medium_sample):
    docs_df = read_table(spark, medium_sample, "documents").select("doc_id", "lang")
    actual = document_languages(spark, medium_sample).join(docs_df, "doc_id").toPandas()
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.99


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    actual = values(
        document_languages(spark, odd_corpus), "doc_id", "lang_pred", "score"
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in DOCUMENTS
    ]
    assert [(doc_id, lang == "und") for doc_id, lang, _ in actual] == sort_rows(
        expected
    )
    assert all(0 <= score <= (lang != "und") for _, lang, score in actual)


def test_estimates_language_shares_and_ignores_single_foreign_word(odd_docs):
    texts = [
        f"{generate_text(1, 90)} {generate_text(2, 210, 'south')}",
        f"{generate_text(3, 200)} zébañu",
        "日本語",
    ]
    mixed, monolingual, unseen = (
        LanguageModel.fit(odd_docs).predict(pa.array(texts)).to_pylist()
    )
    assert [component["lang"] for component in mixed["languages"]] == ["south", "north"]
    assert mixed["languages"][0]["share"] == pytest.approx(0.7, abs=0.01)
    assert mixed["score"] == pytest.approx(0.7, abs=0.01)
    assert monolingual["languages"] == [{"lang": "north", "share": 1.0}]
    assert unseen["score"] == 0


def test_distinguishes_many_languages(spark):
    # Each synthetic language has a single-character alphabet.
    rows = [(chr(0x4E00 + index) * 5, f"language {index}") for index in range(40)]
    docs_df = spark.createDataFrame(rows, "text string, lang string")
    assert (
        values(LanguageModel.fit(docs_df).identify(docs_df), "text", "lang_pred")
        == rows
    )


def test_mixture_weights_match_maximum_likelihood_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 400)) ** 4 + 1e-3
    grid = np.linspace(0, 1, 201)
    expected = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1).argmax()
    ]
    weights = estimate_mixture_weights(
        Evidence(likelihoods, np.array([0, 400])), np.ones((2, 2), bool)
    )
    assert weights[0, 1] == pytest.approx(expected, abs=0.01)
