import pytest

from coverbook.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_quality,
        jobs.document_pieces,
        jobs.archived_pages,
        jobs.document_languages,
        jobs.stored_token_ids,
        jobs.document_secrets,
        jobs.near_duplicates,
        jobs.document_toxicity,
        jobs.document_shards,
        jobs.benchmark_overlap,
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
