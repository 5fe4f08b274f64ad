import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm import robust_covariance
from coverbook.llm.jobs import document_quality, read_table
from coverbook.llm.quality import score_quality
from tests.llm.corpus import DOCUMENTS, sort_rows, generate_text, split_words
from tests.support.compare import values


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated = {start + offset for start in repeat_starts for offset in range(3)}
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, failed


def test_quality_statistics_match_reference(spark, odd_corpus):
    actual = values(document_quality(spark, odd_corpus))
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text, *_ in DOCUMENTS
    ]
    assert [row[:7] for row in actual] == sort_rows(expected)
    assert not any(kept and failed for *_, failed, kept, _ in actual)
    assert all(kept for doc_id, *_, kept, _ in actual if doc_id and doc_id >= 100)


def test_filter_is_robust_to_duplicated_low_quality_documents(spark, medium_sample):
    labels = read_table(spark, medium_sample, "labels")
    docs = read_table(spark, medium_sample, "documents").join(labels, "doc_id", "left")
    duplicated_df = docs.selectExpr("*", "explode(sequence(1, if(quality = 0, 40, 1)))")
    scored_df = (
        score_quality(duplicated_df).join(labels, "doc_id").where("NOT base_failed")
    )
    keep_rates = scored_df.toPandas().groupby("quality").kept.mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.98


def test_distinct_texts_with_equal_statistics_are_not_deduplicated(spark):
    # Synthetic texts: 80 permutations of each of ten word sets, plus corrupted prose.
    rng = random.Random(0)
    texts = [
        rng.sample(generate_text(seed % 10, 100).split(), 100) for seed in range(800)
    ]
    for seed in range(200):
        noise = [
            "".join(rng.choices("#*$%&|<>", k=5)) for _ in range(rng.randint(30, 50))
        ]
        texts.append(generate_text(seed, 60).split() + noise)
    rows = [
        (doc_id, " ".join(words), "north", "web") for doc_id, words in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    scored_rows = values(score_quality(docs), "doc_id", "base_failed", "kept")
    assert not any(failed for _, failed, _ in scored_rows)
    kept_counts = Counter(
        "clean" if doc_id < 800 else "junk" for doc_id, _, kept in scored_rows if kept
    )
    assert (kept_counts["clean"], kept_counts["junk"]) == (800, 0)


def test_cohort_estimates_are_robust_to_one_third_outliers(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(robust_covariance, "BROADCAST_COHORTS", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    centres = {"a": [0.0, 0.0], "b": [50.0, -20.0]}
    rows = [{"cohort": "too small", "vector": [1.0, 2.0]}]
    for cohort, centre in centres.items():
        inliers = rng.multivariate_normal(centre, covariance, 4_000)
        # Multivariate outliers: they do not stand out in any single dimension.
        outliers = rng.normal(np.add(centre, [2, -2]), 0.5, (2_000, 2))
        rows += [
            {"cohort": cohort, "vector": list(vector)}
            for vector in [*inliers, *outliers]
        ]
    vectors = spark.createDataFrame(pa.Table.from_pylist(rows))
    model = robust_covariance.fit(vectors, floors=[0.01] * 2, least_rows=50)
    assert model.cohorts == 2
    for cohort, centre, whitener in values(model.table, "cohort", "centre", "whitener"):
        covariance_root = np.linalg.inv(np.reshape(whitener, (2, 2)))
        assert centre == pytest.approx(centres[cohort], abs=0.06)
        assert covariance_root @ covariance_root.T == pytest.approx(
            covariance, abs=0.15
        )


def test_chi_square_quantiles_match_tabulated_values():
    assert robust_covariance.chi_square_quantile(0.975, 2) == pytest.approx(
        7.378, abs=1e-3
    )
    assert robust_covariance.chi_square_quantile(0.999, 5) == pytest.approx(
        20.515, abs=1e-3
    )
