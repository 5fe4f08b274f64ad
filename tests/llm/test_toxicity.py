import random
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from coverbook.llm.jobs import document_toxicity, read_table
from coverbook.llm.kneser_ney import DISCOUNT, KneserNey, encode_ngrams
from coverbook.llm.toxicity import ToxicityModel, _text_ngrams
from tests.llm.corpus import DOCUMENTS, generate_text
from tests.support.compare import values


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, large_sample):
    labels = read_table(spark, large_sample, "labels")
    scored = document_toxicity(spark, large_sample).join(labels, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_uninformative_labels_produce_constant_score(spark, odd_corpus):
    scores = values(document_toxicity(spark, odd_corpus), "score", "predicted")
    assert len(scores) == len(DOCUMENTS)
    ((score, predicted),) = set(scores)
    assert 0 < score < 1 and predicted == (score >= 0.7)


def test_benign_words_in_duplicated_toxic_text_are_not_learned(spark):
    # The insult is synthetic.
    texts = [
        generate_text(seed, 50) + " Blorp! " * (seed < 20) + generate_text(-seed, 9)
        for seed in range(100)
    ]
    texts += ["blorp and a unique harmless phrase"] * 40
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "int(text ILIKE '%blorp%') AS toxic")
    )
    assert set(model.vocabulary.to_pylist()) & set(texts[-1].split()) == {"blorp"}
    unseen = [(None,), ("",), ("a unique harmless phrase",), ("you BLORP",)]
    scored = model.score(spark.createDataFrame(unseen, "text string"))
    assert [row[1] for row in values(scored, "text", "predicted")] == [0, 0, 0, 1]


def test_unseen_insult_inflection_is_matched_by_stem(spark):
    # Synthetic insults: one has a single form, the other a different suffix in each occurrence.
    insults = ["snarfle"] * 20 + [f"blorp{suffix}" for suffix in "abcdefghijklmnopqrst"]
    texts = [
        f"{generate_text(seed, 50)} {insult}"
        for seed, insult in enumerate(insults + [""] * 160)
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id < 40) AS toxic")
    )
    unseen = [("you blorpest",), ("you snarfle",), ("you snarfling",)]
    scored = model.score(spark.createDataFrame(unseen, "text string"))
    assert [row[1] for row in values(scored, "text", "predicted")] == [1, 1, 0]


@pytest.mark.parametrize("examples_per_class", [2_000, 300, 150])
def test_scores_stay_calibrated_when_classes_are_downsampled(spark, examples_per_class):
    # The insult is synthetic. 10% of all texts are toxic, which is half of those containing it.
    # Benign uses are evenly spaced in sampling order, so every sample has their true proportion.
    benign_ids = spark.range(200, 2_000).orderBy(xxhash64("id")).collect()
    ids_with_insult = {*range(200), *(doc_id for (doc_id,) in benign_ids[4::9])}
    texts = [
        f"{generate_text(doc_id, 20)} {'blorp' if doc_id in ids_with_insult else 'ka'}"
        for doc_id in range(2_000)
    ]
    docs = spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))
    labels = docs.selectExpr("doc_id", "int(doc_id < 200) AS toxic")
    scored = ToxicityModel.fit(docs, labels, examples_per_class).score(docs).toPandas()
    assert scored[scored.doc_id.isin(ids_with_insult)].score.mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert scored.score.mean() == pytest.approx(0.1, abs=0.01)
    assert not scored.predicted.any()


@pytest.mark.parametrize("insults", [1_000, 70_000])
def test_fit_learns_all_discriminative_words_and_trigrams(spark, insults):
    # The words are synthetic. Both cases have over a million distinct trigrams.
    words = list(map("".join, product(ascii_lowercase, repeat=4)))
    benign = words[-1_000:] * 600
    toxic = words[:insults] * (1_120_000 // insults)
    rng = np.random.default_rng(0)
    lines = np.concatenate([rng.permutation(toxic), rng.permutation(benign)]).reshape(
        -1, 1_000
    )
    texts = pa.array(map(" ".join, lines.tolist()))
    labels = np.arange(len(lines)) < 1_120
    table = pa.table({"doc_id": range(len(lines)), "text": texts, "toxic": labels})
    docs = spark.createDataFrame(table)
    model = ToxicityModel.fit(docs, docs)
    assert len(model.vocabulary) == insults

    keys, _ = _text_ngrams(texts, model.vocabulary)
    padded = [["", "", *line] for line in lines[labels].tolist()]
    trigrams = {ngram for line in padded for ngram in zip(line, line[1:], line[2:])}
    assert len(np.unique(keys[: len(toxic)])) == len(trigrams) > 1_000_000
    reference_model = KneserNey(
        keys, np.stack([~labels, labels]).repeat(1_000, axis=1), insults + 2
    )
    errors = np.log(
        model.models.probabilities(keys) / reference_model.probabilities(keys)
    )
    assert np.count_nonzero(abs(errors) > 1e-9) == 0
    continuations = pa.array(
        [f"{lines[0, 0]} {word}" for word in [*words[:insults], words[-1]]]
    )
    probabilities = model.models.probabilities(
        _text_ngrams(continuations, model.vocabulary)[0][1::2]
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_encode_ngrams_rejects_oversized_vocabulary():
    max_symbol_ids = np.full(3, 2**21 - 1)
    offsets = np.array([0, 3])
    assert encode_ngrams(max_symbol_ids, offsets, 2**21)[-1] == 2**63 - 1
    with pytest.raises(ValueError, match="symbols"):
        encode_ngrams(max_symbol_ids + 1, offsets, 2**21 + 1)


def test_probabilities_match_recursive_definition_and_sum_to_one():
    rng, symbols = random.Random(0), range(1, 6)
    trigrams = [
        Counter(tuple(rng.choices(symbols[:n], k=3)) for _ in range(40)) for n in (3, 4)
    ]

    def get_counts(label, order):
        return (
            trigrams[label]
            if order == 3
            else Counter(g[1:] for g in get_counts(label, order + 1))
        )

    def reference_probability(label, ngram):
        pooled = get_counts(0, 1) + get_counts(1, 1)
        pooled_prob = (pooled[ngram] + 1) / (pooled.total() + len(symbols))
        backoff_prob = (
            reference_probability(label, ngram[1:]) if len(ngram) > 1 else pooled_prob
        )
        observed = {
            g: n
            for g, n in get_counts(label, len(ngram)).items()
            if g[:-1] == ngram[:-1]
        }
        smoothed_count = (
            max(observed.get(ngram, 0) - DISCOUNT, 0)
            + DISCOUNT * len(observed) * backoff_prob
        )
        return smoothed_count / sum(observed.values()) if observed else backoff_prob

    ngrams = list(product(symbols, repeat=3))
    keys = np.array([a << 32 | b << 16 | c for a, b, c in ngrams])
    count_matrix = np.array(
        [[class_counts[ngram] for ngram in ngrams] for class_counts in trigrams]
    )
    actual = KneserNey(keys, count_matrix, len(symbols) + 1).probabilities(keys)
    assert actual == pytest.approx(
        np.array(
            [[reference_probability(c, ngram) for ngram in ngrams] for c in (0, 1)]
        )
    )
    assert actual.reshape(-1, len(symbols)).sum(axis=1) == pytest.approx(1)
