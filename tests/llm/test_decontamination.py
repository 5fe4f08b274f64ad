import hashlib
import re
from collections import defaultdict

from coverbook.llm.decontamination import find_contamination
from coverbook.llm.jobs import benchmark_overlap, read_table
from tests.llm.corpus import DOCUMENTS, ROWS, ascii_lower, sort_rows
from tests.support.compare import values


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination_search():
    ngram_index = defaultdict(set)
    for item_id, text in ROWS["benchmark"]:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text, *_ in DOCUMENTS:
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), len(
            item_ids
        ), digest, contaminated


def test_overlap_matches_brute_force_search(spark, odd_corpus):
    assert values(benchmark_overlap(spark, odd_corpus)) == sort_rows(
        reference_contamination_search()
    )


def test_handles_benchmark_too_large_to_broadcast(
    spark, odd_corpus, odd_docs, as_if_large
):
    benchmark_df = read_table(spark, odd_corpus, "benchmark")
    result_df = find_contamination(odd_docs, benchmark_df, broadcast_bytes=0)
    expected = sort_rows(row[:3] for row in reference_contamination_search())
    assert values(result_df, "doc_id", "n_words", "n_hit") == expected


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    texts = [
        f"Two{chr(code_point)}words" for code_point in [*range(256), 0x2003, 0x1F600]
    ]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    benchmark_df = spark.createDataFrame(
        [(1, "two words")], "item_id long, text string"
    )
    actual = values(
        find_contamination(docs_df, benchmark_df), "doc_id", "n_words", "contaminated"
    )
    word_counts = [len(split_normalized_words(text)) for text in texts]
    assert actual == [
        (doc_id, count, count == 2) for doc_id, count in enumerate(word_counts)
    ]


def test_lower_containment_threshold_matches_single_word_substitutions(spark):
    item_text = "a b c d e f g h i j k l m"
    texts = [f"z {item_text.replace(word, 'x')} z" for word in item_text.split()]
    texts.append("a b c x e f g h x j k l m")
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    benchmark_df = spark.createDataFrame([(1, item_text)], "item_id long, text string")
    actual = values(
        find_contamination(docs_df, benchmark_df, containment=0.7), "doc_id", "hits"
    )
    assert [hits for _, hits in actual] == [[(1, 14)]] * 13 + [[]]
