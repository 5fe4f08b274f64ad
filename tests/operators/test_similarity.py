import random
from itertools import combinations

import pytest
from pyspark.sql.functions import count, count_distinct, lit

from coverbook.operators.similarity import (
    SKEWED_BLOCK_THRESHOLD,
    MAX_EDITS,
    find_similar_pairs,
)
from tests.support.compare import largest_task_share, values

LETTERS = "abé 𝄞"


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[j] + 1))
    return costs[-1]


def misspell(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text or "a"


def single_edit_variants(text):
    for pos in range(len(text) + 1):
        yield text[:pos] + "*" + text[pos:]
        yield text[:pos] + "*" + text[pos + 1 :]
        yield text[:pos] + text[pos + 1 :]


def test_matches_all_variants_regardless_of_edit_position(spark):
    original = "abcdefghijklm"
    variants = {
        two_edits
        for one_edit in single_edit_variants(original)
        for two_edits in single_edit_variants(one_edit)
    }
    names = list(enumerate([original, *sorted(variants)]))
    assert len(names) > SKEWED_BLOCK_THRESHOLD
    expected = [
        (0, row_id, edit_distance(original, name)) for row_id, name in names[1:]
    ]
    names_df = spark.createDataFrame(names, "id bigint, name string").withColumn(
        "town", lit("main")
    )
    assert (
        values(find_similar_pairs(names_df, "id", "name", ["town"]).where("id_a = 0"))
        == expected
    )


def test_pairs_of_frequent_names_are_balanced_across_tasks(spark, as_if_large):
    names_df = spark.range(1_500).selectExpr(
        "id", "if(id < 1200, 'ann', 'anne') name", "'x' town"
    )
    pairs_df = find_similar_pairs(names_df, "id", "name", ["town"])
    assert (
        pairs_df.agg(count("*"), count_distinct("id_a", "id_b")).first()
        == (1_124_250,) * 2
    )
    assert largest_task_share(pairs_df) < 2 / 8


@pytest.mark.parametrize("block_size", [60, SKEWED_BLOCK_THRESHOLD + 150])
def test_similar_pairs_match_brute_force(spark, any_size, block_size):
    rng = random.Random(block_size)
    originals = [
        "".join(rng.choices(LETTERS, k=length)) for length in (1, 3, 6, 9, 12, 17, 25)
    ]
    rows = [
        (
            row_id,
            "main" if row_id < block_size else "side",
            misspell(rng, rng.choice(originals)),
        )
        for row_id in range(block_size + 20)
    ]
    expected = [
        (id_a, id_b, distance)
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(rows, 2)
        if block_a == block_b
        and (distance := edit_distance(text_a, text_b)) <= MAX_EDITS
    ]
    names_df = spark.createDataFrame(rows, "id bigint, town string, name string")
    assert values(find_similar_pairs(names_df, "id", "name", ["town"])) == expected
