import zlib

import pytest
from pyspark.sql import functions as F

from coverbook.llm.jobs import document_shards
from coverbook.llm.sharding import SlotMapStore, write_shards
from tests.llm.corpus import DOCUMENTS, sort_rows
from tests.support.compare import collect_column, values


@pytest.fixture
def records(spark):
    """Return records where a third share one duplicate group and the rest form groups of two."""
    df = spark.range(30_000).toDF("doc_id")
    return df.selectExpr(
        "*", "if(doc_id % 3 = 0, -1, doc_id DIV 3) kin", "doc_id % 97 + 1 bytes"
    )


def measure_shard_balance(sharded_df):
    shard_bytes = collect_column(
        sharded_df.groupBy("shard").agg(F.sum("bytes").alias("load")), "load"
    )
    return len(shard_bytes), max(shard_bytes) / min(shard_bytes)


def test_positions_are_contiguous_and_duplicates_share_a_shard(
    spark, odd_corpus, capsys
):
    sharded_df = document_shards(spark, odd_corpus)
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in DOCUMENTS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == sort_rows(expected)
    pdf = sharded_df.toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    assert pdf.groupby("text_crc32").shard.nunique().max() == 1
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_shards_are_balanced_by_bytes_and_only_oversized_groups_are_split(
    spark, records, out
):
    slot_map = SlotMapStore(spark, out).create(
        records, records.bytes, 8, group_col="kin"
    )
    write_shards(records, slot_map, f"{out}/shards")
    sharded_df = spark.read.parquet(f"{out}/shards")
    assert measure_shard_balance(sharded_df) == (8, pytest.approx(1, abs=0.005))
    split_groups = (
        sharded_df.select("kin", "shard")
        .distinct()
        .groupBy("kin")
        .count()
        .where("count > 1")
    )
    assert collect_column(split_groups, "kin") == [-1]


def test_rebalance_minimizes_data_movement_and_retains_old_versions(
    spark, records, out
):
    store = SlotMapStore(spark, out)
    initial = store.create(records, records.bytes, 8)
    scaled_up = store.rebalance(records, records.bytes, 9)
    assert measure_shard_balance(scaled_up.assign(records)) == (
        9,
        pytest.approx(1, abs=0.01),
    )
    move_counts = values(scaled_up.moves(records, initial).groupBy("shard").count())
    assert move_counts == [(8, pytest.approx(30_000 / 9, rel=0.2))]

    scaled_down = store.rebalance(records, records.bytes, 7)
    assert set(
        collect_column(scaled_down.moves(records, scaled_up), "former_shard")
    ) == {7, 8}
    assert (store.read(1), store.read().version) == (initial, 3)
    with pytest.raises(FileExistsError):
        store.create(records, records.bytes, 8)
