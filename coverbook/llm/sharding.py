"""Size-balanced sharding over a fixed set of virtual slots, in pure Spark SQL.

Each record hashes to one of a few thousand slots, and a persisted map assigns slots to shards.
Rebalancing updates the map, so only records in reassigned slots have to move.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from coverbook.llm.columns import temp_column_name
from coverbook.sources.files import JsonRecordStore

NUM_SLOTS = 4096

# Total hash blocks across all shards. Rows are numbered per block, then shifted by its offset.
POSITION_BLOCKS = 16_384


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    Records with the same ``group_col`` value, including null, share a slot. Groups too large for
    one shard are the exception: they are listed in ``spread_groups`` and salted by id.
    """

    version: int
    shards: int
    owners: Sequence[int]
    id_col: str
    group_col: str
    spread_groups: Sequence[int] = ()

    def slot(self) -> Column:
        """Return an expression for each record's virtual slot."""
        group_hash = xxhash64(self.group_col)
        salted_hash = xxhash64(self.group_col, self.id_col)
        slot_hash = when(
            group_hash.isin(list(self.spread_groups)), salted_hash
        ).otherwise(group_hash)
        return pmod(slot_hash, lit(len(self.owners))).cast("int")

    def shard(self) -> Column:
        """Return an expression for each record's shard, inlining the map to avoid a join."""
        return from_json(lit(json.dumps(self.owners)), "array<int>")[self.slot()]

    def assign(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns, overwriting them if they already exist."""
        return records.withColumns({"virtual_slot": self.slot(), "shard": self.shard()})

    def moves(self, records: DataFrame, previous_map: "SlotMap") -> DataFrame:
        """Return records whose ``shard`` differs from their ``former_shard`` in a previous map."""
        assigned_df = records.withColumns(
            {"former_shard": previous_map.shard(), "shard": self.shard()}
        )
        return assigned_df.where(col("shard") != col("former_shard"))


class SlotMapStore:
    """A directory of slot map versions. If two writers add the same version, the second fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = JsonRecordStore(spark, path)

    def read(self, version: int | None = None) -> SlotMap:
        """Read the given version of the map, defaulting to the latest."""
        stored = (
            self._versions.last()
            if version is None
            else self._versions.read(_format_version(version))
        )
        if stored is None:
            raise FileNotFoundError("no slot map has been created here")
        return SlotMap(**stored)

    def create(
        self,
        records: DataFrame,
        size: Column,
        num_shards: int,
        id_col: str = "doc_id",
        group_col: str | None = None,
        num_slots: int = NUM_SLOTS,
    ) -> SlotMap:
        """Write version 1 of the map, balancing shards by ``size``. Null sizes count as 0.

        Duplicate rows are all counted and co-located. Empty input assigns slots round-robin.
        """
        initial_map = SlotMap(
            0, 0, [num_shards] * num_slots, id_col, group_col or id_col
        )
        return self._next_version(initial_map, records, size, num_shards)

    def rebalance(
        self, records: DataFrame, size: Column, num_shards: int | None = None
    ) -> SlotMap:
        """Write a new version balanced for ``records``, optionally changing the shard count."""
        current_map = self.read()
        return self._next_version(
            current_map, records, size, num_shards or current_map.shards
        )

    def _next_version(
        self, base_map: SlotMap, records: DataFrame, size: Column, num_shards: int
    ) -> SlotMap:
        if not 0 < num_shards <= len(base_map.owners):
            raise ValueError(
                f"the number of shards must be between 1 and {len(base_map.owners)}"
            )
        slot_sizes = _slot_bytes(base_map, records, size)
        if oversized := _find_oversized_groups(
            base_map, records, size, slot_sizes, sum(slot_sizes) / num_shards
        ):
            base_map = replace(
                base_map, spread_groups=sorted({*base_map.spread_groups, *oversized})
            )
            slot_sizes = _slot_bytes(base_map, records, size)
        owners = _rebalance_slots(base_map.owners, slot_sizes, num_shards)
        new_map = replace(
            base_map, version=base_map.version + 1, shards=num_shards, owners=owners
        )
        self._versions.add(_format_version(new_map.version), asdict(new_map))
        return self.read(new_map.version)


def with_positions(
    assigned_df: DataFrame, order_cols: Sequence[str], num_shards: int
) -> DataFrame:
    """Add ``position``, a zero-based row index per ``shard`` in deterministic pseudorandom order.

    The order is derived from ``order_cols``; tied rows get consecutive positions. Rows are
    numbered within hash blocks, so no single task has to process an entire shard.
    """
    block_col = temp_column_name()
    offset_col = temp_column_name()
    blocks_per_shard = max(1, POSITION_BLOCKS // num_shards)
    blocked_df = assigned_df.withColumn(
        block_col, pmod(F.hash(*order_cols), lit(blocks_per_shard))
    )
    shard_window = Window.partitionBy("shard").orderBy(block_col)
    block_counts_df = blocked_df.groupBy("shard", block_col).count()
    offset = F.sum("count").over(shard_window) - col("count")
    # Safe to broadcast: one row per block, regardless of data size.
    offsets_df = broadcast(
        block_counts_df.select("shard", block_col, offset.alias(offset_col))
    )
    rank = row_number().over(
        Window.partitionBy("shard", block_col).orderBy(*order_cols)
    )
    joined_df = blocked_df.join(offsets_df, ["shard", block_col])
    return joined_df.withColumn("position", col(offset_col) + rank - 1).drop(
        block_col, offset_col
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the records to a new directory as Parquet, partitioned by ``shard``."""
    rebalanced_df = slot_map.assign(records).hint("rebalance", "shard")
    rebalanced_df.sortWithinPartitions("shard", "virtual_slot").write.parquet(
        path, partitionBy="shard"
    )


def _format_version(version: int) -> str:
    return f"{version:08d}"


def _slot_bytes(slot_map: SlotMap, records: DataFrame, size: Column) -> list[int]:
    sizes_df = records.select(slot_map.slot().alias("slot"), size.alias("size"))
    size_by_slot = dict(sizes_df.groupBy("slot").sum("size").collect())
    return [size_by_slot.get(slot) or 0 for slot in range(len(slot_map.owners))]


def _find_oversized_groups(
    slot_map: SlotMap,
    records: DataFrame,
    size: Column,
    slot_sizes: Sequence[int],
    target_size: float,
) -> list[int]:
    """Return hashes of groups above the target shard size (always fewer than the shard count)."""
    oversized_slots = [
        slot for slot, slot_size in enumerate(slot_sizes) if slot_size > target_size
    ]
    if not oversized_slots or slot_map.group_col == slot_map.id_col:
        return []
    candidates_df = records.where(slot_map.slot().isin(oversized_slots))
    sizes_df = candidates_df.select(
        xxhash64(slot_map.group_col).alias("group"), size.alias("size")
    )
    group_sizes_df = sizes_df.groupBy("group").agg(F.sum("size").alias("size"))
    return [
        group_hash
        for group_hash, _ in group_sizes_df.where(col("size") > target_size).collect()
    ]


def _rebalance_slots(
    owners: Sequence[int], slot_sizes: Sequence[int], num_shards: int
) -> list[int]:
    """Greedily move unassigned and surplus slots to the least-loaded shard, largest first.

    A shard releases a slot only if it stays at or above the target size without it.
    """
    owners = list(owners)
    loads = [0] * num_shards
    target_size = sum(slot_sizes) / num_shards
    for owner, slot_size in zip(owners, slot_sizes):
        if owner < num_shards:
            loads[owner] += slot_size

    slots_to_assign = []
    for slot in sorted(range(len(owners)), key=lambda slot: -slot_sizes[slot]):
        owner, slot_size = owners[slot], slot_sizes[slot]
        if not slot_size:
            owners[slot] = owner if owner < num_shards else slot % num_shards
        elif owner >= num_shards:
            slots_to_assign.append(slot)
        elif loads[owner] - slot_size >= target_size:
            loads[owner] -= slot_size
            slots_to_assign.append(slot)

    load_heap = sorted(zip(loads, range(num_shards)))
    for slot in slots_to_assign:
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], owners[slot]))
    return owners
