import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ratewake.llm import rows as row_helpers
from ratewake.llm.corpus import SCHEMAS, read_corpus
from ratewake.llm.sharding import (
    assign_shards,
    document_shards,
    jump_hash,
    write_shards,
)
from tests.llm.samples import (
    assert_efficient_native_plan,
    assert_extra_columns_preserved,
    documents,
    largest_task_share,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples


def reference_jump_hash(key: int, num_buckets: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    sharded_df = table(spark, "key long", zip(keys)).withColumn(
        "shard", jump_hash(col("key"), shards)
    )
    assert collect_as_dict(sharded_df, "key", "shard") == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, small_dir):
    sharded_df = document_shards(spark, small_dir)
    actual = collect_sorted_tuples(
        sharded_df, "doc_id", "size", "text_crc32", "shard", "grown_shard"
    )
    texts = collect_sorted_tuples(
        read_corpus(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert [row[:3] for row in actual] == expected
    reassignments = [new_shard for *_, shard, new_shard in actual if new_shard != shard]
    assert set(reassignments) == {40} and len(reassignments) == pytest.approx(
        len(actual) / 41, rel=0.6
    )
    assert {row[3] for row in actual} == set(range(40))
    assert_contiguous_slots(sharded_df)
    assert_efficient_native_plan(sharded_df)


def test_hot_key_maps_to_one_shard_across_multiple_tasks(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(row_helpers, "TASK_BYTES", 20_000)
    skewed_rows = (
        [(7, "copy")] * 600
        + [(None, f"no key {i}") for i in range(600)]
        + [(1, None), (2, "")]
    )
    documents_df = table(
        spark, "doc_id long, text string", [*skewed_rows, (3, "long " * 50_000)]
    )
    sharded_df = assign_shards(documents_df, 2)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        documents_df
    )
    assert len(set(collect_sorted_tuples(sharded_df, "doc_id", "shard"))) == 5
    assert_contiguous_slots(sharded_df)
    assert (
        max(
            Counter(
                collect_sorted_tuples(
                    sharded_df.select(spark_partition_id().alias("task"), "slot"),
                    "task",
                )
            ).values()
        )
        < 500
    )


def test_skewed_shard_is_balanced_across_tasks(spark, data_folder, monkeypatch):
    monkeypatch.setattr(row_helpers, "TASK_BYTES", 5_000)
    rows = [(i if i % 3 else None, f"text {i}") for i in range(3000)]
    sharded_df = document_shards(
        spark, data_folder(documents=table(spark, SCHEMAS["documents"], rows))
    )
    assert_contiguous_slots(sharded_df)
    assert largest_task_share(sharded_df) < 0.05


def test_slots_are_independent_of_partitioning_and_block_size(spark, monkeypatch):
    documents_df = documents(spark, [f"text {i % 50}" for i in range(400)])
    expected = collect_sorted_tuples(assign_shards(documents_df, 3))
    monkeypatch.setattr(row_helpers, "TASK_BYTES", 1_000)
    assert (
        collect_sorted_tuples(assign_shards(documents_df.repartition(5), 3)) == expected
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert_extra_columns_preserved(
        assign_shards(
            with_conflicting_columns(documents(spark, ["a", "b"]), "shard", "slot"), 2
        )
    )
    assert assign_shards(documents(spark, [])).count() == 0


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [f"text {i}" for i in range(100)]), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_tuples(sharded_df, *columns)
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards" / "shard=2")).collect()
    ]
    assert slots == list(range(len(slots)))
