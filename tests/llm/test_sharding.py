import bisect
import zlib
from collections import Counter

from pyspark.sql.functions import expr, xxhash64

from sluiceway.llm import jobs
from sluiceway.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import read_rows, collect_tuples


def assert_balanced_and_contiguous(assigned_df, num_shards):
    assignments = collect_tuples(assigned_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert assignments == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_assignment_matches_sequential_reference(spark):
    ring = HashRing(7, virtual_nodes=4)
    df = spark.range(3001).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    positions, owners = (values.tolist() for values in ring.nodes())
    capacities = ring.capacities(3001)
    shard_sizes = Counter()
    expected = []
    for position, row_id in collect_tuples(df.select(xxhash64("key"), "id")):
        node = bisect.bisect_left(positions, position)
        while shard_sizes[shard := owners[node % len(owners)]] == capacities[shard]:
            node += 1
        expected.append((row_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assigned_df = assign_shards(df, "key", "id", ring)
    assert collect_tuples(assigned_df, "id", "shard", "slot") == sorted(expected)
    assert_balanced_and_contiguous(assigned_df, 7)


def test_adding_shard_moves_few_rows_and_slack_limits_moves_to_new_shard(spark):
    def get_move_destinations(slack):
        rings = HashRing(40, slack=slack), HashRing(41, slack=slack)
        before, after = (
            collect_tuples(
                assign_shards(spark.range(40_000), "id", "id", ring), "id", "shard"
            )
            for ring in rings
        )
        return [
            new_shard
            for (_, old_shard), (_, new_shard) in zip(before, after, strict=True)
            if old_shard != new_shard
        ]

    assert len(get_move_destinations(0)) < 0.08 * 40_000
    assert set(get_move_destinations(0.5)) == {40}


def test_edge_case_rows_keep_their_columns_and_are_written_in_slot_order(
    spark, tmp_path
):
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    assigned_df = assign_shards(edge_case_df, "text", "doc_id", HashRing(3))
    assert_balanced_and_contiguous(assigned_df, 3)
    assert collect_tuples(assigned_df.drop("shard", "slot")) == collect_tuples(
        edge_case_df.drop("shard", "slot")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert [
        row.slot for path in files for row in spark.read.parquet(str(path)).collect()
    ] == list(range(6))


def test_handles_fewer_rows_than_shards(spark):
    assert (
        assign_shards(documents(spark, []), "text", "doc_id", HashRing(40)).count() == 0
    )
    assert_balanced_and_contiguous(
        assign_shards(
            documents(spark, [(1, "a"), (2, "a")]), "text", "doc_id", HashRing(40)
        ),
        40,
    )


def test_job_returns_metadata_and_shard_assignment_for_every_document(
    spark, sample_dir
):
    assigned_df = jobs.shard_assignments(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    assert collect_tuples(assigned_df.drop("shard", "slot")) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert_balanced_and_contiguous(assigned_df, 40)
