import itertools
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import jobs
from sluiceway.llm.packing import OpenSequences, assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    id_bytes,
    id_checksum,
    token_ids,
)
from tests.support import assert_same_rows, rows_of, read_rows, collect_tuples


@settings(database=None, deadline=None)
@given(st.data(), st.sampled_from([1, 2, 16, 37, 4096]))
def test_best_fit_tree_matches_linear_scan(data, capacity):
    sequences, used_tokens = OpenSequences(capacity), []
    for length in data.draw(st.lists(st.integers(1, capacity), max_size=200)):
        best_fit_offset = max(
            (count for count in used_tokens if count + length <= capacity), default=0
        )
        sequence_id, offset = sequences.place(length)
        used_tokens += [0] * (best_fit_offset == 0)
        assert used_tokens[sequence_id] == offset == best_fit_offset
        used_tokens[sequence_id] += length


def assert_valid_packing(packed_df, rows, capacity):
    """Assert that all pieces are packed without gaps or overflow, and return the number of sequences."""
    expected = [
        {
            "doc_id": doc_id,
            "piece": i,
            "start": i * capacity,
            "length": len(ids),
            "ids_crc32": id_checksum(ids),
        }
        for doc_id, text in rows
        for i, ids in enumerate(itertools.batched(token_ids(text), capacity))
    ]
    assert_same_rows(rows_of(packed_df.select(*expected[0])), expected)
    end_offsets = {}
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_longer_pieces_are_placed_first(spark):
    # Packing these lengths in doc_id order would take three sequences.
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate([3, 4, 6, 7])]
    assert (
        assert_valid_packing(
            pack_documents(documents(spark, rows), jobs.tokenizer(), capacity=10),
            rows,
            10,
        )
        == 2
    )


def test_packs_edge_case_rows_and_boundary_lengths_across_pools(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((length, "a " * (length - 1)) for length in (511, 512, 513, 1024)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), jobs.tokenizer(), capacity=512, documents_per_pool=7
    )
    sequences = rows_of(assemble_sequences(packed_df))
    assert assert_valid_packing(packed_df, rows, 512) == len(sequences)
    assert all(len(row["ids"]) == 4 * sum(row["lengths"]) for row in sequences)
    (sequence,) = [row for row in sequences if 7 in row["doc_ids"]]
    token_offset = sum(sequence["lengths"][: sequence["doc_ids"].index(7)])
    assert sequence["ids"][4 * token_offset :].startswith(
        id_bytes(token_ids(dict(rows)[7]))
    )


def test_merges_underfilled_sequences_across_pools(spark):
    rows = [(doc_id, "a") for doc_id in range(400)]
    packed_df = pack_documents(
        documents(spark, rows), jobs.tokenizer(), capacity=10, documents_per_pool=50
    )
    assert assert_valid_packing(packed_df, rows, 10) == 400 * len(token_ids("a")) // 10


def test_handles_empty_table(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), jobs.tokenizer())
        ).count()
        == 0
    )


def test_job_sequence_count_is_near_optimal(spark, larger_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(larger_dir, "documents")]
    packed_df = jobs.packed_pieces(spark, larger_dir)
    total_tokens = sum(length for (length,) in collect_tuples(packed_df, "length"))
    assert (
        assert_valid_packing(packed_df, rows, 4096)
        <= math.ceil(total_tokens / 4096) + 1
    )
