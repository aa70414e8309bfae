import itertools
import json

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.errors import WriteRefused
from sluiceway.llm import arrays, jobs, patched_blocks, tokens
from sluiceway.llm.token_files import TokenFile, read_token_files, write_token_files
from sluiceway.llm.tokens import Tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    id_bytes,
    id_checksum,
    generate_text,
    token_ids,
)
from tests.support import assert_same_rows, rows_of, read_rows, collect_tuples

VALUES = st.lists(
    st.one_of(st.integers(0, 3), st.integers(500, 600), st.integers(0, 2**32 - 1)),
    max_size=400,
)


@settings(database=None, deadline=None)
@given(VALUES, st.sampled_from([1, 50, 90, 100]))
def test_block_encoding_round_trips(values, percentile):
    data, sizes = patched_blocks.encode(np.array(values, np.uint32), percentile)
    assert (
        patched_blocks.decode(data, arrays.lengths_to_offsets(sizes)[:-1])[
            : len(values)
        ].tolist()
        == values
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] = 2**32 - 1
    data, _ = patched_blocks.encode(values, 90)
    assert data[:7].view(patched_blocks.HEADER_DTYPE).tolist() == [(1000, 3, 2, 4)]
    assert len(data) == 7 + 3 * 16 + 2 * (1 + 4)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_for_cached_and_uncached_words(
    monkeypatch, name
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    fragments = [
        "a",
        " ",
        "\n",
        "\u0301",
        "'s",
        "Σ",
        "<|endoftext|>",
        "\u2003",
        "1",
        "!",
        "\x1c",
        "\x85",
    ]
    texts = [text for _, text in EDGE_CASE_ROWS] + list(
        map("".join, itertools.product(fragments, repeat=3))
    )
    encoded = Tokenizer.load(name, jobs.END_ID).encode(
        pa.table({"text": texts}).to_batches(200)
    )
    actual = [
        part.tolist()
        for _, ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == [token_ids(text, name) for text in texts]


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    encoded = tokenizer.encode(pa.table({"text": texts}).to_batches(50))
    return [
        part.tolist()
        for _, ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]


def test_plain_words_skip_pre_tokenization_regardless_of_trailing_punctuation(
    monkeypatch,
):
    def encode_spy(tokenizer, batch, **options):
        recorded_inputs.extend(batch)
        return original_encode(tokenizer, batch, **options)

    texts = [
        " ".join(word + suffix for word in ("end", "Café", "déjà-vu"))
        for suffix in ("", ".", ",", "?!")
    ]
    recorded_inputs = []
    original_encode = tokenizers.Tokenizer.encode_batch_fast
    monkeypatch.setattr(tokenizers.Tokenizer, "encode_batch_fast", encode_spy)
    assert encode_texts(jobs.tokenizer(), texts) == list(map(token_ids, texts))
    assert sorted(recorded_inputs) == [",", ".", "?!", "déjà-vu"]


def test_word_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        arrays, "hashed", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    texts = [generate_text(seed, 5) for seed in range(200)]
    assert encode_texts(jobs.tokenizer(), texts) == list(map(token_ids, texts))


@pytest.mark.parametrize("split", tokens.WORDWISE_SPLITS)
@pytest.mark.parametrize(
    ("added", "form", "prefix"),
    [
        ("<|end|>", "NFC", False),
        ("a.Z", "NFD", False),
        ("aZ", "NFC", False),
        ("<|end|>", None, True),
    ],
)
def test_letter_and_punctuation_fast_paths_preserve_token_ids(
    tmp_path, split, added, form, prefix
):
    definition = json.loads(jobs.tokenizer().definition)
    pre_tokenizers = definition["pre_tokenizer"]["pretokenizers"]
    (
        pre_tokenizers[0],
        pre_tokenizers[1]["add_prefix_space"],
        definition["added_tokens"][-1]["content"],
    ) = (split, prefix, added)
    definition["normalizer"]["normalizers"][0]["type"] = form
    (tmp_path / "changed.json").write_text(
        json.dumps(definition if form else {**definition, "normalizer": None})
    )
    fragments = [
        "a",
        "Z",
        "é",
        "İ",
        "Σ",
        "1",
        " ",
        ".",
        ",",
        "_",
        "[",
        "'s",
        "\u0301",
        added,
    ]
    texts = list(map("".join, itertools.product(fragments, repeat=3)))
    texts += [
        f"{char} a{char} {char}Ω é{char}{char}я."
        for char in map(chr, tokens.ALPHABET_CODE_POINTS)
    ]
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(tmp_path / "changed.json"))
    actual = encode_texts(
        Tokenizer.load("changed.json", jobs.END_ID, str(tmp_path)), texts
    )
    assert actual == [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, jobs.END_ID]
        for text in texts
    ]


def test_edge_case_rows_round_trip_in_id_order_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 300)
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path / "ids"),
        jobs.tokenizer(),
        file_tokens=100,
    )
    assert len(list(tmp_path.glob("ids/*.pfor"))) > 2
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "ids" / "0000000-00000-unfinished.pfor").write_bytes(b"cut")

    actual = sorted(
        rows_of(read_token_files(spark, str(tmp_path / "ids"))),
        key=lambda row: row["start"],
    )
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.pop("start") for row in actual] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    encoded = [(doc_id, token_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        actual,
        [
            {"doc_id": doc_id, "n_tokens": len(ids), "ids": id_bytes(ids)}
            for doc_id, ids in encoded
        ],
    )


def test_reads_ranges_via_block_index_and_rejects_truncated_file(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_text(1, 2000))]),
        str(tmp_path / "ids"),
        jobs.tokenizer(),
    )
    (data,) = [path.read_bytes() for path in tmp_path.glob("ids/*.pfor")]
    ids = token_ids(generate_text(1, 2000))
    token_file = TokenFile(pa.BufferReader(data))
    for start, end in [(0, 1), (127, 129), (128, 256), (700, 700), (1000, len(ids))]:
        assert token_file.tokens(start, end).tolist() == ids[start:end]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(data[:-1]))


def test_empty_input_writes_no_files_and_existing_directory_is_rejected(
    spark, tmp_path
):
    output_dir = str(tmp_path / "ids")
    write_token_files(documents(spark, []), output_dir, jobs.tokenizer())
    assert read_token_files(spark, output_dir).count() == 0
    with pytest.raises(WriteRefused):
        write_token_files(documents(spark, [(1, "more")]), output_dir, jobs.tokenizer())


def test_job_matches_reference_tokenizer(spark, larger_dir):
    expected, start = [], 0
    for row in sorted(
        read_rows(larger_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = token_ids(row["text"])
        expected.append((row["doc_id"], start, len(ids), id_checksum(ids)))
        start += len(ids)
    assert collect_tuples(jobs.token_file_digests(spark, larger_dir)) == expected
