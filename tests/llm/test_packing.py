"""Test tokenization against the reference tokenizer, and packing against best-fit decreasing."""

from __future__ import annotations

import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    collect_records,
)
from tests.support import assert_rows_equal
from triplesift.llm import packing, queries, tokens

PIECES_SCHEMA = "name long, length long"


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> tokens.WordEncoder:
    return tokens.WordEncoder(tokenizer)


def encode_to_bytes(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = encode_to_bytes(tokenizer, text, 1)
        for piece_index, start in enumerate(range(0, len(ids) // 4, capacity)):
            piece_ids = ids[4 * start : 4 * (start + capacity)]
            pieces.append((doc_id, piece_index, start, len(piece_ids) // 4, piece_ids))
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows: list[dict], capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1 + 1.01 * best_fit_decreasing(
        [row["length"] for row in rows], capacity
    )


FRAGMENTS = [*"aZéßİΣжЁ漢😀1 \t\n\x0b\x1c\x85\xa0 ́̌.,!'", "'s", "J", "<|endoftext|>"]


@settings(deadline=None, max_examples=400)
@given(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
)
def test_word_encoder_matches_tokenizer(tokenizer, encoder, text):
    texts = [text, "", text[::-1], text * 9]
    assert encoder.encode(texts) == [
        encode_to_bytes(tokenizer, sample) for sample in texts
    ]


def test_cache_collisions_do_not_corrupt_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    encoder = tokens.WordEncoder(tokenizer)
    text = random_text(0, 2000) + "".join(
        f" a{chr(code)}b." for code in range(0x20, 0x500)
    )
    assert encoder.by_word
    for _ in range(2):
        assert encoder.encode([text]) == [encode_to_bytes(tokenizer, text)]


@pytest.mark.parametrize("largest", [254, 255, 65_534, 65_535, 200_000])
def test_cached_ids_do_not_overflow_for_any_vocabulary_size(largest):
    word_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "low": 1, "high": largest}, unk_token="?")
    )
    word_tokenizer.normalizer, word_tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Whitespace(),
    )
    encoder = tokens.WordEncoder(word_tokenizer)
    text = "low High other " + "high." * 20
    assert encoder.by_word
    for _ in range(2):
        assert encoder.encode([text]) == [encode_to_bytes(word_tokenizer, text)]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    bpe_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert tokens.WordEncoder(bpe_tokenizer).encode(["two  Words"]) == [
        encode_to_bytes(bpe_tokenizer, "two  Words")
    ]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(n, random_text(n, 7 * n)) for n in range(40)] + edge_case_rows()
    pieces_df = tokens.tokenize_into_pieces(
        create_documents_df(spark, rows), get_tokenizer_path(), 1, 256
    )
    packed_df = packing.pack_pieces(pieces_df, 256)
    assert_rows_equal(
        packed_df.select(pieces_df.columns), expected_pieces(tokenizer, rows, 256)
    )
    records = collect_records(packed_df)
    assert_well_packed(records, 256)
    sequences_by_id = {
        row["sequence_id"]: row
        for row in collect_records(packing.assemble_sequences(packed_df))
    }
    assert sum(len(row["ids"]) for row in sequences_by_id.values()) == sum(
        len(row["ids"]) for row in records
    )
    for row in records:
        sequence = sequences_by_id[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_lengths_pack_comparably_to_best_fit_decreasing(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(200, 700)) for n in range(2000)] + [(7, 333)] * 1000
    invalid_rows = [(-1, None), (-2, 0), (-3, -5), (-4, 1001)]
    packed_df = packing.pack_pieces(
        create_documents_df(spark, rows + invalid_rows, PIECES_SCHEMA), 1000
    )
    assert_rows_equal(packed_df.select("name", "length"), rows + invalid_rows)
    records = collect_records(packed_df)
    assert_well_packed([row for row in records if row["name"] >= 0], 1000)
    assert all(
        row["sequence_id"] is row["offset"] is None
        for row in records
        if row["name"] < 0
    )
    corpus.assert_extra_columns_preserved(packed_df)


def test_tiny_pieces_pack_in_few_supersteps(spark, monkeypatch):
    supersteps, original_sweep = [], packing._sweep
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: supersteps.append(1) or original_sweep(*args)
    )
    rows = [(n, 1 + n % 2) for n in range(5000)] + [(-1, 4000)]
    assert_well_packed(
        collect_records(
            packing.pack_pieces(create_documents_df(spark, rows, PIECES_SCHEMA), 4096)
        ),
        4096,
    )
    assert len(supersteps) <= 3


def test_empty_input_returns_empty_output(spark):
    assert packing.pack_pieces(
        queries.tokenize_documents(create_documents_df(spark, [])), 4096
    ).isEmpty()


def test_query_packs_all_tokens(spark, small_tables, tokenizer):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_parquet_records(small_tables, "documents")
    ]
    result_df = queries.packed_documents(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    pieces = expected_pieces(tokenizer, rows, 4096)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    assert_well_packed(collect_records(result_df), 4096)
