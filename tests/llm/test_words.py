"""Tests for vectorized tokenization and word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_text, words_of
from triplesift.llm.words import HashIndex, TokenizedTexts, iter_text_chunks


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    words_by_text = [[] for _ in tokenized.texts]
    for text_index, start, end in zip(
        tokenized.owners, tokenized.starts, tokenized.ends
    ):
        offset = tokenized.origins[text_index]
        words_by_text[text_index].append(
            tokenized.texts[text_index][start - offset : end - offset]
        )
    return words_by_text


@settings(deadline=None)
@given(st.lists(st.text("abAB1éÉж😀 \n.-", max_size=30), max_size=5))
def test_hashes_are_equal_exactly_when_words_are_equal(texts):
    tokenized = TokenizedTexts(texts)
    assert [list(map(str.lower, words)) for words in decode_words(tokenized)] == list(
        map(words_of, texts)
    )
    pairs = set(zip(words_of(" ".join(texts)), tokenized.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(tokenized.hashes.tolist()))


def test_splits_ideographs_and_keeps_combining_marks_attached():
    assert decode_words(TokenizedTexts(["ab漢字cd éf"])) == [
        ["ab", "漢", "字", "cd", "éf"]
    ]


def test_word_hash_is_unchanged_at_end_of_long_text():
    assert (
        TokenizedTexts([random_text(0, 300_000) + " end"]).hashes[-1]
        == TokenizedTexts(["END"]).hashes[0]
    )


def test_chunking_keeps_texts_whole_and_replaces_invalid_utf8():
    # The first text is deliberately invalid UTF-8.
    raw_texts = [b"a\xffb", None, *(random_text(n, 30_000).encode() for n in range(5))]
    chunks = list(iter_text_chunks(pa.array(raw_texts)))
    assert len(chunks) > 1
    assert [text for _, chunk in chunks for text in chunk] == [
        (text or b"").decode(errors="replace") for text in raw_texts
    ]


def test_hash_index_finds_only_indexed_hashes():
    hashes = np.array([2**63 + 1, 5, 2**63, 7], np.uint64)
    assert [
        indices.tolist() for indices in HashIndex(hashes[:2]).find(hashes[::-1])
    ] == [[2, 3], [1, 0]]
    assert not HashIndex(hashes[:0]).find(hashes)[0].size
