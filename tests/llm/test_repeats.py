"""Test line and passage deduplication against a plain Python reference."""

from __future__ import annotations

import textwrap

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    collect_records,
    words_of,
)
from triplesift.llm import queries
from triplesift.llm.repeats import STRIDE, remove_repeats


def get_deduplicated_texts(spark, rows, **options) -> dict:
    deduplicated_df = remove_repeats(create_documents_df(spark, rows), **options)
    return {row["doc_id"]: row["text"] for row in collect_records(deduplicated_df)}


def assert_removed_spans_match_text(original: str, row: dict) -> None:
    offsets = [
        0,
        *(offset for span in row["removed"] for offset in span.values()),
        len(original),
    ]
    assert offsets == sorted(offsets)
    assert row["text"] == "".join(
        original[a:b] for a, b in zip(offsets[::2], offsets[1::2])
    )
    assert row["removed_chars"] == len(original) - len(row["text"])


def word_ngrams(text: str, size: int) -> list[tuple]:
    words = words_of(text)
    return list(zip(*(words[offset:] for offset in range(size))))


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_first_occurrence_of_duplicate_lines(spark):
    def make_line(number: int) -> str:
        text = random_text(number % 3 and number % 41, 4)
        return f"  «{text.upper()}»!\n" if number % 5 == 0 else f"{text}\n"

    rows = [(n, "".join(make_line(n * n + k) for k in range(6))) for n in range(30)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if tuple(words_of(line)) in seen else line
            seen.add(tuple(words_of(line)))
    assert (
        get_deduplicated_texts(spark, rows[::-1], min_words=1, passage_words=None)
        == expected
    )


def test_removes_duplicate_passages_within_lines_and_preserves_edge_cases(spark):
    passages = [random_text(("passage", n), 50) for n in range(40)]
    rows = [
        (n, f"{random_text(n, 30)} {passage} {random_text(-n - 1, 9)}")
        for n, passage in enumerate(passages)
    ]
    duplicates = {
        100
        + n: f"😀 {random_text(100 + n, n)} {textwrap.fill(passage, 60)} {random_text(200 + n, 20)}"
        for n, passage in enumerate(passages)
    }
    boilerplate_rows = [
        (200 + n, f"{random_text(300 + n, 50)}\n{random_text('stock', 20)}")
        for n in range(3)
    ]
    rows += [*duplicates.items(), *boilerplate_rows, *edge_case_rows()]
    result_df = remove_repeats(create_documents_df(spark, rows))
    records = collect_records(result_df)
    originals = dict(rows)
    assert len(records) == len(rows)
    for row in records:
        original = originals[row["doc_id"]]
        if row["doc_id"] in duplicates:
            assert_removed_spans_match_text(original, row)
            ((start, end),) = (span.values() for span in row["removed"])
            removed_words = words_of(original[start:end])
            assert (
                len(removed_words) > 50 - STRIDE
                and " ".join(removed_words) in originals[row["doc_id"] - 100]
            )
        else:
            assert (row["text"], row["removed"], row["removed_chars"]) == (
                original,
                [],
                0,
            )
    corpus.assert_extra_columns_preserved(result_df)


def test_line_of_any_length_does_not_match_itself(spark):
    rows = [
        (n, "\n".join(random_text((n, k), n) for k in range(40))) for n in range(35, 55)
    ]
    assert get_deduplicated_texts(spark, rows) == dict(rows)


def test_keeps_duplicate_paragraph_in_top_ranked_document(spark):
    rows = [
        (1, "a b\nc d\n\nown"),
        (2, "a b c\nd\n \nc d"),
        (3, "A B C D"),
        (None, "own\n\nnew"),
    ]
    rank = F.when(F.col("doc_id") > 1, 0)
    actual = get_deduplicated_texts(
        spark, rows, unit="paragraph", min_words=1, rank=rank
    )
    assert actual == {1: "\nown", 2: rows[1][1], 3: "", None: "\nnew"}


def test_empty_input_returns_empty_output(spark):
    assert get_deduplicated_texts(spark, []) == {}


def test_query_removes_only_long_duplicate_passages(spark, medium_tables):
    records_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.repeated_passages(spark, medium_tables))
    }
    originals = {
        row["doc_id"]: row["text"]
        for row in corpus.read_parquet_records(medium_tables, "documents")
    }
    assert records_by_id.keys() == originals.keys()
    seen = set()
    for doc_id, text in sorted(originals.items()):
        assert_removed_spans_match_text(text, records_by_id[doc_id])
        assert records_by_id[doc_id]["removed"] or seen.isdisjoint(
            word_ngrams(text, 50)
        )
        seen.update(word_ngrams(text, 50))
    remaining_words = {
        word for row in records_by_id.values() for word in words_of(row["text"])
    }
    assert remaining_words == {
        word for text in originals.values() for word in words_of(text)
    }
