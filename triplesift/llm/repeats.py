"""Deduplicate passages by hashing lines or paragraphs.

Each unit (line or paragraph) is normalized to its words and hashed to a 128-bit digest. Digests
are grouped across the corpus; the first occurrence of each is kept and the rest are removed.

A passage that was pasted mid-line or re-wrapped does not match any full line. To catch these, each
text also has *inner units*: word spans with content-defined start positions (mod-minimizer
sampling), so all copies of a long passage share an inner unit regardless of the surrounding text.

Digests are only aggregated, never used as a join key, and each is then sent to its owner: the
document with the first occurrence. This avoids skew, since even a line shared by half the corpus
shuffles only one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.llm.frames import stashed_column, restore_columns, stash_columns
from triplesift.llm.tasks import words_udf
from triplesift.llm.words import (
    HASH_BASES,
    RollingHash,
    TokenizedTexts,
    concat_ranges,
    find_run_bounds,
)

# Maximum distance, in words, between the starts of consecutive inner units.
STRIDE = 10

_REMOVAL_SCHEMA = (
    "struct<text: string, removed: array<struct<start: long, end: long>>, chars: long>"
)


def remove_repeats(
    docs_df: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 40,
    passage_words: int | None = 50,
    rank: Column | str | None = None,
) -> DataFrame:
    """Remove passages from ``text`` that occur in an earlier document or earlier in the same one.

    Documents are ordered by ``rank`` (nulls last), then by the integer ``doc_id``. Units are lines,
    or blocks separated by blank lines if ``unit="paragraph"``. Matching ignores case, whitespace
    and punctuation. Adjacent duplicate units are removed only if they total at least ``min_words``
    words, which preserves common phrases; use 1 to remove every duplicate line. Duplicates of at
    least ``passage_words`` words are also detected within lines, though fewer than ``STRIDE`` words
    may remain at either end; use ``None`` to match whole units only.

    Adds ``removed``, the removed ``[start, end)`` spans as code point offsets in the original text,
    and ``removed_chars``. Null texts and texts without words are unchanged. Rows with a null id
    rank last. Rows sharing an id count as one document and are not deduplicated against each other.
    """
    remover = _RepeatRemover(unit, min_words, passage_words)
    spark = docs_df.sparkSession
    digests_udf = words_udf(
        spark, "array<struct<high: long, low: long>>", remover.digests
    )
    fallback_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    owner_id = F.coalesce(F.col("doc_id").cast("long"), fallback_id)
    staged_df = stash_columns(
        docs_df, owner=owner_id, rank=owner_id if rank is None else rank
    )
    text_col = stashed_column(docs_df, "text")

    sort_key = F.struct(F.isnull("rank"), "rank", "owner")
    first_owner = F.min("owner") if rank is None else F.min_by("owner", sort_key)
    units_df = staged_df.select("owner", "rank", F.inline(digests_udf(text_col)))
    first_seen_df = (
        units_df.groupBy("high", "low").agg(first_owner.alias("owner")).drop("high")
    )
    # A document's digests are spread across all tasks, so map-side aggregation would not help.
    owned_df = (
        first_seen_df.repartition("owner")
        .groupBy("owner")
        .agg(F.collect_list("low").alias("owned"))
    )

    staged_df = staged_df.join(owned_df, "owner", "left")
    staged_df = staged_df.withColumn(
        "cut", words_udf(spark, _REMOVAL_SCHEMA, remover.cut)(text_col, "owned")
    )
    deduped_text = F.coalesce("cut.text", text_col)
    return restore_columns(
        staged_df,
        docs_df,
        text=deduped_text,
        removed="cut.removed",
        removed_chars="cut.chars",
    )


@dataclass(frozen=True)
class _RepeatRemover:
    unit: str
    min_words: int
    passage_words: int | None

    def __post_init__(self) -> None:
        if self.unit not in ("line", "paragraph"):
            raise ValueError(f"a unit is a line or a paragraph, not {self.unit!r}")
        if self.passage_words is not None and self.passage_words < 2 * STRIDE:
            raise ValueError(f"passage_words must be at least {2 * STRIDE}")

    def digests(self, words: TokenizedTexts) -> pa.Array:
        """Return the list of unit digests for each text."""
        starts, ends = self._units(words)
        halves = [
            RollingHash(words.hashes, base).of(starts, ends).view(np.int64)
            for base in HASH_BASES
        ]
        digests = pa.StructArray.from_arrays(halves, ["high", "low"])
        return words.per_text(words.owners[starts], digests)

    def cut(self, words: TokenizedTexts, owned_digests: pa.ListArray) -> list[tuple]:
        """Return ``(text, removed spans, removed chars)`` per text; ``text`` is null if unchanged."""
        is_duplicate = self._repeated_words(words, owned_digests)
        starts, ends = find_run_bounds(np.where(is_duplicate, words.owners, -1))
        should_remove = is_duplicate[starts] & (ends - starts >= self.min_words)
        spans_by_text = [[] for _ in words.texts]
        for start, end in zip(starts[should_remove], ends[should_remove]):
            spans_by_text[words.owners[start]].append(
                _character_span(words, start, end)
            )
        return [
            _remove_spans(text, spans)
            for text, spans in zip(words.texts, spans_by_text)
        ]

    def _repeated_words(
        self, words: TokenizedTexts, owned_digests: pa.ListArray
    ) -> np.ndarray:
        """Return a mask of the words in any unit that is not the first occurrence of an owned digest."""
        starts, ends = self._units(words)
        low_hashes = (
            RollingHash(words.hashes, HASH_BASES[1]).of(starts, ends).view(np.int64)
        )
        # Add the row index so that equal digests from different texts get distinct keys.
        unique_keys, first_idx = np.unique(
            low_hashes + words.owners[starts], return_index=True
        )
        row_idx = np.repeat(
            np.arange(len(owned_digests)), owned_digests.value_lengths().fill_null(0)
        )
        keep_idx = first_idx[
            np.isin(
                unique_keys,
                owned_digests.flatten().to_numpy() + row_idx,
                assume_unique=True,
            )
        ]
        start_counts, end_counts = (
            np.bincount(np.delete(offsets, keep_idx), minlength=len(words.hashes) + 1)
            for offsets in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def _units(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word offsets of all units, sorted by start."""
        breaks = words.line_feeds()
        if self.unit == "paragraph":
            visible_char_counts = np.cumsum(words.chars > ord(" "))[breaks]
            breaks = breaks[1:][np.diff(visible_char_counts) == 0]
        starts, ends = words.between(breaks)
        if self.passage_words is None:
            return starts, ends
        inner_length = self.passage_words - STRIDE + 1
        # Skip inner units that coincide with a full line, or they would be flagged as its duplicate.
        excluded = starts[ends - starts == inner_length]
        inner_starts = np.setdiff1d(
            _find_inner_unit_starts(words, self.passage_words),
            excluded,
            assume_unique=True,
        )
        starts = np.concatenate([starts, inner_starts])
        ends = np.concatenate([ends, inner_starts + inner_length])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]


def _find_inner_unit_starts(words: TokenizedTexts, passage_words: int) -> np.ndarray:
    """Return the content-defined start offset chosen by each window of ``passage_words`` words.

    Each window finds its minimizer (the n-gram with the smallest hash) and steps back from it in
    multiples of ``STRIDE``. Adjacent windows usually share a minimizer, so few starts are distinct.
    """
    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - passage_words + 1, 0)
    )
    if not len(window_starts):
        return window_starts
    num_ngrams = (passage_words - 1) // STRIDE * STRIDE
    ngram_size = passage_words - num_ngrams + 1
    positions = np.arange(len(words.hashes) - ngram_size + 1)
    hashes = (
        RollingHash(words.hashes).of(positions, positions + ngram_size).view(np.int64)
    )
    minimizers, covered = hashes << 32 | positions, 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    unit_starts = (
        window_starts
        + ((minimizers[window_starts] & 0xFFFFFFFF) - window_starts) % STRIDE
    )
    return np.flatnonzero(np.bincount(unit_starts))


def _character_span(words: TokenizedTexts, start: int, end: int) -> tuple[int, int]:
    """Convert a word range to a character span, including its punctuation and any fully covered lines."""
    text_idx = words.owners[start]
    text = words.texts[text_idx]
    offset = words.origins[text_idx]
    at_text_start = start == words.first[text_idx]
    at_text_end = end == words.first[text_idx + 1]
    char_start = words.starts[start] - offset
    char_end = words.ends[end - 1] - offset
    next_word_start = len(text) if at_text_end else words.starts[end] - offset
    line_start = (
        text.rfind(
            "\n", 0 if at_text_start else words.ends[start - 1] - offset, char_start
        )
        + 1
    )
    line_end = text.find("\n", char_end, next_word_start)
    if at_text_start or line_start:
        return line_start, int(next_word_start if line_end < 0 else line_end + 1)
    return int(char_start), int(next_word_start if line_end < 0 else line_end)


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> tuple:
    if not spans:
        return None, spans, 0
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining_text, spans, len(text) - len(remaining_text)
