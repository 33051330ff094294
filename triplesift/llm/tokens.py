"""Tokenize documents and split the token ids into pieces that fit a model's context length.

Ids are stored as little-endian unsigned 32-bit integers in a binary column. This is the format
training data loaders read, and it is much cheaper for Spark to transfer than an array column.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triplesift.llm.tasks import limit_arrow_batch_size, ship_library
from triplesift.llm.words import HASH_BASES, splitmix64, concat_ranges, iter_text_chunks
from triplesift.sources import files

ID_BYTES = 4
# Maximum number of words cached per task. Each entry takes 40 bytes if token ids fit in 16 bits.
REMEMBERED_WORDS = 1 << 20

_KEY_BYTES, _IDS_PER_WORD = 24, 8
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
_SPACE, _OTHER, _LETTER, _MARK = range(4)
# Latin and Cyrillic letters, none of which combine with adjacent characters.
_LETTERS = set(
    filter(str.isalpha, map(chr, [*range(0x41, 0x130), *range(0x400, 0x460)]))
)
_PROBE = "The cat's 12 HATS,  don't\tfit!!\n\nÉté  größer; naïve mañana? Привет, мир. x=1 (a-b)"


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``max_length`` tokens are split, and the last piece may be shorter. A
    null or empty text produces just ``eos_id``. Duplicate rows are preserved. ``tokenizer_path`` is
    the URI or local path of a ``tokenizers`` JSON file; executors do not need access to it.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    limit_arrow_batch_size(spark)
    definition = files.read_text_file(spark, files.as_uri(tokenizer_path))
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    max_bytes = max_length * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(_load_tokenizer(definition))
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                pieces = []
                for row, ids in enumerate(
                    (ids + eos_bytes for ids in encoder.encode(texts)), row_slice.start
                ):
                    starts = range(0, len(ids), max_bytes)
                    pieces += [
                        (row, start // max_bytes, ids[start : start + max_bytes])
                        for start in starts
                    ]
                rows, piece_numbers, ids = map(list, zip(*pieces))
                columns = [
                    batch["doc_id"].take(rows),
                    pa.array(piece_numbers, pa.int32()),
                    pa.array(ids),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


class WordEncoder:
    """Encodes texts word by word, caching each word's token ids in a fixed-size hash table.

    This is several times faster than encoding full texts, but is only correct for tokenizers that
    discard whitespace and split letters from punctuation. The encoder checks this on a probe text
    and falls back to encoding full texts if the results differ.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self.by_word = bool(tokenizer.normalizer and tokenizer.pre_tokenizer)
        if not self.by_word:
            return
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._kinds = np.full(256, _OTHER, np.uint8)
        self._kinds[list(string.whitespace.encode())] = _SPACE
        self._kinds[list(string.ascii_letters.encode())] = _LETTER
        self._kinds[
            [ord(char) for char in string.punctuation if char not in special_chars]
        ] = _MARK
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        # Cache entry layout: the word's bytes as three uint64s, then its ids padded with `_blank`.
        self._blank = max(tokenizer.get_vocab().values(), default=0) + 1
        self._id_type = np.min_scalar_type(self._blank)
        entry_bytes = _KEY_BYTES + _IDS_PER_WORD * self._id_type.itemsize
        self._table = np.zeros((REMEMBERED_WORDS, entry_bytes // 8), np.uint64)
        self.by_word = self.encode([_PROBE]) == [_ids_to_bytes(self._whole(_PROBE))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each text as packed bytes."""
        if not self.by_word:
            return [_ids_to_bytes(self._whole(text)) for text in texts]
        utf8_texts = [text.encode() for text in texts]
        buffer = b" ".join([b"", *utf8_texts, b" " * _KEY_BYTES])
        starts, ends, keys = self._split(np.frombuffer(buffer, np.uint8))
        hashes = splitmix64(
            keys[:, 0] + keys[:, 1] * HASH_BASES[0] + keys[:, 2] * HASH_BASES[1]
        )
        slots = (hashes % len(self._table)).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            np.any([entries[:, i] != keys[:, i] for i in range(3)], axis=0)
        )

        missed_words = [
            buffer[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        ids_per_word = list(map(cache(self._word), missed_words))
        counts = np.fromiter(map(len, ids_per_word), np.int64)
        new_ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
        is_cacheable = (counts <= _IDS_PER_WORD) & (
            ends[misses] - starts[misses] < _KEY_BYTES
        )
        word_idx = np.repeat(misses, counts)
        is_inline = np.repeat(is_cacheable, counts)
        padded_ids = entries[:, 3:].view(self._id_type)
        entries[misses, :3], padded_ids[misses] = keys[misses], self._blank
        padded_ids[
            word_idx[is_inline], concat_ranges(np.zeros_like(counts), counts)[is_inline]
        ] = new_ids[is_inline]
        self._table[slots[misses[is_cacheable]]] = entries[misses[is_cacheable]]

        # Insert the ids of words that are too long to cache at their positions in the output.
        inline_pos = np.flatnonzero(padded_ids != self._blank)
        overflow_pos = word_idx[~is_inline] * _IDS_PER_WORD
        ids = np.insert(
            padded_ids.ravel()[inline_pos],
            np.searchsorted(inline_pos, overflow_pos),
            new_ids[~is_inline],
        )
        next_word_idx = np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in utf8_texts])
        )
        end_offsets = sum(
            np.searchsorted(pos, next_word_idx * _IDS_PER_WORD)
            for pos in (inline_pos, overflow_pos)
        )
        packed = _ids_to_bytes(ids)
        return [
            packed[start:end]
            for start, end in pairwise([0, *(end_offsets * ID_BYTES).tolist()])
        ]

    def _split(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start, end and cache key (its leading bytes, XORed so a space is zero)."""
        char_classes = self._kinds.take(text)
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = (
            (before == _SPACE)
            | (after == _SPACE)
            | ((before == _LETTER) & (after == _MARK))
        )
        starts, ends = (
            np.flatnonzero(is_boundary & (side != _SPACE)) + 1
            for side in (after, before)
        )
        prefixes = sliding_window_view(text ^ ord(" "), _KEY_BYTES)[starts].view(
            np.uint64
        )
        return (
            starts,
            ends,
            prefixes & _KEY_MASKS.take(ends - starts, axis=0, mode="clip"),
        )

    def _word(self, word_bytes: bytes) -> list[int]:
        word = word_bytes.decode()
        if not (word_bytes.isalpha() or _LETTERS.issuperset(word)):
            return self._whole(word)
        return [
            token.id for token in self._model.tokenize(word.translate(self._spelling))
        ]

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer once per worker, since discarded tokenizers do not release all their memory."""
    return Tokenizer.from_str(definition)


def _ids_to_bytes(ids: list[int] | np.ndarray) -> bytes:
    return np.asarray(ids, "<u4").tobytes()
