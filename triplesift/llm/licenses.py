"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as prose, a
known licence family or an unknown licence. It is trained on synthetic variations of public licence
text and on prose from the corpus. Held-out examples calibrate its probabilities and set the
confidence threshold for predicting a family; notices below it are labelled unknown. A predicted
family is confirmed only if the paragraph contains most of one of that family's templates.

The model is a small weight matrix, so scanning takes a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.llm import license_notices as notices
from triplesift.llm.frames import bounded_sample, expand_struct
from triplesift.llm.tasks import words_udf
from triplesift.llm.words import HASH_BASES, HashIndex, TokenizedTexts, find_run_bounds

UNKNOWN = "unknown"
CLASSES = (None, UNKNOWN, *notices.FAMILIES)
# Minimum fraction of a template's bigrams that must be present to confirm a prediction.
MIN_CONFIRMATION_SHARE = 0.75
# Fraction of held-out prose and unknown licences allowed to be misclassified as a known family.
FALSE_FAMILY_RATE = 0.01

_FIRST_FAMILY_INDEX = 2
_EXCERPT_CHARS = 1000
_NOTICE_PREFILTER = re.compile(
    "(?i)li[cz]en|right|permi|redistrib|domain|vorbehalten|r[eé]serv"
)
_FINDINGS_SCHEMA = (
    "struct<license: string, licenses: array<string>, notices: array<struct<start: long, "
    "end: long, family: string, probability: double, template_share: double, confirmed: boolean>>>"
)


class Notice(NamedTuple):
    """A paragraph classified as a licence notice, with its span in code points."""

    start: int
    end: int
    family: str
    probability: float
    template_share: float
    confirmed: bool


class LicenseModel:
    """Licence notice classifier, trained at construction with ``prose`` as negative examples."""

    def __init__(
        self, prose: Sequence[str] = (), num_examples: int = 6000, seed: int = 0
    ) -> None:
        family_templates = [
            (*family.names, *family.passages) for family in notices.FAMILIES.values()
        ]
        self._templates = [
            list(map(_template_hashes, templates)) for templates in family_templates
        ]
        names = [name for family in notices.FAMILIES.values() for name in family.names]
        grants = [
            g.format(name)
            for g in notices.GRANT_TEMPLATES
            for name in (*names, *notices.OTHER_LICENSE_NAMES)
        ]
        reference_texts = [*grants, *sum(family_templates, ()), *notices.HARD_NEGATIVES]
        vocabulary = np.unique(
            np.concatenate(
                [_extract_ngrams(TokenizedTexts([text]))[1] for text in reference_texts]
            )
        )
        self._index = HashIndex(vocabulary)
        self._weights = np.zeros((len(vocabulary), len(CLASSES)), np.float32)
        self._bias = np.zeros(len(CLASSES), np.float32)

        rng = random.Random(seed)
        self._train(*_generate_training_examples(prose[::2], num_examples, rng))
        self._calibrate(
            *_generate_training_examples(prose[1::2], num_examples // 3, rng)
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, max_documents: int = 4000, seed: int = 0
    ) -> LicenseModel:
        """Train on prose from ``docs``, using one excerpt each from up to ``max_documents`` texts."""
        text_hash = F.xxhash64(F.lit(seed), "text")
        start = 1 + F.pmod(
            text_hash, F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
        )
        excerpt = F.substr(F.col("text"), start.cast("int"), F.lit(_EXCERPT_CHARS))
        sample = bounded_sample(
            docs.select(excerpt.alias("excerpt")), max_documents, seed
        )
        prose = (text for (text,) in sample.collect() if text)
        return cls(
            [text for text in prose if not _NOTICE_PREFILTER.search(text)], seed=seed
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``notices``, confirmed ``licenses`` and the primary ``license`` for each ``text``.

        The primary licence is the most probable confirmed grant, falling back to a confirmed
        proprietary notice and then to ``unknown``. It is null if there are no notices, including
        for null and empty texts. A line break ends a paragraph unless it follows a letter or a
        comma, in which case it is treated as line wrapping.
        """
        return expand_struct(
            docs, words_udf(docs.sparkSession, _FINDINGS_SCHEMA, self.findings)("text")
        )

    def findings(
        self, tokens: TokenizedTexts
    ) -> list[tuple[str | None, list[str], list[Notice]]]:
        """Return the values that :meth:`scan` adds for each text in a batch."""
        starts, ends = _paragraph_spans(tokens)
        probabilities = _softmax(
            self._logits(*self._features(tokens, starts, ends), len(starts))
        )
        notices_by_text = [[] for _ in tokens.texts]
        for paragraph in np.flatnonzero(probabilities[:, 0] < 0.5):
            start = starts[paragraph]
            end = ends[paragraph]
            class_probs = probabilities[paragraph]
            family_index = class_probs[_FIRST_FAMILY_INDEX:].argmax()
            name = CLASSES[_FIRST_FAMILY_INDEX + family_index]
            prob = class_probs[_FIRST_FAMILY_INDEX + family_index]
            if prob >= self._floor:
                ngrams = np.append(
                    tokens.hashes[start:end], _bigram_hashes(tokens.hashes[start:end])
                )
                overlap = max(
                    np.isin(template, ngrams).mean()
                    for template in self._templates[family_index]
                )
            else:
                name = UNKNOWN
                prob = 1 - class_probs[0] - prob
                overlap = 0.0
            text_index = tokens.owners[start]
            span = (
                np.array([tokens.starts[start], tokens.ends[end - 1]])
                - tokens.origins[text_index]
            )
            prediction = (
                float(prob),
                float(overlap),
                bool(overlap >= MIN_CONFIRMATION_SHARE),
            )
            notices_by_text[text_index].append(
                Notice(*span.tolist(), name, *prediction)
            )
        return list(map(_summarize_notices, notices_by_text))

    def _features(
        self, tokens: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        """Return the sparse binary paragraph-by-n-gram matrix as sorted row and column indices."""
        paragraph_ids, ngrams = _extract_ngrams(
            tokens, np.repeat(np.arange(len(starts)), ends - starts)
        )
        matched, columns = self._index.find(ngrams)
        flat_indices = np.sort(paragraph_ids[matched] * len(self._weights) + columns)
        return np.divmod(
            flat_indices[find_run_bounds(flat_indices)[0]], len(self._weights)
        )

    def _logits(
        self, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> np.ndarray:
        return _sum_by_key(rows, self._weights[columns], num_rows) + self._bias

    def _whole_texts(self, texts: list[str]) -> tuple:
        tokens = TokenizedTexts(texts)
        return self._features(tokens, tokens.first[:-1], tokens.first[1:])

    def _train(self, texts: list[str], labels: np.ndarray, steps: int = 150) -> None:
        """Minimise the cross-entropy loss with Adam and a small L2 penalty."""
        rows, columns = self._whole_texts(texts)
        column_order = np.argsort(columns, kind="stable")
        parameters = (self._weights, self._bias)
        moments = [np.zeros((2, *param.shape), np.float32) for param in parameters]
        for step in range(1, steps + 1):
            errors = _softmax(self._logits(rows, columns, len(texts)))
            errors[np.arange(len(texts)), labels] -= 1
            weight_gradient = _sum_by_key(
                columns[column_order], errors[rows[column_order]], len(self._weights)
            )
            gradients = (weight_gradient + 0.2 * self._weights, errors.sum(axis=0))
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
                param -= (
                    0.3
                    * (1 - step / (steps + 1))
                    * first_moment
                    / (1 - 0.9**step)
                    / rms
                )

    def _calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Fit temperature scaling on held-out examples and set the family confidence threshold."""
        logits = self._logits(*self._whole_texts(texts), len(texts))

        def loss(scale: float) -> float:
            return -np.log(
                _softmax(logits * scale)[np.arange(len(texts)), labels] + 1e-9
            ).sum()

        scale = float(min(np.geomspace(0.25, 4, 33), key=loss))
        self._weights *= scale
        self._bias *= scale
        false_family_probs = _softmax(logits * scale)[
            labels < _FIRST_FAMILY_INDEX, _FIRST_FAMILY_INDEX:
        ].max(axis=1)
        self._floor = max(
            0.5, float(np.quantile(false_family_probs, 1 - FALSE_FAMILY_RATE))
        )


def _generate_training_examples(
    prose: Sequence[str], count: int, rng: random.Random
) -> tuple[list, np.ndarray]:
    """Generate labelled paragraphs: notices with varied wording and context, and plain prose."""
    prose = [
        words for words in map(str.split, (*prose, *notices.HARD_NEGATIVES)) if words
    ]
    # A licence name without its first word grants nothing but may occur in prose, so these
    # fragments are mixed into the negative examples.
    names = (name for family in notices.FAMILIES.values() for name in family.names)
    name_fragments = [
        name.partition(" ")[2] for name in names if not _NOTICE_PREFILTER.search(name)
    ]

    def sample_prose(max_words: int) -> str:
        words = rng.choice(prose)
        length = rng.randint(1, min(max_words, len(words)))
        start = rng.randint(0, len(words) - length)
        return " ".join(words[start : start + length])

    def generate_passage(label: str | None) -> str:
        if label is None:
            draw = rng.random()
            if draw < 0.2:
                return rng.choice(notices.HARD_NEGATIVES)
            separator = f" {rng.choice(name_fragments)} " if draw < 0.4 else " "
            return separator.join(sample_prose(rng.choice((2, 100))) for _ in range(2))
        synthetic_name = sample_prose(2) + rng.choice(
            ("", " License", " Public License")
        )
        unknown_family = notices.LicenseFamily(
            (rng.choice(notices.OTHER_LICENSE_NAMES), synthetic_name)
        )
        family = notices.FAMILIES.get(label, unknown_family)
        if family.names and not (family.passages and rng.random() < 0.3):
            name = rng.choice(family.names) + rng.choice(notices.VERSION_SUFFIXES)
            return rng.choice(notices.GRANT_TEMPLATES).format(name)
        words = rng.choice(family.passages).split()
        return " ".join(word for word in words if len(words) < 8 or rng.random() < 0.9)

    def generate_paragraph(label: str | None) -> str:
        parts = [generate_passage(label)]
        if label and rng.random() < 0.2:
            rights_statement = rng.choice(("", "All rights reserved."))
            year = rng.randint(1990, 2030)
            parts.insert(
                0, f"Copyright (c) {year} {sample_prose(2)} {rights_statement}"
            )
        if rng.random() < 0.3:
            parts = [sample_prose(100), *parts, sample_prose(100)]
        return ". ".join(parts)

    class_weights = (len(notices.FAMILIES) / 2, 3, *(1 for _ in notices.FAMILIES))
    labels = rng.choices(range(len(CLASSES)), class_weights, k=count)
    return [generate_paragraph(CLASSES[label]) for label in labels], np.array(labels)


def _paragraph_spans(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    line_feeds = tokens.line_feeds()[1:]
    last_chars = tokens.chars[
        line_feeds - 1 - (tokens.chars[line_feeds - 1] == ord("\r"))
    ]
    is_letter = ((last_chars | 0x20) >= ord("a")) & ((last_chars | 0x20) <= ord("z"))
    return tokens.between(line_feeds[~is_letter & (last_chars != ord(","))])


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * HASH_BASES[0] + hashes[1:]


def _extract_ngrams(
    tokens: TokenizedTexts, paragraph_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph id and hash of every unigram and every within-paragraph bigram."""
    paragraph_ids = tokens.owners if paragraph_ids is None else paragraph_ids
    same_paragraph = paragraph_ids[1:] == paragraph_ids[:-1]
    ngram_paragraph_ids = np.append(paragraph_ids, paragraph_ids[1:][same_paragraph])
    return ngram_paragraph_ids, np.append(
        tokens.hashes, _bigram_hashes(tokens.hashes)[same_paragraph]
    )


def _template_hashes(template: str) -> np.ndarray:
    hashes = TokenizedTexts([template]).hashes
    return _bigram_hashes(hashes) if len(hashes) > 1 else hashes


def _sum_by_key(
    sorted_keys: np.ndarray, values: np.ndarray, num_keys: int
) -> np.ndarray:
    sums = np.zeros((num_keys, values.shape[1]), np.float32)
    starts = find_run_bounds(sorted_keys)[0]
    sums[sorted_keys[starts]] = np.add.reduceat(values, starts)
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _summarize_notices(
    found: list[Notice],
) -> tuple[str | None, list[str], list[Notice]]:
    confirmed = [notice for notice in found if notice.confirmed]
    if not confirmed:
        return UNKNOWN if found else None, [], found
    primary = max(
        confirmed,
        key=lambda notice: (notice.family != notices.PROPRIETARY, notice.probability),
    )
    return primary.family, sorted({notice.family for notice in confirmed}), found
