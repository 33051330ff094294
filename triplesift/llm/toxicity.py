"""Find toxic passages by maximum-scoring segment search.

Each word is scored by its log-odds of occurring in toxic rather than clean text, estimated under a
Dirichlet prior. A few words score high and all others slightly below zero, so a toxic passage is a
segment with a high sum, regardless of document length. One linear scan (Ruzzo and Tompa, 1999)
finds all maximal segments.

The top segment score of a clean text follows an extreme-value distribution (Karlin and Altschul,
1990). Fitted to clean documents, it gives each passage an E-value: the expected number of segments
scoring at least as high by chance in a text of that length. A document's passages are combined by
their sum statistic, and logistic regression maps that to a probability. Both models are fitted on
out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.llm.frames import bounded_sample, expand_struct
from triplesift.llm.tasks import words_udf
from triplesift.llm.words import (
    HashIndex,
    TokenizedTexts,
    splitmix64,
    find_run_bounds,
    iter_text_chunks,
)
from triplesift.plans.lineage import (
    materialize,
    save_with_metrics,
    release_scratch_tables,
)

# Words are also matched by prefixes of these lengths, so that unseen inflections are recognised.
STEM_LENGTHS = (3, 4, 6)
NUM_FOLDS = 4
# Terms with lower log-odds are pooled into the background score.
MIN_LOG_ODDS = 1.5
# Minimum number of occurrences for a term to affect a word's score.
MIN_TERM_COUNT = 3

_MARKS = 8
_TAG_BITS = 4
_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(NUM_FOLDS) for kind in ("clean", "toxic")
]
_PREDICTION_SCHEMA = (
    "struct<score: double, predicted: int, "
    "passages: array<struct<start: long, end: long, log_odds: double, e_value: double>>>"
)

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class ToxicityModel:
    """Document-level toxicity classifier. Scoring reads only the ``text`` column."""

    lexicon: Lexicon
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        prior: float = 8.0,
        max_labels: int = 200_000,
        max_terms: int = 200_000,
    ) -> ToxicityModel:
        """Train on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

        Labelled documents are downsampled to at most ``max_labels``. The lexicon is selected from
        the ``max_terms`` most frequent terms in toxic documents. ``prior`` is the Dirichlet
        prior's pseudocount for each term.

        Null labels and ids are ignored, and a document with both labels is toxic. Exact and near
        duplicates count once. Without toxic examples, every text gets the same low score.
        """
        labelled_df, examples = _prepare_training_examples(docs, labels, max_labels)
        terms, counts, totals = _count_terms(examples, max_terms)
        doc_counts = np.zeros_like(totals)
        for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect():
            doc_counts[fold, toxic] = count

        def build_lexicon(held_out_fold: int | None = None) -> Lexicon:
            folds = np.arange(NUM_FOLDS) != held_out_fold
            stats = (
                table[..., folds, :].sum(axis=-2)
                for table in (counts, totals, doc_counts)
            )
            return Lexicon(terms, *stats, prior)

        out_of_fold = _score_out_of_fold(
            examples, list(map(build_lexicon, range(NUM_FOLDS)))
        )
        release_scratch_tables(labelled_df)
        return cls(build_lexicon(), Calibration.fit(*out_of_fold))

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and toxic ``passages``.

        Passages with an E-value of at most ``significance`` are listed, with code point offsets.
        Null and empty texts get the same score as any other text without a toxic word.
        """
        return expand_struct(docs, self._verdict(docs, significance))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`score` predicts to be toxic."""
        return docs.filter(self._verdict(docs, significance=0)["predicted"] == 0)

    def _verdict(self, docs: DataFrame, significance: float) -> Column:
        def predict(words: TokenizedTexts) -> list[tuple]:
            predictions = []
            for segments, length in zip(
                self.lexicon.scan(words), words.counts.tolist()
            ):
                score = self.calibration.probability(
                    [segment[2] for segment in segments], length
                )
                candidates = (
                    (*seg, self.calibration.e_value(seg[2], length)) for seg in segments
                )
                passages = [
                    passage for passage in candidates if passage[3] <= significance
                ]
                predictions.append((score, int(score >= 0.5), passages))
            return predictions

        return words_udf(docs.sparkSession, _PREDICTION_SCHEMA, predict)("text")


class Lexicon:
    """Word log-odds, estimated from term counts in clean and toxic documents.

    A term is toxic if its enrichment is significant after correcting for multiple comparisons. A
    word takes the score of its most toxic term, unless one of its longer terms is known to be
    benign.
    """

    def __init__(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        doc_counts: np.ndarray,
        prior: float,
    ) -> None:
        # Under the null hypothesis, a rare term splits between the classes in proportion to their
        # word counts, and a common term in proportion to their document counts.
        base_rate = max(
            (sizes[1] + 1) / (sizes.sum() + 2) for sizes in (totals, doc_counts)
        )
        class_priors = np.array([1 - base_rate, base_rate])
        rates = (counts + prior * class_priors) / class_priors
        log_odds = np.log(rates[:, 1] / rates[:, 0])
        expected = counts.sum(axis=1, keepdims=True).clip(min=1) * class_priors
        log_likelihood_ratio = (counts * np.log(counts.clip(min=1) / expected)).sum(
            axis=1
        )
        is_toxic = (log_odds >= MIN_LOG_ODDS) & (
            log_likelihood_ratio >= math.log(len(terms) + 1)
        )
        is_benign = (log_odds < MIN_LOG_ODDS) & (counts[:, 0] >= MIN_TERM_COUNT)
        self._toxic = HashIndex(terms[is_toxic])
        self._harmless = HashIndex(terms[is_benign])
        self._log_odds = log_odds[is_toxic]
        background_rates = 1 - counts[is_toxic].sum(axis=0) / (totals + 1)
        self._background = min(
            math.log(background_rates[1] / background_rates[0]), -1e-3
        )

    def scan(self, words: TokenizedTexts) -> list[list[Segment]]:
        """Return each text's maximal segments as character offsets and summed log-odds."""
        scores = np.zeros(len(words.hashes))
        term_groups = _extract_terms(words)
        for word_idx, terms in term_groups:
            flagged = np.flatnonzero(scores[word_idx])
            scores[word_idx[flagged[self._harmless.find(terms[flagged])[0]]]] = 0
            found, entries = self._toxic.find(terms)
            scores[word_idx[found]] = np.maximum(
                scores[word_idx[found]], self._log_odds[entries]
            )

        hits = np.flatnonzero(scores)
        segments = [[] for _ in words.texts]
        for run_start, run_end in zip(*find_run_bounds(words.owners[hits])):
            idx = hits[run_start:run_end]
            row = words.owners[idx[0]]
            starts, ends = (
                pos[idx] - words.origins[row] for pos in (words.starts, words.ends)
            )
            # Collapse the background words between two hits into a single negative score.
            gaps = (np.diff(idx, append=idx[-1] + 1) - 1) * self._background
            for start, end, total in maximal_segments(
                np.c_[scores[idx], gaps].ravel().tolist()
            ):
                segments[row].append(
                    (int(starts[start // 2]), int(ends[end // 2]), total)
                )
        return segments


def maximal_segments(scores: Sequence[float]) -> list[Segment]:
    """Return all maximal-scoring segments ``(start, end, sum)`` of a sequence in linear time."""
    # Each candidate stores its span, the prefix sums at both ends, and a skip pointer to the
    # nearest earlier candidate with a lower starting sum, which shortens the search for a merge.
    candidates, total = [], 0.0
    for i, score in enumerate(scores):
        start, low, total = i, total, total + score
        if score <= 0:
            continue
        prev_idx = len(candidates) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, skip_idx = candidates[prev_idx]
            if prev_low < low:
                if prev_high >= total:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_idx:]
            prev_idx = skip_idx
        candidates.append((start, i + 1, low, total, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


@dataclass(frozen=True)
class Calibration:
    """Converts segment scores to E-values and probabilities.

    Clean text is modelled as having ``rate`` segments per word, with exponentially distributed
    scores whose rate parameter is ``decay``.
    """

    rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls, toxic: list[int], lengths: list[int], scores: list[list[float]]
    ) -> Calibration:
        """Fit the calibration to each document's label, word count and segment scores."""
        clean_rows = [row for row, label in enumerate(toxic) if not label]
        # One pseudo-observation keeps the distribution defined when clean texts have no segments.
        excess = [
            1.0,
            *(score - MIN_LOG_ODDS for row in clean_rows for score in scores[row]),
        ]
        num_words = 1 + sum(lengths[row] for row in clean_rows)
        null_model = cls(rate=len(excess) / num_words, decay=len(excess) / sum(excess))

        # Three pseudo-documents and Platt's label smoothing keep the fit finite and increasing.
        evidence = [0.0, 0.0, 20.0, *map(null_model.evidence, scores, lengths)]
        labels = np.array([0, 0, 1, *toxic])
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / (np.sum(labels == 0) + 2)
        )
        features = np.c_[np.ones(len(labels)), np.log1p(evidence)]
        coefs = np.zeros(2)
        for _ in range(100):
            fitted = (1 + np.tanh(features @ coefs / 2)) / 2
            hessian = features.T * (fitted * (1 - fitted)) @ features
            step = np.linalg.solve(hessian, features.T @ (targets - fitted))
            coefs += step / max(1.0, np.abs(step).max())
        return replace(null_model, intercept=float(coefs[0]), slope=float(coefs[1]))

    def e_value(self, score: float, length: int) -> float:
        """Return the expected number of segments scoring this high in ``length`` clean words."""
        return math.exp(-self._surprise(score, length))

    def evidence(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log-probability that a clean text's top segments score this high."""
        best = total = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            total += self._surprise(score, length)
            if total > count - 1:
                log_normalizer = math.lgamma(count + 1) + math.lgamma(count)
                best = max(best, total - (count - 1) * math.log(total) + log_normalizer)
        return best

    def probability(self, scores: Sequence[float], length: int) -> float:
        """Return the probability that a document with these segment scores is toxic."""
        logit = self.intercept + self.slope * math.log1p(self.evidence(scores, length))
        return (1 + math.tanh(logit / 2)) / 2

    def _surprise(self, score: float, length: int) -> float:
        return self.decay * (score - MIN_LOG_ODDS) - math.log(self.rate * length)


def _extract_terms(words: TokenizedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(word indices, hashes)`` for each stem length, shortest first, then whole words.

    The low bits of the hashes are cleared to make room for a fold and label tag during counting.
    """
    term_groups = [
        *map(words.stems, STEM_LENGTHS),
        (np.arange(len(words.hashes)), words.hashes),
    ]
    return [
        (word_idx, hashes >> _TAG_BITS << _TAG_BITS) for word_idx, hashes in term_groups
    ]


def _prepare_training_examples(
    docs: DataFrame, labels: DataFrame, most: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized labelled texts and deduplicated ``(text, toxic, fold)`` examples.

    Without deduplication, every word of a heavily duplicated toxic document would look toxic. A
    text is kept if, within its label, it is the first occurrence of most of its MinHash values.
    """

    def compute_minhashes(words: TokenizedTexts) -> list[list[int]]:
        text_idx, shingles = words.shingles(3)
        signatures = np.full((_MARKS, len(words.texts)), 2**63 - 1)
        for seed in range(_MARKS):
            np.minimum.at(
                signatures[seed], text_idx, splitmix64(shingles + seed).view(np.int64)
            )
        return signatures.T.tolist()

    toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(toxic)
    labels = bounded_sample(labels, most)
    minhashes = words_udf(docs.sparkSession, "array<long>", compute_minhashes)("text")
    joined = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    row_id = F.monotonically_increasing_id()
    labelled = materialize(
        joined.withColumn("marks", minhashes).withColumn("row", row_id)
    )

    hashes = labelled.select(
        "doc_id", "row", "toxic", F.posexplode("marks").alias("which", "mark")
    )
    first_seen = hashes.groupBy("toxic", "which", "mark").agg(
        F.min(F.struct("doc_id", "row"))
    )
    deduped = (
        first_seen.toDF("toxic", "which", "mark", "first").groupBy("first").count()
    )
    deduped = deduped.filter(F.col("count") > _MARKS // 2).select("first.*")
    deduped = materialize(deduped.groupBy("doc_id").agg(F.min("row").alias("row")))
    fold = F.pmod(F.xxhash64("doc_id"), NUM_FOLDS).alias("fold")
    return labelled, labelled.join(F.broadcast(deduped), "row", "semi").select(
        "text", "toxic", fold
    )


def _count_terms(
    examples: DataFrame, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``most`` terms, their counts by fold and label, and totals over all terms.

    Word occurrences are bursty, so each word is counted once per document.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag_mask = (1 << _TAG_BITS) - 1
        for batch in filter(len, batches):
            row_tags = batch["cell"].to_numpy().astype(np.uint64)
            keys = []
            for rows, chunk in iter_text_chunks(batch["text"]):
                words = TokenizedTexts(chunk)
                is_first = np.zeros(len(words.hashes), bool)
                dedup_keys = words.hashes.view(np.int64) + words.owners
                is_first[np.unique(dedup_keys, return_index=True)[1]] = True
                tags = row_tags[rows][words.owners]
                keys += [
                    (terms | tags[idx])[is_first[idx]]
                    for idx, terms in _extract_terms(words)
                ]
            unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            starts, ends = find_run_bounds(unique_keys >> _TAG_BITS)
            table = np.zeros((len(_COUNT_COLUMNS), len(starts)), np.int32)
            table[
                unique_keys & tag_mask, np.repeat(np.arange(len(starts)), ends - starts)
            ] = counts
            terms = (unique_keys[starts] >> _TAG_BITS << _TAG_BITS).view(np.int64)
            yield pa.record_batch([terms, *table], ["term", *_COUNT_COLUMNS])

    tag = (F.col("fold") * 2 + F.col("toxic")).alias("cell")
    schema = ", ".join(["term long", *(f"{name} int" for name in _COUNT_COLUMNS)])
    sums = {name: F.sum(name) for name in _COUNT_COLUMNS}
    counts = (
        examples.select("text", tag).mapInArrow(count_partition, schema).groupBy("term")
    )
    counts = counts.agg(*(total.alias(name) for name, total in sums.items()))
    clean_count, toxic_count = (
        sum(map(F.col, _COUNT_COLUMNS[label::2])) for label in (0, 1)
    )

    def save_frequent_terms(df: DataFrame) -> DataFrame:
        return materialize(df.filter(clean_count + toxic_count >= MIN_TERM_COUNT))

    frequent_df, totals = save_with_metrics(save_frequent_terms, counts, **sums)
    table = (
        frequent_df.orderBy(toxic_count.desc(), clean_count.desc(), "term")
        .limit(most)
        .toArrow()
    )
    release_scratch_tables(frequent_df)
    return (
        table["term"].to_numpy().view(np.uint64),
        np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS]).reshape(
            -1, NUM_FOLDS, 2
        ),
        np.array([totals[name] or 0 for name in _COUNT_COLUMNS]).reshape(NUM_FOLDS, 2),
    )


def _score_out_of_fold(examples: DataFrame, lexicons: list[Lexicon]) -> list[list]:
    """Return labels, word counts and segment scores, using lexicons fitted on the other folds."""

    def scan_batch(words: TokenizedTexts, folds: pa.Array) -> list[tuple]:
        folds, scores = folds.to_numpy(), {}
        for fold, lexicon in enumerate(lexicons):
            rows = np.flatnonzero(folds == fold).tolist()
            results = lexicon.scan(TokenizedTexts([words.texts[row] for row in rows]))
            scores |= {
                row: [seg[2] for seg in segments]
                for row, segments in zip(rows, results)
            }
        return [
            (length, scores[row]) for row, length in enumerate(words.counts.tolist())
        ]

    scan_udf = words_udf(
        examples.sparkSession, "struct<length: long, scores: array<double>>", scan_batch
    )
    scored_df = examples.select("toxic", scan_udf("text", "fold").alias("scan"))
    return [
        column.to_pylist()
        for column in scored_df.select("toxic", "scan.*").toArrow().columns
    ]
