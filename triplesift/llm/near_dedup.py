"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. Each distinct text gets a BagMinHash signature, and texts that
share an LSH band become candidate pairs. A pair becomes an edge only after its multiset overlap is
verified. Each cluster (class) is a connected component of the resulting graph. Only texts in a
candidate pair are read a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.llm.bagminhash import ShingleBags
from triplesift.llm.frames import stashed_column, restore_columns, stash_columns
from triplesift.llm.linking import build_bitmaps, link_buckets
from triplesift.llm.tasks import words_udf
from triplesift.llm.words import TokenizedTexts
from triplesift.plans.lineage import counted, materialize, release_scratch_tables
from triplesift.plans.sizing import get_broadcast_threshold
from triplesift.plans.skew import HotKeys, lookup

# Maximum number of 16-byte keys to broadcast when filtering documents. Above it, texts are shuffled.
MAX_BROADCAST_KEYS = 1_000_000

_DIGEST_COLUMNS = ["high", "low"]
_ROW_KEY_COLUMNS = ["id_hash", "high"]
_SKETCH_SCHEMA = "struct<size: long, bands: array<long>>"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents (``doc_id``, ``text``) whose similarity is at least ``threshold``.

    LSH misses a pair with similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``, or
    5e-5 at the threshold with the defaults. No candidate is skipped, regardless of bucket size.

    Case and punctuation are ignored. A text shorter than a shingle counts as one shingle. A text
    with no words matches only exact duplicates, and a null text matches nothing. Null IDs sort last.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes be positive"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id, class_size, kept)`` for each row.

        ``class_id`` is the smallest ``doc_id`` in the cluster, and that row is marked ``kept``.
        Duplicate rows get identical results.
        """
        return self._verdicts(docs).drop(*_DIGEST_COLUMNS)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per cluster, even if the kept row has duplicates."""
        assignments = self._verdicts(docs).filter(F.col("class_size") > 1)
        assignments = materialize(assignments.groupBy("doc_id", "high", "kept").count())
        is_kept_duplicate = F.col("kept") & (F.col("count") > 1)
        result = _filter_by_keys(
            docs, assignments.filter(~F.col("kept") | is_kept_duplicate), "anti"
        )
        if not assignments.filter(is_kept_duplicate).isEmpty():
            deduplicated = _filter_by_keys(
                docs, assignments.filter(is_kept_duplicate), "semi"
            ).dropDuplicates(_ROW_KEY_COLUMNS)
            result = result.unionByName(deduplicated)
        return restore_columns(result, docs)

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        sketch_udf = words_udf(docs.sparkSession, _SKETCH_SCHEMA, self._sketch)
        named_hashes = zip(
            _DIGEST_COLUMNS, (F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
        )
        digest_cols = (
            F.when(F.isnotnull("text"), text_hash).alias(name)
            for name, text_hash in named_hashes
        )
        sketches = docs.select(
            "doc_id", *digest_cols, sketch_udf("text").alias("sketch")
        )
        sketches = materialize(sketches.select("doc_id", *_DIGEST_COLUMNS, "sketch.*"))
        distinct_texts = sketches.dropna(subset=_DIGEST_COLUMNS).groupBy(
            *_DIGEST_COLUMNS, "size", "bands"
        )
        distinct_texts = distinct_texts.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        distinct_texts = materialize(
            distinct_texts.withColumn("node", F.monotonically_increasing_id())
        )

        clustered = distinct_texts.drop("bands").join(
            self._roots(docs, distinct_texts), "node", "left"
        )
        clustered = clustered.filter(F.isnotnull("root") | (F.col("copies") > 1))
        clustered = materialize(
            clustered.withColumn("root", F.coalesce("root", "node"))
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "high")).alias(
            "first"
        )
        clusters = clustered.groupBy("root").agg(
            representative, F.sum("copies").alias("class_size")
        )
        text_clusters = lookup(
            clustered.select(*_DIGEST_COLUMNS, "root"), clusters, "root"
        )
        hot_keys = HotKeys(
            docs.sparkSession,
            lambda: clustered.select(F.xxhash64(*_DIGEST_COLUMNS), "copies"),
        )
        doc_clusters = lookup(
            sketches.select("doc_id", *_DIGEST_COLUMNS),
            text_clusters,
            *_DIGEST_COLUMNS,
            how="left",
            hot=hot_keys,
        )
        is_representative = F.struct(F.isnull("doc_id"), "doc_id", "high") == F.col(
            "first"
        )
        assignments = doc_clusters.select(
            "doc_id",
            F.coalesce("first.doc_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            F.coalesce(is_representative, F.lit(True)).alias("kept"),
            *_DIGEST_COLUMNS,
        )
        assignments = materialize(assignments)
        release_scratch_tables(sketches, distinct_texts, clustered)
        return assignments

    def _roots(self, docs: DataFrame, distinct_texts: DataFrame) -> DataFrame:
        """Return ``(node, root)`` for each distinct text that is linked to another."""
        members = distinct_texts.filter(F.col("size") > 0)
        members = members.select(F.explode("bands").alias("bucket"), "node", "size")
        shared_buckets = materialize(
            members.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        hot_keys = HotKeys.from_counts(shared_buckets, "bucket", "count")
        members = materialize(lookup(members, shared_buckets, "bucket", hot=hot_keys))

        candidates = distinct_texts.join(members, "node", "semi").select(
            "node", "doc_id", "high"
        )
        candidates = materialize(candidates.withColumn("id_hash", F.xxhash64("doc_id")))
        bag_udf = words_udf(
            docs.sparkSession, "struct<bag: array<long>, bitmap: binary>", self._bag
        )
        candidate_texts = _filter_by_keys(docs, candidates, "semi").select(
            *_ROW_KEY_COLUMNS, stashed_column(docs, "text").alias("text")
        )
        candidate_texts = candidate_texts.dropDuplicates(_ROW_KEY_COLUMNS).join(
            candidates, _ROW_KEY_COLUMNS
        )
        bags = materialize(
            candidate_texts.select("node", bag_udf("text").alias("it")).select(
                "node", "it.*"
            )
        )
        roots = link_buckets(members, bags, self.threshold, hot_keys)
        release_scratch_tables(shared_buckets, members, candidates, bags)
        return roots

    def _sketch(self, words: TokenizedTexts) -> pa.Array:
        bags = ShingleBags.of(words, self.shingle_words)
        sizes = np.bincount(bags.owners, bags.weights, bags.texts).astype(np.int64)
        band_keys = bags.bands(self.bands, self.band_rows).ravel()
        bands = words.per_text(np.arange(len(band_keys)) // self.bands, band_keys)
        return pa.StructArray.from_arrays([sizes, bands], ["size", "bands"])

    def _bag(self, words: TokenizedTexts) -> pa.Array:
        bags = words.per_text(*ShingleBags.of(words, self.shingle_words).occurrences())
        return pa.StructArray.from_arrays(
            [bags, build_bitmaps(bags)], ["bag", "bitmap"]
        )


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``keys_df``, leaving the original columns stashed."""
    keys = keys_df.select(F.xxhash64("doc_id"), "high").toDF(*_ROW_KEY_COLUMNS)
    keys, num_keys = counted(materialize, keys)
    if (
        num_keys <= MAX_BROADCAST_KEYS
        and get_broadcast_threshold(docs.sparkSession) >= 0
    ):
        keys = F.broadcast(keys)
    stashed = stash_columns(docs, id_hash=F.xxhash64("doc_id"), high=F.xxhash64("text"))
    return stashed.join(keys, _ROW_KEY_COLUMNS, how)
