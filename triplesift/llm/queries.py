"""Predefined jobs over a directory of ``documents``, ``labels`` and ``embeddings`` Parquet tables.

Each job applies one operator to a full table using production settings. A ``_SQL`` constant holds
the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.llm.embedding_dedup import find_near_duplicate_vectors
from triplesift.llm.licenses import LicenseModel
from triplesift.llm.mixing import Mixture, cycled_weights
from triplesift.llm.near_dedup import NearDuplicateDetector
from triplesift.llm.packing import pack_pieces
from triplesift.llm.pii import replace_pii
from triplesift.llm.repeats import remove_repeats
from triplesift.llm.search import quantize, top_k
from triplesift.llm.sharding import shuffle_into_shards
from triplesift.llm.tokens import tokenize_into_pieces
from triplesift.llm.toxicity import ToxicityModel

MIXTURE = Mixture(cycled_weights([5, 2, 1]), max_copies=3)
NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096
# Spark redacts configs with "secret" in their name from its logs. Set your own key for real data.
SURROGATE_KEY_CONF = "spark.triplesift.surrogate.secret"
DEMO_SURROGATE_KEY = "for demonstration only"


def read_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Read all columns of ``<tables>/<table_name>.parquet``."""
    return spark.read.parquet(f"{tables}/{table_name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's PII surrogate key, falling back to the demo key."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEMO_SURROGATE_KEY)


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    train_labels_df = read_table(spark, tables, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_table(spark, tables, "documents"), train_labels_df)


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces_df = tokenize_into_pieces(
        docs_df, f"{base_dir}/{TOKENIZER_FILE}", END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's detected license and the matching notices."""
    docs_df = read_table(spark, tables, "documents").select("doc_id", "text")
    return LicenseModel.fit(docs_df).scan(docs_df).drop("text")


def top_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th vector."""
    vectors_df = read_table(spark, tables, "embeddings").select(
        "vec_id", quantize("embedding", 256)
    )
    return top_k(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, 5, skip_own=True
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages that appear earlier in the corpus and report the removed spans."""
    return remove_repeats(
        read_table(spark, tables, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster and a keep flag."""
    return find_near_duplicate_vectors(read_table(spark, tables, "embeddings"), 0.95)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    pieces_df = tokenize_documents(read_table(spark, tables, "documents"))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on 80% of the labels."""
    docs_df = read_table(spark, tables, "documents").select("doc_id", "text")
    scored_df = train_toxicity_model(spark, tables).score(docs_df)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return NearDuplicateDetector().classes(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled per document, cycling source weights through 5, 2 and 1."""
    plan_df = MIXTURE.plan(read_table(spark, tables, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into eight equal-sized shards."""
    docs_df = read_table(spark, tables, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs_df, NUM_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pii_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogate values."""
    docs_df = read_table(spark, tables, "documents").select("doc_id", "text")
    return replace_pii(docs_df, get_surrogate_key(spark))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


JOBS = {
    job.__name__: job
    for job in (
        license_scan,
        top_inner_products,
        repeated_passages,
        embedding_duplicates,
        packed_documents,
        toxicity_scores,
        near_duplicate_classes,
        source_mix,
        shuffled_shards,
        pii_surrogates,
    )
}
