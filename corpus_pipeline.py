"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves the columns of ``docs``,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.llm import queries
from triplesift.llm.near_dedup import NearDuplicateDetector
from triplesift.llm.packing import pack_pieces
from triplesift.llm.pii import replace_pii
from triplesift.plans.lineage import materialize, release_scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null and empty texts are kept."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All null texts are kept."""
    return NearDuplicateDetector().drop(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, and update ``n_chars`` to match."""
    masked_df = replace_pii(docs, queries.get_surrogate_key(spark), report=False)
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.when(F.isnotnull("n_chars"), F.coalesce(F.length("text"), "n_chars"))
    return masked_df.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Texts without words are dropped."""
    return queries.MIXTURE.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position and ``ids``."""
    packed_df = pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs
