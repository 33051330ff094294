"""Synthetic test documents and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with operators' intermediate or output columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "_0",
        "_1",
        "_salt",
        "id",
        "key",
        "size",
        "count",
        "rank",
        "owner",
        "node",
        "high",
        "row",
    ),
    *(
        "place",
        "start",
        "result",
        "copies",
        "rate",
        "attempts",
        "Score",
        "shard",
        "a.b",
    ),
)

_SYLLABLES = [first + second for first in "bdgklmnprtz" for second in "aeiou"]


def random_text(seed: object, n_words: int) -> str:
    """Generate a line of random pseudo-words, about a third of which are high-frequency words."""
    rng = random.Random(str(seed))
    lengths = rng.choices((1, 2, 3), k=n_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, wordless, Unicode and very long texts, a null id and a duplicate row."""
    texts = [
        None,
        "",
        " \n\t ",
        "?! …",
        "😀 İß 漢字 \0 é",
        random_text("long", 150_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (None, random_text("no id", 60)),
        *[(first_id + 50, random_text("twice", 60))] * 2,
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_columns = (F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return create_df(spark, rows, schema).repartition(3).select("*", *extra_columns)


def assert_extra_columns_preserved(df: DataFrame, *replaced_columns: str) -> None:
    """Assert :func:`create_documents_df` extra columns appear once, unchanged unless replaced."""
    assert max(Counter(name.lower() for name in df.columns).values()) == 1
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    row = df.select(*(f"`{name}`" for name in preserved_columns)).first()
    assert list(row) == [f"own {name}" for name in preserved_columns]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def min_node_by_component(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
