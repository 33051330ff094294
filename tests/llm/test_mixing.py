"""Test source targets, tilted sampling rates and rounding against a plain Python reference."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_rows, collect_records
from triplesift.llm import queries
from triplesift.llm.mixing import Mixture, cycled_weights, named_weights

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_allocations(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = {name: weights[name] for name in sizes if name not in capped}
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = [
            name
            for name, weight in uncapped.items()
            if scale * weight > max_copies * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= {name: max_copies * sizes[name] for name in over_cap}


def group_by_source(rows: list[dict]) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["source"] is None, row["source"])):
        groups[row["source"]].append(row)
    return groups


def assert_balanced(rows: list[dict], texts: dict) -> None:
    """Assert that exponentially tilted rates and copy counts meet the cycled weights 5, 2, 1."""
    assert all(
        row["size"] == len((texts[row["doc_id"]] or "").encode().split())
        for row in rows
    )
    rows_by_source = group_by_source(rows)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    targets = expected_allocations(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), sum(sizes.values()), 3
    )
    for name, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[name]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        assert sum(row["size"] * row["rate"] for row in source_rows) == pytest.approx(
            targets[name], 1e-4
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-200 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            abs(row["copies"] - row["rate"]) <= 1 and row["copies"] <= 3
            for row in source_rows
        )
        row_counts = Counter((row["doc_id"], row["size"]) for row in source_rows)
        max_group_size = max(size * count for (_, size), count in row_counts.items())
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - targets[name]) <= max_group_size / 2 + 1


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_small_and_edge_case_sources_meet_targets(spark, assert_no_python):
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "B": 5,
        "a": 400,
        "": 60,
        "é": 300,
        "😀": 200,
        "ｚ": 90,
        None: 150,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    texts = ("w\xa0w\v" * int(rng.lognormvariate(4, 1)) for _ in sources)
    rows = list(zip(range(len(sources)), texts, sources))
    rows += [(*row, "a") for row in edge_case_rows()] + [(-1, None, "wordless")]
    plan_df = Mixture(cycled_weights([5, 2, 1])).plan(
        create_documents_df(spark, rows, SOURCE_DOCS_SCHEMA)
    )
    records = collect_records(plan_df)
    assert len(records) == len(rows)
    assert_balanced(records, {doc_id: text for doc_id, text, _ in rows})
    assert {row["copies"] for row in records if row["source"] == "B"} == {3}
    assert_no_python(plan_df)


def test_apply_matches_plan_regardless_of_row_order(spark):
    rows = [
        (n, f"text {n}", "abc"[n % 3] if n % 4 else None, 10 + n % 7)
        for n in range(400)
    ]
    schema = f"{SOURCE_DOCS_SCHEMA}, tokens int"
    weights = named_weights({"a": 6, "b": 1, None: 1})
    mixture = Mixture(
        weights, size="tokens", share=0.5, max_copies=2, tilt_by_size=False
    )
    plan = collect_records(mixture.plan(create_documents_df(spark, rows, schema)))
    for name, expected_rate in {"a": 1.5, "b": 0.25, "c": 0, None: 0.25}.items():
        (actual_rate,) = {row["rate"] for row in plan if row["source"] == name}
        assert actual_rate == pytest.approx(expected_rate, rel=0.01)
    reordered_df = create_documents_df(spark, rows[::-1], schema)
    mixed_df = mixture.apply(reordered_df)
    assert mixed_df.columns == reordered_df.columns
    expected_counts = Counter({row["doc_id"]: row["copies"] for row in plan})
    assert (
        Counter(row["doc_id"] for row in collect_records(mixed_df)) == expected_counts
    )
    corpus.assert_extra_columns_preserved(mixed_df)


def test_empty_input_returns_empty_output(spark):
    assert queries.MIXTURE.plan(
        create_documents_df(spark, [], SOURCE_DOCS_SCHEMA)
    ).isEmpty()


def test_query_balances_sources(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_parquet_records(medium_tables, "documents")
    }
    records = collect_records(queries.source_mix(spark, medium_tables))
    assert len(records) == len(texts)
    assert all(row["taken"] == row["size"] * row["copies"] for row in records)
    assert_balanced(records, texts)
