"""Small synthetic tables that cover as many edge cases as their schemas allow."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import BASE_TIME, create_arrow_table, iri
from triplesift.sources.tables import LABEL, SAME_AS, SCHEMAS, SUB_CLASS_OF, TYPE

# "Aa" and "BB" have the same Java hash code. The last two sort differently in UTF-8 and UTF-16.
IRIS = [iri(name) for name in ("a", "A", "Aa", "BB", "p", *range(12), "ｚ", "😀")]
NODES = [*IRIS, *(f"_:b{n}" for n in range(6))]
PREDICATES = [TYPE, TYPE, LABEL, LABEL, SUB_CLASS_OF, iri("p"), iri("q"), iri("a")]
LITERALS = [
    '""',
    '" "',
    '" Name "@en',
    '"name"',
    '"NAME"^^<urn:t>',
    '"a\t\\"b\\" ."',
    '"Ünï"@de',
]
FILE_NAMES = ["a.nt", "A.nt", "_x/y z.gz", ""]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_triple() -> tuple[str, str, str]:
        return choice(NODES), choice(PREDICATES), choice(NODES + LITERALS)

    def random_value() -> float | None:
        return choice([None, 0.0, -0.0, 1.0, -1.0, 0.25, 3.5])

    def random_scores(ids: list[int]) -> list[tuple]:
        return [
            (row_id, choice([-1.0, 0.0, 0.1, 0.1, 0.1, 0.3, 2.0]))
            for row_id in ids[3:] + [77]
        ]

    def random_change(index: int) -> tuple:
        changed_at = BASE_TIME + timedelta(minutes=choice([0, 59, 60, 61]))
        logged_at = changed_at + timedelta(seconds=choice([-5, 600, 600.001, 90_000]))
        row = [
            changed_at,
            choice(["add", "add", "delete", "delete", "ADD"]),
            *choice(change_candidates),
            None,
        ]
        if index % 7 == 0:
            row[index % 5] = None
        return (2**53 + index, logged_at, *row)

    graph = [random_triple() for _ in range(90)] + [
        (choice(IRIS), SAME_AS, choice(IRIS)) for _ in range(6)
    ]
    change_candidates = graph[:12] + [
        (iri("new"), iri("p"), term) for term in (iri("new"), *LITERALS)
    ]
    stored_triples = sorted({*graph[15:], *(random_triple() for _ in range(10))})
    terms = [
        *sorted({term for row in stored_triples for term in row})[2:],
        iri("unused"),
    ]
    triple_ids = [(n - 5) * 2**55 for n in range(len(stored_triples))]
    entity_ids = [(n - 5) * 2**55 + 1 for n in range(len(terms))]
    rng.shuffle(triple_ids)
    rng.shuffle(entity_ids)
    changes = [random_change(n) for n in range(70)]
    lines = [" ".join(row) + " ." for row in graph[:30] * 2] + [
        "",
        "# note",
        "<urn:a> <urn:p> .",
    ]
    valid_vectors = [[choice([0.0, 1.5, -2.0]) for _ in range(16)] for _ in range(5)]
    malformed_vectors = [None, [], [1.0], [1.0] * 17, [None] + [1.0] * 15]
    indices = [0, 1, 2, 3, 5, 8]
    return {
        "dump_lines": [(choice(FILE_NAMES), *row) for row in enumerate(lines, 1)],
        "triples": [
            (*row, choice([None, "", "one", "One"])) for row in graph + graph[:20]
        ],
        "triple_changes": changes + changes[:15],
        "stored_triples": [
            (triple_id, *row) for triple_id, row in zip(triple_ids, stored_triples)
        ],
        "stored_entities": list(zip(entity_ids, terms)),
        "stored_triple_scores": random_scores(triple_ids),
        "stored_entity_scores": random_scores(entity_ids),
        "topic_terms": [
            ("t", iri("a")),
            ("t", iri("a")),
            ("t", None),
            ("T", iri("q")),
            ("", '""'),
        ],
        "matrix_cells": [
            (choice(indices), choice(indices), random_value(), choice("aabbA"))
            for _ in range(90)
        ],
        "vector_cells": [
            (choice(indices), choice([-1, 0, 0, 1, 5, 6]), random_value())
            for _ in range(40)
        ],
        "dense_rows": [
            (9 - n, 2**40 * (n % 2), vals)
            for n, vals in enumerate(malformed_vectors + valid_vectors)
        ],
    }
