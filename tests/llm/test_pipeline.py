"""End-to-end pipeline tests, with each stage consuming the previous stage's output."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    collect_records,
)
from tests.support import create_arrow_table
from triplesift.llm import queries

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A fictional insult and a fictional email address.
INSULT = "wozzock"
ADDRESS = "jo.roe@mail.example.org"


def write_tables(spark, data_dir, texts: list[tuple]) -> str:
    sources = ("a", "b", "c", None)
    rows = [
        (n, text, None, sources[(n or 0) % 4], text and len(text) or None)
        for n, text in texts
    ]
    create_documents_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(INSULT in (text or ""))) for n, text in texts if n and n % 3]
    pq.write_table(
        create_arrow_table(labels, "doc_id long, toxic int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    clean = [
        (n, random_text(n, 100) + f" {ADDRESS}" * (n % 10 == 0)) for n in range(200)
    ] + edge_case_rows()
    toxic = [(n, f"{random_text(n, 30)} {INSULT} " * 3) for n in range(300, 340)]
    duplicates = [(400 + n, random_text(n, 100) + " more" * (n % 2)) for n in range(20)]
    data_dir = write_tables(spark, tmp_path, clean + toxic + duplicates)
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(collect_records(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = collect_records(corpus_pipeline.run(spark, data_dir))

    for rows in stage_inputs:
        assert list(rows[0]) == list(stage_inputs[0][0])
        assert all(
            row[name] == f"own {name}"
            for row in rows
            for name in corpus.CONFLICTING_COLUMNS
        )
    _, non_toxic, deduplicated, masked, mixed = (
        Counter((row["doc_id"], row["text"]) for row in rows) for rows in stage_inputs
    )
    assert non_toxic == Counter(clean + duplicates)
    assert deduplicated == Counter(set(clean))
    assert {n for n, _ in masked - deduplicated} == set(range(0, 200, 10))
    assert not any(ADDRESS in (text or "") for _, text in masked)
    assert mixed.keys() < masked.keys() and max(mixed.values()) == 3

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for _, text in mixed.elements()
    )
    expected = Counter(token for encoding in encodings for token in (*encoding.ids, 1))
    packed_ids = np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4")
    assert Counter(packed_ids.tolist()) == expected


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
